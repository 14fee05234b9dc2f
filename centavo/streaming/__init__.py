"""Structured Streaming jobs. Each stores its tables and checkpoints under one folder and resumes from there.

Payments can arrive weeks late and must still be counted, so no job sets a watermark. Instead, state is kept small
through aggregation and stored off-heap in RocksDB.
"""
