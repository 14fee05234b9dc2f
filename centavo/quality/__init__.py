"""Data quality: per-layer checks, the quality gate, and failure diagnostics."""
