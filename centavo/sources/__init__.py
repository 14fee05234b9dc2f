"""Data sources and storage: raw tables, uploaded files, warehouse tables and scratch space."""
