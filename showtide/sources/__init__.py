"""I/O for raw CSV exports, Parquet stages, updatable tables, run metadata and scratch space."""
