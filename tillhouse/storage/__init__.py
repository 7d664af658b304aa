"""Storage layer: run folders, atomically replaced Parquet tables and catalog views."""
