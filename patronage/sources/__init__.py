"""Data I/O: schemas, Parquet, CSV, catalog tables and the shared working folder."""
