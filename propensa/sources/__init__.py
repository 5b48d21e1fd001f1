"""Data I/O: declared schemas, Parquet directories, catalog tables and scratch space."""
