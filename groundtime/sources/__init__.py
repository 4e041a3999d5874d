"""I/O and storage: source CSV files, Parquet tables, the data lake layout and scratch space."""
