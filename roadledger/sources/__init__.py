"""I/O for Parquet tables, CSV files, raw deliveries and incrementally updated tables."""
