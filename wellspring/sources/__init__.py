"""Sources: Parquet tables, delivered CSV files and their line tables."""
