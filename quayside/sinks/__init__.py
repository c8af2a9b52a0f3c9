"""Writers for Parquet tables, CSV files and relational databases."""
