"""Spark ETL for port statistics: berthing and cargo facts and reports from published files."""
