"""Data quality audits of the yearly tables for dropped, duplicated or incorrect fact rows."""
