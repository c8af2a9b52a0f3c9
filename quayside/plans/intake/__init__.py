"""Ingestion plans for publishers' links, fetches, archives and records."""
