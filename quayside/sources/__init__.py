"""Readers for raw tables, downloaded archives, yearly text files and web pages."""
