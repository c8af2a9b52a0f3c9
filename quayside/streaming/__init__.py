"""Structured Streaming jobs that incrementally update fact tables, reports and alerts."""
