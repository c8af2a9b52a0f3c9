"""Corpus preprocessing for language-model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty, text is never truncated, and empty input produces empty output. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
