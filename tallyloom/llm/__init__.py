"""Corpus preparation for language model training: filtering, deduplication, scanning, mixing and packing.

Operators read the ``doc_id`` and ``text`` columns of a DataFrame, plus any others they document. All other columns,
regardless of name, are ignored or passed through unchanged. Null text is treated as an empty string, long texts
are never truncated, and empty input produces empty output.
"""
