"""Corpus preparation for language-model training: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null text is
treated as empty, null ids are passed through, duplicate rows get identical results, other columns are ignored
regardless of their names, and empty input produces empty output. Input texts are never truncated.
"""
