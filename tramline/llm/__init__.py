"""Operators that turn a raw text corpus into training data for language models.

Inputs are DataFrames of documents with ``doc_id`` and ``text`` columns. Each operator reads only the columns it
specifies, so extra columns may have any name. Nothing else in the library depends on this package.
"""
