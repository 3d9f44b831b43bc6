"""Operators that turn a raw text corpus into training data.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns
and ignores all others, regardless of name. Nothing else in the library imports this package.
"""
