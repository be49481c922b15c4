"""Operators that turn a text corpus into training data for language models.

Documents are rows with `doc_id` and `text`. Null text is always treated as empty, and texts are
never truncated. Nothing else in the library depends on this package.
"""
