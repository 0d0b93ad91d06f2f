"""Operators that turn a table of documents into training data for language models.

Nothing else in the library depends on this package. Install its optional dependencies with the ``llm`` extra.
"""
