"""Operators that turn a document corpus into language-model training data.

Each module holds one operator with its own interface; ``jobs`` applies them to
the ``documents``, ``pages`` and ``benchmark`` tables.
"""
