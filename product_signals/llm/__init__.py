"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator with its own general interface; ``queries`` applies them with
production settings to the corpus tables. Nothing else in the library imports this package.
"""
