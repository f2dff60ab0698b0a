"""Operators for preparing large text collections as training data for language models.

Each module holds one operator with its own interface; `queries` applies them to stored
tables. Nothing else in the library imports this package.
"""
