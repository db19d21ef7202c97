"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface and, beside it, the report that applies it to
the given tables. Nothing else in the library imports this package.
"""
