"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame operator, and `queries` applies them to a data folder. Nothing
else in the library depends on this package.
"""
