"""Operators that prepare a corpus of documents for training a language model.

Nothing else in the library depends on this package.
"""
