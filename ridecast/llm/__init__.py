"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and, where a table of
documents needs a digest of the result, the query that derives it.  Nothing
outside this sub-package depends on it.
"""
