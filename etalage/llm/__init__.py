"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents. Nothing else in the
library depends on this subpackage.
"""
