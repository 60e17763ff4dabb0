"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and, below it, the query that
applies it to the `documents` (or `embeddings`) table of a source folder.
"""
