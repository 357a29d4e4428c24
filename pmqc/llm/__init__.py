"""Operators that prepare text corpora for training language models.

Nothing else in the package imports this one. Each module holds one operator
with its own general interface, and the thin job that applies it to the tables
of a folder.
"""
