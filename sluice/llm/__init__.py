"""Operators that prepare text corpora for training language models.

Each module is one operator over DataFrames. `jobs` applies them to the tables of a folder. Nothing
outside this package imports it.
"""
