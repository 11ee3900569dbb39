"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and the names of its input columns. Nothing else in the library depends on them.
"""
