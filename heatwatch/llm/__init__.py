"""Operators that prepare text for training language models.

Each operator is a function of DataFrames; ``jobs`` applies them to stored tables.
"""
