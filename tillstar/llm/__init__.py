"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrame to DataFrame and,
next to it, a ``run_...`` function that reads a data folder and applies the
operator to its whole table.
"""
