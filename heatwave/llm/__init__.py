"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function over DataFrames.  ``queries``
applies them to a folder of tables.  Nothing else in the library uses this package.
"""
