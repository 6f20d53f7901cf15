"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrame to DataFrame, with its
parameters and the result of every odd input in its docstring. `queries` applies
them to the tables of a folder.
"""
