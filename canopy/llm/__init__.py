"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame in, DataFrame out; ``jobs`` applies
them to the tables of a corpus folder.
"""
