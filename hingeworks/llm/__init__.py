"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. In addition to NumPy and PyArrow, executors need
``regex`` (tokenization) and ``xxhash`` (near-duplicate detection).
"""
