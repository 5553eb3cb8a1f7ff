"""Operators that prepare a corpus for training a language model.

Nothing else in the library imports this package. Unless documented otherwise, each operator reads
only the ``doc_id`` and ``text`` columns, treats null text as an empty string, and returns an
empty result for empty input.
"""
