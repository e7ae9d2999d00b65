"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions on DataFrames, with the thin query
that applies it to the ``documents`` table.  Nothing outside this package
imports it.

Columns other than those an operator names are ignored, so a table may carry
any further columns.  A null text counts as an empty one unless a docstring
says otherwise.
"""
