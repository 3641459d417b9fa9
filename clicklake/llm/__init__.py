"""Preparing text, vectors and web pages for training language models.

One module per operator.  Each takes and returns DataFrames; ``table_jobs`` applies
them to the tables of a folder.  Columns that an operator does not need pass through
where its docstring says so, and a null text counts as empty unless stated otherwise.
"""
