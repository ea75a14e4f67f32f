"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and, below it, the job that applies
the operator to a landed table: a function of (spark, tables_dir).
"""
