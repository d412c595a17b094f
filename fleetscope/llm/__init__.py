"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that
works on whole tables of any size. :mod:`fleetscope.llm.jobs` applies each to a
folder of Parquet tables.
"""
