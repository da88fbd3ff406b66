"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function on DataFrames, and a
job ``(spark, folder)`` that applies it to the whole tables of a folder.
Nothing outside this subpackage imports it.
"""
