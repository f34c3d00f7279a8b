"""Preparing text corpora for language-model training: extraction, licence
scans, fingerprints, URL filters, mixing, near-duplicate removal, personal
data, quality scores, tokens and exact vector search.

Every module holds one operator on DataFrames and, below it, a job of
``(spark, tables_dir)`` that applies the operator to a whole corpus table.
Nothing outside this subpackage imports it.
"""
