"""Preparing text corpora for language-model training: one module per operation.

Every operation takes and returns DataFrames. Nothing outside this package imports it.
"""
