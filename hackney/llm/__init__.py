"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames. Nothing else in the library
depends on this package.
"""
