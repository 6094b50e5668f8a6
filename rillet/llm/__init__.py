"""Preparing text corpora for language-model training.

Each module holds one operation as general functions on DataFrames, and a
job ``(spark, data_dir) -> DataFrame`` that applies it to the tables
``documents``, ``pages`` or ``benchmark``.
"""
