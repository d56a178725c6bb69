"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and its job, a function of
``(spark, tables_dir)`` that applies it to a whole table. Intermediate tables
and archive files go to fresh folders below ``spark.checkpoint.dir``.
"""
