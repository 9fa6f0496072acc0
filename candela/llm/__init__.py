"""Operators for preparing language-model training data at scale.

Each module holds one operator as functions over DataFrames, and a thin
function of ``(spark, tables_dir)`` that applies it to a whole table.
"""
