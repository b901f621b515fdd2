"""Operators for preparing language-model training data: filtering, de-duplication, scoring, tokenizing and packing.

Each module holds one operator. Its general functions take DataFrames and parameters; a last function taking
``(spark, tables_dir)`` applies it to a stored table with production parameters.
"""
