"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames, and a thin
function of ``(spark, root)`` that applies it to the tables under ``root``.
"""
