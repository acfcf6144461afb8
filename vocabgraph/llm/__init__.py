"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames. ``queries`` holds one function of
(spark, folder) per operator that applies it to the tables of a folder.
"""
