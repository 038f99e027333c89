"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of a data folder.
"""
