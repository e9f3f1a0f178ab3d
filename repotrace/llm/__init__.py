"""Preparation of text corpora for language-model training, as Spark jobs.

Nothing else in the library imports this package. Every module has a general operator that
takes DataFrames and column names, and a thin ``run_...(spark, folder)`` function that applies
it to the whole ``documents`` table below a folder.
"""
