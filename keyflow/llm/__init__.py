"""Preparation of text corpora for language-model training, as Spark jobs.

Operators take DataFrames and return DataFrames (or columns); ``queries`` holds
the named jobs that apply them to a data folder's tables.
"""
