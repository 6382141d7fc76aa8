"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes and returns DataFrames; ``queries`` applies each one to
the tables of a corpus folder.
"""
