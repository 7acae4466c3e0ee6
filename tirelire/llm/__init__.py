"""Operators that prepare text corpora for training language models.

Each module is one job over a table of documents or web pages: DataFrame in,
DataFrame out. Functions whose arguments are ``(spark, location)`` read the
tables they need from a folder and run a job over them whole.
"""
