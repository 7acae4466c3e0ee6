"""Runnable jobs: each reads the tables under a folder and returns a DataFrame.

Every job takes ``(spark, location)`` where ``location`` holds one Parquet
table per name (``tronc_queteur.parquet``, ``queteur.parquet``, ...). Jobs that
need the current time read it from ``tirelire.context.as_of``.
"""
