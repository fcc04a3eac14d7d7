"""Whole jobs: each binds operators to a data folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is a folder holding the
tables as ``<root>/<name>.parquet``, plus keyword settings with the values
the project runs by default.
"""
