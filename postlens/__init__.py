"""postlens: a PySpark engine for large collections of short social posts.

It loads raw feeds and daily CSV dumps into date-partitioned tables, turns text
into hashed sentence vectors, labels posts for emotion, sarcasm and
cyberbullying, answers filtered questions over the labelled posts, tracks how
label shares move from day to day, and groups posts by topic with a
distributed DBSCAN. Everything runs as DataFrame plans, Spark ML stages and
Structured Streaming queries.

Sub-packages:

- ``functions``: Column expressions (tokens and hashes, UTC days, dump-field
  validation, vector maths).
- ``sources``: readers and writers for the tables, CSV dumps and vector sets.
- ``operators``: DataFrame -> DataFrame building blocks (dedupe, joins, trends,
  windows, encoder and heads, neighbour search, components, DBSCAN).
- ``plans``: whole jobs that bind operators to a folder of tables.
- ``streaming``: Structured Streaming versions of ingest and labelling.
"""

__version__ = "0.1.0"
