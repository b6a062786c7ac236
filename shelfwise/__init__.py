"""shelfwise: a Spark-native book recommender.

The package validates raw rating tables and partner rating files, splits them
reproducibly, fits explicit-feedback matrix factorization by alternating least squares,
ranks each user's best books, evaluates the model and publishes the results
as atomically replaced tables, in batch or from a stream.

Sub-packages:

- ``functions``: column expressions (ISBN canonicalisation, strict integer
  parsing, split buckets, row rendering).
- ``sources``: readers and writers (Parquet tables, JDBC, CSV, JSON, atomic
  publication of versioned tables).
- ``operators``: DataFrame operators (validation, splitting, indexing,
  factorization, ranking, metrics, statistics, sketches, file parsing).
- ``plans``: whole jobs built from the operators, one function per job.
- ``streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
