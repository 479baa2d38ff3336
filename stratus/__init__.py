"""stratus: weather-observation loading, modelling and checking on Apache Spark.

Landed JSON weather documents are decoded once into Spark's VARIANT type,
classified (accepted, or rejected with the first reason that applies),
flattened into the typed, append-only observation table and checked with
declarative unique / not-null / primary-key rules.  Batch jobs use the
DataFrame API; continuous loading uses Structured Streaming with
idempotent, per-micro-batch partition overwrites.

Subpackages
-----------
functions   column expressions (JSON decoding, coercions, text scrubbing)
sources     readers and writers (Parquet inputs, JSON Lines landing, JDBC, HTTP fetch)
operators   DataFrame -> DataFrame building blocks (classify, flatten, ids, checks, catalog)
streaming   Structured Streaming jobs (continuous load, polling, running outcome counts)
plans       ready-to-run jobs over a data folder, one function per report or load
"""

__version__ = "0.1.0"
