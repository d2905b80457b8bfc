"""gridlog: batch and streaming ETL for web access logs and household meter readings on Spark.

Subpackages:

- ``functions``: column expressions (typing text fields, UTC calendar fields, energy).
- ``sources``: readers and writers (delimited text, raw lines, JSON, Parquet, JDBC, object stores).
- ``operators``: DataFrame -> DataFrame steps (sampling, flattening, validation, dedupe,
  sessions, reports, meter analytics).
- ``plans``: the end-to-end jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
