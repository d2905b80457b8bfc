"""Loading delivered log files once they are complete.

A file is let in only if as many records arrived as its sender announced. What the files
hold is then written in one go, split by outcome: requests of both log formats in one
typed table, and rejected rows and lines beside it with their raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlog.functions import int_text
from gridlog.session import open_partitions, work_path
from gridlog.sources.access_lines import parse_access_line

LOG_FIELDS = ("host", "logname", "time", "method", "url", "response", "bytes")
REQUEST_FIELDS = {"host": "string", "method": "string", "url": "string", "time": "bigint", "response": "int", "bytes": "int"}


def file_statuses(manifest: DataFrame, *delivered: DataFrame) -> DataFrame:
    """source_file, records and status of every announced or delivered file: 'missing', 'held' or 'loaded'.

    A file is held back if it is unannounced or has another number of records than announced.
    """
    records = delivered[0].select("source_file")
    for more in delivered[1:]:
        records = records.unionByName(more.select("source_file"))
    counts = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
    found = manifest.select("source_file", "expected_records").join(counts, "source_file", "full")
    status = (
        F.when(F.col("records").isNull(), "missing")
        .when(F.col("records") == F.col("expected_records"), "loaded")
        .otherwise("held")
    )
    return found.select("source_file", F.coalesce("records", F.lit(0)).alias("records"), status.alias("status"))


def converted_requests(log: DataFrame) -> DataFrame:
    """Converted rows as source_file, request and raw; ``request`` is NULL if the time is no integer."""
    typed = {"time": int_text("time", "bigint"), "response": int_text("response", "int"), "bytes": int_text("bytes", "int")}
    request = F.struct(*[typed.get(c, F.col(c)).alias(c) for c in REQUEST_FIELDS])
    return log.select(
        "source_file", F.when(typed["time"].isNotNull(), request).alias("request"),
        F.to_json(F.struct(*LOG_FIELDS), {"ignoreNullFields": "false"}).alias("raw"))


def line_requests(lines: DataFrame) -> DataFrame:
    """Raw lines in the same form; ``request`` is NULL if the line is not in the common log format."""
    parsed = lines.select("source_file", "line", parse_access_line("line").alias("p"))
    request = F.struct(*[F.col(f"p.{c}").cast(t).alias(c) for c, t in REQUEST_FIELDS.items()])
    return parsed.select("source_file", F.when(F.col("p.good"), request).alias("request"), F.col("line").alias("raw"))


def load_complete_files(spark: SparkSession, manifest: DataFrame, log: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Loads the complete files of both logs into ``out`` and reports on every file.

    ``out`` is split by ``outcome``: 'loaded' holds the typed requests, 'rejected' the raw
    values of the rest; one write replaces both. Output: source_file, status, records,
    loaded, rejected, and the first and last time loaded.
    """
    kept = work_path(spark, "file-statuses")
    file_statuses(manifest, log, lines).write.parquet(kept)
    statuses = spark.read.parquet(kept)  # a row for each file; its size is now known to the joins
    rows = converted_requests(log).unionByName(line_requests(lines))
    complete = rows.join(statuses.where("status = 'loaded'").select("source_file"), "source_file", "left_semi")
    good = F.col("request").isNotNull()
    table = complete.select("source_file", "request.*", F.when(~good, F.col("raw")).alias("raw"), F.when(good, "loaded").otherwise("rejected").alias("outcome"))
    with open_partitions(spark, 2):
        table.write.mode("overwrite").partitionBy("outcome").parquet(out)
    loaded = F.col("outcome") == "loaded"
    counts = spark.read.schema(table.schema).parquet(out).groupBy("source_file").agg(
        F.count_if(loaded).alias("loaded"), F.count_if(~loaded).alias("rejected"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return statuses.join(counts, "source_file", "left").select(
        "source_file", "status", "records", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "rejected")], "first_time", "last_time")
