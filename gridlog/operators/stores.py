"""Layouts of the stored log that let a report or a lookup read a small part of it."""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlog.functions import int_text, utc_date
from gridlog.session import work_path

#: Most rows of a file in a day's folder, and of a block that a lookup reads or skips.
FILE_ROWS = 1_000_000
BLOCK_ROWS = 100_000
#: Most tasks that cut a log into blocks; beyond that each task writes several.
MOST_TASKS = 50_000


def write_by_day(log: DataFrame, out: str) -> None:
    """Stores the log with typed status and size in one folder per UTC date, replacing ``out``.

    The rows of each date are counted first; they fill one file for every million begun.
    Rows without a time in the years 1 to 9999 share a folder without a date.
    """
    typed = log.withColumns({
        "response": int_text("response", "int"),
        "bytes": int_text("bytes", "int"),
        "date": utc_date(int_text("time", "bigint")),
    })
    # at most one row for each day of the calendar
    plan = typed.groupBy(F.col("date").alias("day")).agg((F.floor(F.count(F.lit(1)) / FILE_ROWS) + 1).alias("files"))
    planned = typed.withColumn("row", F.monotonically_increasing_id()).join(F.broadcast(plan), F.col("date").eqNullSafe(F.col("day")))
    dealt = planned.withColumn("file", F.col("row") % F.col("files")).repartition("date", "file").sortWithinPartitions("date", "time")
    dealt.select(*log.columns, "date").write.mode("overwrite").partitionBy("date").parquet(out)


def day_folders(spark: SparkSession, path: str) -> DataFrame:
    """date, requests and files of each folder of a log stored by day."""
    stored = spark.read.parquet(path).select(F.to_date("date").alias("date"), F.col("_metadata.file_path").alias("file"))
    files = stored.groupBy("date", "file").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy("date").agg(F.sum("rows").alias("requests"), F.count(F.lit(1)).alias("files"))


def write_for_lookup(spark: SparkSession, log: DataFrame, out: str, block_rows: int = BLOCK_ROWS) -> None:
    """Stores the typed log in blocks that hold few hosts and a short time each, replacing ``out``.

    The rows are cut into slices by host, and each slice into blocks by time, with as many
    slices as blocks in a slice. A lookup by host then reads the blocks of one slice, a
    lookup by time one block of every slice. Each block is a file of its own, whose footer
    notes the lowest and highest host and time.
    """
    typed = log.select(
        "source_file", "host", int_text("time", "bigint").alias("time"), "method", "url",
        int_text("response", "int").alias("response"), int_text("bytes", "int").alias("bytes"))
    side = isqrt(ceil(log.count() / block_rows)) + 1
    slices = work_path(spark, "lookup-slices")
    typed.repartitionByRange(side, "host", "time", "url").withColumn("slice", F.spark_partition_id()).write.parquet(slices)
    cut = spark.read.parquet(slices).repartitionByRange(min(side * side, MOST_TASKS), "slice", "time", "url").sortWithinPartitions("slice", "time")
    cut.drop("slice").write.mode("overwrite").option("maxRecordsPerFile", block_rows).parquet(out)


def lookup_shares(spark: SparkSession, path: str) -> DataFrame:
    """lookup ('host' or 'time'), requests, blocks, and the mean share of blocks that a lookup of one value reads."""
    stored = spark.read.parquet(path).select("host", "time", F.col("_metadata.file_path").alias("block"))
    reports = [_lookup_share(stored, column) for column in ("host", "time")]
    return reports[0].unionByName(reports[1])


def _lookup_share(stored: DataFrame, column: str) -> DataFrame:
    """The blocks that could hold each distinct value are those begun up to it less those ended before it.

    Values, beginnings and ends are put in one order; running counts over ranges of it,
    then inside each range, give both numbers for every value.
    """
    counted = stored.groupBy("block", F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    blocks = counted.groupBy("block").agg(F.sum("rows").alias("rows"), F.min("value").alias("low"), F.max("value").alias("high"))
    mark = lambda value, place, change: F.struct(F.col(value).alias("value"), F.lit(place).alias("place"), F.lit(change).alias("change"))
    borders = blocks.select(F.inline(F.array(mark("low", 0, 1), mark("high", 2, -1))))
    values = counted.select("value").distinct().select(F.inline(F.array(mark("value", 1, 0))))
    marks = borders.unionByName(values).where(F.col("value").isNotNull())
    checkpointed = work_path(stored.sparkSession, "lookup-marks")
    marks.repartitionByRange("value", "place").withColumn("range", F.spark_partition_id()).write.parquet(checkpointed)
    ordered = stored.sparkSession.read.parquet(checkpointed)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    ranges = ordered.groupBy("range").agg(F.sum("change").alias("open")).withColumn("open", F.coalesce(F.sum("open").over(earlier), F.lit(0)))
    within = Window.partitionBy("range").orderBy("value", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    read = ordered.join(ranges, "range").withColumn("read", F.col("open") + F.sum("change").over(within)).where("place = 1")
    totals = blocks.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("requests"), F.count(F.lit(1)).alias("blocks"))
    return totals.join(read.agg(F.avg("read").alias("read"))).select(
        F.lit(column).alias("lookup"), "requests", "blocks", F.try_divide("read", "blocks").alias("read_share"))
