"""Keyed merges into curated tables: upserts where the latest delivery wins, and insert-only archives.

Tables are Parquet folders partitioned by UTC day of the row's time, and a
key's day is a function of the key, so a key never spans partitions. A
merge rewrites only the days the batch touches: it reads those partitions
(the batch's days become literals in a partition filter), combines them with
the batch into a pending folder, and swaps them in with a dynamic partition overwrite. Rows are
shuffled once, by day and share of the keys, which serves both the grouping and the files per day.
The merge is order-free: the winner per key is decided by data (file name and line
number, or the smallest file name), never by the order batches arrive in,
so merging the same batch twice or batches out of order gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlog.functions import int_text, utc_date
from gridlog.session import open_partitions, path_exists, remove_own_folder

PARTITION = "day"
# Rows of one day are merged by as many tasks at most, and stored in as many files.
SHARE = "_share"
SHARES_OF_A_DAY = 16


def day_partition(epoch: Column) -> Column:
    """Partition value: the UTC date of an epoch second as text, 'none' when there is no time."""
    return F.coalesce(F.date_format(utc_date(epoch), "yyyy-MM-dd"), F.lit("none"))


def in_days(batch: DataFrame) -> Column:
    """Condition on the ``day`` column for the days of ``batch``, as literals that prune the table's partitions."""
    return F.col(PARTITION).isin([r[0] for r in batch.select(PARTITION).distinct().collect()])


def _swap_in(spark: SparkSession, pending: str, table: str, schema) -> None:
    """Replaces the days held by ``pending`` in ``table``; doing it again changes nothing."""
    with open_partitions(spark, 100):  # a task reads the files of some days
        (spark.read.schema(schema).parquet(pending).write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression="zstd")
         .partitionBy(PARTITION).parquet(table))


def merge_partitions(spark: SparkSession, table: str, batch: DataFrame,
                     combine: Callable[[DataFrame], DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merges ``batch`` (carrying the ``day`` column) into ``table``, rewriting only touched days.

    With ``keys``, the rows that ``combine`` gets are already dealt to tasks by day and by the
    ``SHARE`` of their keys. It needs no shuffle of its own if it groups by both besides the keys.

    The merged days are first written in full to ``<table>.pending`` and then
    swapped in. If a run stops in between, the next merge finds the complete
    pending days and swaps them in before it reads the table, so no row is
    lost. Returns the whole table as read back, without the partition column.
    """
    pending = f"{table.rstrip('/')}.pending"
    if path_exists(spark, f"{pending}/_SUCCESS"):
        _swap_in(spark, pending, table, batch.schema)
    combined = batch
    if path_exists(spark, table):
        combined = spark.read.schema(batch.schema).parquet(table).where(in_days(batch)).unionByName(batch)
    if keys:
        share = F.pmod(F.xxhash64(*keys), F.lit(SHARES_OF_A_DAY)).cast("int")
        merged = combine(combined.withColumn(SHARE, share).repartitionByRange(PARTITION, SHARE)).select(*batch.columns)
    else:  # rebalanced on the day so each rewritten day holds a few full-size files, not one per task
        merged = combine(combined).select(*batch.columns).hint("rebalance", PARTITION)
    merged.write.mode("overwrite").partitionBy(PARTITION).parquet(pending, compression="zstd")
    _swap_in(spark, pending, table, merged.schema)
    remove_own_folder(spark, pending)
    return spark.read.schema(merged.schema).parquet(table).drop(PARTITION)


# Curated meter columns, in order.
UPSERT_COLUMNS = ("meter_id", "time", "voltage", "global_active_power", "global_intensity",
                  "global_reactive_power", "sub_metering_1", "sub_metering_2", "sub_metering_3",
                  "source_file", "line_no")


def upsert_rows(readings: DataFrame) -> DataFrame:
    """Parsed reading lines as curated rows; lines without an integer meter_id and time are skipped."""
    return readings.where(F.col("meter_id").isNotNull() & F.col("time").isNotNull()).select(
        "meter_id", "time",
        F.col("Voltage").alias("voltage"),
        F.col("global.active_power").alias("global_active_power"),
        F.col("global.intensity").alias("global_intensity"),
        F.col("global.reactive_power").alias("global_reactive_power"),
        F.col("submetering.submeter_1").alias("sub_metering_1"),
        F.col("submetering.submeter_2").alias("sub_metering_2"),
        F.col("submetering.submeter_3").alias("sub_metering_3"),
        "source_file", "line_no",
    )


def latest_per_key(rows: DataFrame, keys=("meter_id", "time")) -> DataFrame:
    """Per key, the row with the greatest (source_file, line_no); its values win, NULLs included.

    A ranked window rather than a max over a struct: it needs one sort after the shuffle instead of two.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("source_file").desc(), F.col("line_no").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_latest(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Upserts curated meter rows into ``table``: per (meter_id, time) the latest delivery wins."""
    rows = batch.select(*UPSERT_COLUMNS).withColumn(PARTITION, day_partition(F.col("time")))
    keys = ("meter_id", "time")
    merged = merge_partitions(spark, table, rows, lambda df: latest_per_key(df, (PARTITION, SHARE, *keys)), keys)
    return merged.select(*UPSERT_COLUMNS)


def merge_deliveries(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Adds curated meter rows to ``table``: per (meter_id, time, source_file) the line with the greatest number."""
    rows = batch.select(*UPSERT_COLUMNS).withColumn(PARTITION, day_partition(F.col("time")))
    keys = ("meter_id", "time", "source_file")
    merged = merge_partitions(spark, table, rows, lambda df: latest_per_key(df, (PARTITION, SHARE, *keys)), keys)
    return merged.select(*UPSERT_COLUMNS)


def reading_versions(deliveries: DataFrame) -> DataFrame:
    """The versions of each reading, numbered in the order of file names.

    A file begins a version if any measurement differs from the file before it.
    ``valid_from`` and ``valid_to`` name the files that began this and the next version.
    """
    by_file = Window.partitionBy("meter_id", "time").orderBy("source_file")
    measured = F.struct(*UPSERT_COLUMNS[2:9])
    begun = deliveries.withColumn("begins", ~measured.eqNullSafe(F.lag(measured).over(by_file))).where("begins")
    return begun.select(
        "meter_id", "time", F.row_number().over(by_file).alias("version"), F.col("source_file").alias("valid_from"),
        F.lead("source_file").over(by_file).alias("valid_to"), *UPSERT_COLUMNS[2:9])


def merge_archive(spark: SparkSession, table: str, batch: DataFrame, keys) -> DataFrame:
    """Adds ``batch``'s requests to the archive ``table``: one row per distinct key (NULL equal to NULL).

    A key's ``source_file`` is the smallest file name that delivered it.
    """
    rows = batch.select("source_file", *keys).withColumn(PARTITION, day_partition(int_text("time", "bigint")))

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(PARTITION, SHARE, *keys).agg(F.min("source_file").alias("source_file"))

    merged = merge_partitions(spark, table, rows, combine, keys)
    return merged.select("source_file", *keys)
