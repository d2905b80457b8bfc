"""Structured Streaming jobs over folders where log and reading files arrive.

Every job reads a watched folder with a file source, keeps its progress and
state in a checkpoint folder, and writes to a sink that stays exactly-once
across stops and restarts:

- append-only results go to Spark's file sink, whose commit log records
  which files belong to which batch, so a replayed batch is never added twice;
- results that change over time (window counts, daily totals) are written
  by ``foreachBatch`` into one folder per batch id, overwritten on replay,
  and read back as the latest version of each key.

No job sets a watermark: the feeds can deliver rows days late and none may
be dropped. The hourly windows keep Spark's aggregation state (one row per
hour). Dedupe and daily energy keep their state in the sink itself: each
micro-batch is merged, idempotently, into the days it touches of a
day-partitioned table, so a replayed batch changes nothing.

Jobs run with ``trigger(availableNow=True)``: each run processes whatever has
arrived and stops, which is how a scheduled job consumes a landing folder;
the same query definitions run continuously with a processing-time trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from gridlog.functions import epoch_to_timestamp, floor_epoch, int_text, is_success, utc_date
from gridlog.functions.columns import in_timestamp_range
from gridlog.operators.merge import PARTITION, SHARE, day_partition, in_days, merge_archive, merge_partitions
from gridlog.operators.meter import settle
from gridlog.operators.weblog import LOG_TEXT_COLUMNS, typed_log
from gridlog.sources.access_lines import split_access_lines
from gridlog.sources.files import number_lines, relative_source, text_scan
from gridlog.sources.meter_json import split_meter_lines
from gridlog.session import remove_own_folder

LOG_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_TEXT_COLUMNS])

READING_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("Voltage", T.DoubleType()),
    T.StructField("global", T.StructType([T.StructField(f, T.DoubleType())
                                          for f in ("active_power", "intensity", "reactive_power")])),
    T.StructField("submetering", T.StructType([T.StructField(f, T.DoubleType())
                                               for f in ("submeter_1", "submeter_2", "submeter_3")])),
    T.StructField("time", T.LongType()),
])


def run_available(writer: DataStreamWriter) -> None:
    """Runs a streaming query over everything that has arrived, then stops; raises its error."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


# ----------------------------------------------------------------- sources ---

def files_per_batch(max_files: int | None) -> dict[str, int]:
    """Reader options: every file that has arrived goes into one batch unless the caller sets a limit."""
    return {} if max_files is None else {"maxFilesPerTrigger": max_files}


def log_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Converted log files (tab-separated, header, quoting off) as they arrive, with ``source_file``.

    A large file may arrive as a folder that holds it in parts, as Spark writes it; ``source_file``
    is then the folder's path. ``max_files`` counts parts, so a limit may spread them over batches.
    """
    raw = (
        spark.readStream.schema(LOG_TEXT_SCHEMA).option("recursiveFileLookup", "true")
        .option("header", "true").option("sep", "\t").option("quote", "")
        .option("lineSep", "\n").options(**files_per_batch(max_files))
        .csv(folder)
    )
    source = F.regexp_replace(relative_source(spark, folder), r"/part-[0-9]{5}-[^/]*\z", "")
    return raw.select(source.alias("source_file"), *LOG_TEXT_COLUMNS)


def line_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Raw line files as they arrive: ``line, path, block`` straight from a splittable text scan.

    Line numbers are assigned per micro-batch with ``number_lines``, which
    needs the scan's own partitioning, so numbering happens inside the batch
    writer before anything is shuffled.
    """
    return text_scan(spark.readStream.options(**files_per_batch(max_files)), folder)


def reading_file_stream(spark: SparkSession, folder: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Nested meter readings as their files arrive."""
    return (spark.readStream.schema(READING_SCHEMA).option("recursiveFileLookup", "true")
            .options(**files_per_batch(max_files)).format(fmt).load(folder))


# ------------------------------------------------------------------- sinks ---

def batch_folder_writer(df: DataFrame, sink: str, checkpoint: str, mode: str = "update") -> DataStreamWriter:
    """Writes each micro-batch to ``<sink>/batch_id=<n>``, overwriting it if the batch is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)


def read_latest(spark: SparkSession, sink: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The latest version of each key across a batch-folder sink."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(sink)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return rows.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# -------------------------------------------------------------------- jobs ---

def ingest_log_files(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Appends newly arrived log files to the typed log table, each file exactly once and whole.

    A file is never split across micro-batches and the file sink commits a
    batch atomically, so after any number of runs, stops and restarts the
    target holds each file's rows once.
    """
    typed = typed_log(log_file_stream(spark, landing, max_files))
    run_available(typed.writeStream.format("parquet").option("path", target)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(target)


def hourly_success_windows(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Successful requests per UTC hour window, updated as files (and late rows) arrive."""
    rows = log_file_stream(spark, landing, max_files)
    epoch = int_text("time", "bigint")
    ok = rows.where(is_success(int_text("response", "int")) & in_timestamp_range(epoch))
    counts = ok.groupBy(floor_epoch(epoch, 3600).alias("start")).agg(F.count(F.lit(1)).alias("success"))
    out = counts.select(epoch_to_timestamp("start").alias("window_start"),
                        epoch_to_timestamp(F.col("start") + 3600).alias("window_end"), "success")
    run_available(batch_folder_writer(out, sink, checkpoint))
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()),
                           T.StructField("success", T.LongType())])
    return read_latest(spark, sink, ["window_start"], schema)


def dedupe_log_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Forwards each distinct request once, however late or often it is re-sent.

    The sink is a day-partitioned archive and serves as the dedupe state:
    each micro-batch is merged into the days it touches, keeping the smallest
    file name per request. The merge is idempotent, so a batch replayed after a
    failure changes nothing, and no watermark is needed for late rows.
    """
    rows = log_file_stream(spark, landing, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_archive(batch.sparkSession, sink, batch, LOG_TEXT_COLUMNS)

    run_available(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return spark.read.parquet(sink).select("source_file", *LOG_TEXT_COLUMNS)


def _two_sink_writer(source: DataFrame, folder: str, good_sink: str, bad_sink: str, checkpoint: str,
                     parse) -> DataStreamWriter:
    """Numbers each micro-batch's lines, splits them with ``parse`` and writes two batch-folder sinks."""

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch.sparkSession, batch, folder).persist()
        try:
            g, b = parse(lines)
            g.write.mode("overwrite").parquet(f"{good_sink}/batch_id={batch_id}")
            b.write.mode("overwrite").parquet(f"{bad_sink}/batch_id={batch_id}")
        finally:
            lines.unpersist()

    return source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def parse_access_line_stream(spark: SparkSession, landing: str, good_sink: str, bad_sink: str,
                             checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Parses raw access-log lines as files arrive; good requests and bad lines go to two sinks."""
    lines = line_file_stream(spark, landing, max_files)
    run_available(_two_sink_writer(lines, landing, good_sink, bad_sink, checkpoint, split_access_lines))
    return spark.read.parquet(good_sink).drop("batch_id")


def ingest_meter_line_stream(spark: SparkSession, landing: str, good_sink: str, bad_sink: str,
                             checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Reads meter reading files as they arrive into nested rows; bad lines go to quarantine."""
    lines = line_file_stream(spark, landing, max_files)
    run_available(_two_sink_writer(lines, landing, good_sink, bad_sink, checkpoint, split_meter_lines))
    return spark.read.parquet(good_sink).drop("batch_id")


def daily_energy_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Per-meter daily reading counts and active energy, kept current as readings (late or corrected) arrive.

    Each micro-batch is merged into a day-partitioned table of settled
    readings (one per meter and minute, greatest by the settling order), and
    the daily totals of the days it touched are recomputed from that table
    and swapped in. Merges are idempotent and order-free, so a replayed batch
    or a correction arriving days later leaves the same totals as a batch
    run over everything.
    """
    readings = reading_file_stream(spark, landing, fmt, max_files)
    settled_table, daily_table = f"{sink}/settled", f"{sink}/daily"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.select(*READING_SCHEMA.fieldNames()).withColumn(PARTITION, day_partition(F.col("time")))
        keys = ("meter_id", "time")
        scratch = f"{checkpoint}/scratch/{batch_id}-{uuid.uuid4().hex[:8]}"
        merge_partitions(session, settled_table, rows,
                         lambda df: settle(df, (PARTITION, SHARE, *keys)), keys)
        settled = session.read.schema(rows.schema).parquet(settled_table).where(in_days(rows))
        daily = settled.groupBy("meter_id", utc_date("time").alias("date"), PARTITION).agg(
            F.count(F.lit(1)).alias("readings"),
            F.coalesce(F.sum(F.col("global.active_power") * 1000 / 60), F.lit(0.0)).alias("active_wh"))
        daily.write.mode("errorifexists").partitionBy(PARTITION).parquet(f"{scratch}/daily")
        (session.read.schema(daily.schema).parquet(f"{scratch}/daily").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(daily_table))
        remove_own_folder(session, scratch)

    run_available(readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    return spark.read.parquet(daily_table).select("meter_id", "date", "readings", "active_wh")
