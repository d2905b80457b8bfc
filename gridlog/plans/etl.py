"""End-to-end jobs over delivered files: the web-log job, the meter job and JSON-lines ingest.

These take folders of delivered files rather than tables: the web-log job
reads tab-separated converted logs, the meter job reads a folder of JSON
reading parts, and ingest reads raw JSON-lines batch files. Outputs go
under a caller-given folder (normally below the session's work folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlog.operators import flatten, sampling
from gridlog.operators.merge import merge_archive
from gridlog.operators import validation as checks
from gridlog.operators import weblog as ops
from gridlog.session import read_table, work_path
from gridlog.sources import files
from gridlog.sources.meter_json import write_classified_lines
from gridlog.streaming.jobs import READING_SCHEMA


def weblog_job(spark: SparkSession, log_folder: str, out: str, fraction: float = 0.1, seed: int = 3,
               k: int = 10) -> DataFrame:
    """The whole web-log job: read, sample, type, report, archive and export.

    1. Read every tab-separated log file under ``log_folder`` (header names, all text).
    2. Keep the keyed ``fraction`` sample (seed ``seed``).
    3. Archive the untyped sample as Parquet (replacing earlier output) and
       check the copy read back; the later steps read the columnar copy
       instead of parsing the text files again.
    4. Type status, size and time; report successful requests per UTC hour of
       day and per URL (most first) to ``out/success_by_hour`` and ``out/success_by_url``.
    5. Export the ``k`` most requested URLs of the sample, any status, to a new
       folder ``out/top_urls`` (failing if it exists) and return them as read back.
    """
    log = files.read_tsv_raw(spark, log_folder)
    sample = sampling.sample_log(log, fraction, seed)
    files.write_parquet(sample, f"{out}/sample", mode="overwrite")
    archived = files.read_parquet(spark, f"{out}/sample")
    checks.assert_same_rows(sample, archived, "sample archive")
    req = ops.requests(archived)
    files.write_parquet(ops.success_by_hour(req), f"{out}/success_by_hour")
    files.write_parquet(ops.success_by_url(req), f"{out}/success_by_url")
    top = ops.top_k(archived.select("url"), "url", k)
    files.write_parquet_once(top.coalesce(1), f"{out}/top_urls")
    return files.read_parquet(spark, f"{out}/top_urls")


def meter_job(spark: SparkSession, json_folder: str, export_uri: str, jdbc_url: str | None = None,
              jdbc_table: str = "meter_readings_flat", jdbc_properties: dict | None = None) -> DataFrame:
    """The whole meter job: read the JSON folder, split time, flatten, check columns, load.

    The flat table is exported as Parquet part files to ``export_uri`` and,
    when ``jdbc_url`` is given, loaded into a database table (contents
    replaced). Returns the flat table as read back from the export, after
    checking that it holds exactly the rows written.
    """
    readings = files.read_json_folder(spark, json_folder, schema=READING_SCHEMA).drop("source_file")
    flat = flatten.flatten_meter(readings)
    files.export_dataset(flat, export_uri)
    copy = files.read_dataset(spark, export_uri, flat)
    checks.assert_same_rows(flat, copy, f"export to {export_uri}")
    if jdbc_url:
        files.write_jdbc(flat, jdbc_url, jdbc_table, jdbc_properties)
        loaded = files.read_jdbc(spark, jdbc_url, jdbc_table, jdbc_properties).select(*flat.columns)
        checks.assert_same_rows(flat, loaded, f"database table {jdbc_table}")
    return copy


def ingest_meter_json(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Reads a folder of JSON-lines reading files into nested rows, quarantining bad lines.

    Every line is classified and parsed once; readings (with file and line
    number), quarantined lines (with their text) and blank lines are stored
    as the partitions of one table under ``out``, checked to cover every
    input line exactly once, and the readings are returned.
    """
    good, _ = write_classified_lines(spark, files.read_lines_numbered(spark, folder), out)
    return good


ARCHIVE_KEY = ("host", "logname", "time", "method", "url", "response", "bytes")


def archive_merge(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Merges log deliveries into an archive holding each distinct request once.

    Deliveries are merged newest file first, then all earlier files, then
    the newest file again (a re-delivery); each merge rewrites only the days
    it touches, and the archive after the last merge is returned.
    """
    archive = archive or work_path(spark, "log-archive")
    log = read_table(spark, data_dir, "access_log")
    newest = log.agg(F.max("source_file")).scalar()
    latest = log.where(F.col("source_file") == newest)
    others = log.where(F.col("source_file") != newest)
    current = None
    for batch in (latest, others, latest):
        current = merge_archive(spark, f"{archive}/table", batch, ARCHIVE_KEY)
    return current
