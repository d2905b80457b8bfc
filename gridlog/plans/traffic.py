"""Jobs on the web log beyond single reports: gated loads, stores, summaries and returning visitors.

As in the other job modules, each job is a function of ``(spark, data_dir)``, and SQL beside
a job states its result in DuckDB over the same tables.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlog.operators import audience, cache, delivery, json_fields, release, stores, summaries
from gridlog.operators import validation as checks
from gridlog.operators import weblog as ops
from gridlog.plans.weblog import ACCESS_LOG_PARSE_SQL, _DATE, _INT, _REQ
from gridlog.session import read_table, work_path


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def delivery_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Loads the log files that are as complete as announced and reports on every file."""
    tables = (read_table(spark, data_dir, name) for name in ("log_manifest", "access_log", "access_lines"))
    return delivery.load_complete_files(spark, *tables, out or work_path(spark, "delivered-requests"))


DELIVERY_LOAD_SQL = f"""
WITH r AS (
  SELECT source_file, {_INT.format(c='time', t='BIGINT')} AS time FROM access_log
  UNION ALL
  SELECT l.source_file, p.time FROM access_lines l LEFT JOIN ({ACCESS_LOG_PARSE_SQL}) p
    ON l.source_file = p.source_file AND l.line_no = p.line_no),
a AS (SELECT source_file, count(*) AS records, count(time) AS loaded, min(time) AS first_time, max(time) AS last_time
      FROM r GROUP BY source_file),
s AS (SELECT source_file, coalesce(records, 0) AS records, loaded, first_time, last_time,
             CASE WHEN records IS NULL THEN 'missing' WHEN records = expected_records THEN 'loaded' ELSE 'held' END AS status
      FROM log_manifest FULL JOIN a USING (source_file))
SELECT source_file, status, records, CASE WHEN status = 'loaded' THEN loaded ELSE 0 END AS loaded,
       CASE WHEN status = 'loaded' THEN records - loaded ELSE 0 END AS rejected,
       CASE WHEN status = 'loaded' THEN first_time END AS first_time, CASE WHEN status = 'loaded' THEN last_time END AS last_time
FROM s
"""


def store_by_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stores the typed log in one folder per date, compares it with the log, and lists the folders."""
    out = out or work_path(spark, "log-by-day")
    log = _log(spark, data_dir)
    stores.write_by_day(log, out)
    typed = log.withColumns({c: ops.int_text(c, "int") for c in ("response", "bytes")})
    checks.assert_same_rows(typed, spark.read.parquet(out).select(*log.columns), "log by day")
    return stores.day_folders(spark, out)


def lookup_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stores the typed log for lookups by host or time, and tells how much of it one lookup reads."""
    out = out or work_path(spark, "log-lookup")
    log = _log(spark, data_dir)
    stores.write_for_lookup(spark, log, out)
    types = {"time": "bigint", "response": "int", "bytes": "int"}
    columns = ["source_file", "host", "time", "method", "url", "response", "bytes"]
    typed = log.withColumns({c: ops.int_text(c, t) for c, t in types.items()}).select(*columns)
    checks.assert_same_rows(typed, spark.read.parquet(out).select(*columns), "lookup store")
    return stores.lookup_shares(spark, out)


def traffic_summaries(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Weekly traffic from stored daily summaries, to which the log's files were added in two deliveries."""
    table = table or work_path(spark, "traffic-summaries")
    req = ops.requests(_log(spark, data_dir))
    late = F.crc32("source_file") % 2 == 1
    summaries.add_to_summaries(spark, table, req.where(~late))
    return summaries.weekly_report(summaries.add_to_summaries(spark, table, req.where(late)))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the hosts first seen in a week came back in each later week."""
    return audience.weekly_retention(ops.requests(_log(spark, data_dir)))


WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT host, CAST(date_trunc('week', {_DATE}) AS DATE) AS week FROM ({_REQ}) WHERE epoch BETWEEN -62135596800 AND 253402300799),
     f AS (SELECT host, min(week) AS first_week FROM w GROUP BY host),
     c AS (SELECT first_week, (week - first_week) // 7 AS weeks_later, count(*) AS hosts FROM w JOIN f USING (host) GROUP BY 1, 2)
SELECT first_week, weeks_later, hosts, max(hosts) OVER (PARTITION BY first_week) AS group_hosts,
       hosts / max(hosts) OVER (PARTITION BY first_week) AS share FROM c
"""


def entry_exit_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL, the visits that began there, ended there or saw nothing else."""
    return audience.entry_exit_urls(ops.requests(_log(spark, data_dir)))


ENTRY_EXIT_URLS_SQL = f"""
WITH r AS (SELECT host, epoch, url FROM ({_REQ}) WHERE epoch IS NOT NULL AND url IS NOT NULL),
     s AS (SELECT *, row_number() OVER w AS n,
                  CASE WHEN epoch - lag(epoch) OVER w <= 1800 THEN 0 ELSE 1 END AS begins FROM r WINDOW w AS (PARTITION BY host ORDER BY epoch, url)),
     v AS (SELECT *, sum(begins) OVER (PARTITION BY host ORDER BY n) AS visit FROM s),
     e AS (SELECT min_by(url, n) AS entry, max_by(url, n) AS exit, count(DISTINCT url) = 1 AS single FROM v GROUP BY host, visit)
SELECT url, sum(entry)::BIGINT AS entries, sum(exit)::BIGINT AS exits, sum(single)::BIGINT AS only FROM (
  SELECT entry AS url, 1 AS entry, 0 AS exit, single::INTEGER AS single FROM e UNION ALL SELECT exit, 0, 1, 0 FROM e) GROUP BY url
"""


def cache_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many successful requests a cache of the last requested URLs would answer, by its size."""
    return cache.hit_curve(ops.requests(_log(spark, data_dir)))


def anonymous_release(spark: SparkSession, data_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Writes a copy of the log without anything that names a client, and returns it as read back.

    Give the same ``secret`` to get the same pseudonyms for later files; without one, a new
    secret is drawn and forgotten, and nobody can trace the pseudonyms.
    """
    out = out or work_path(spark, "anonymous-log")
    release.anonymous_log(ops.requests(_log(spark, data_dir)), secret or secrets.token_hex(32)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def meter_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that the meters' JSON lines hold, with its types and how often each occurs."""
    return json_fields.field_types(read_table(spark, data_dir, "meter_lines"))
