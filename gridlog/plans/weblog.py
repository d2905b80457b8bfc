"""Web-log jobs over the converted access log (``access_log``) and raw lines (``access_lines``).

Every job is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns a DataFrame. Jobs with a storage step
(Parquet archive, export) write under the session's shared work folder and
return what they read back, after checking it against what they wrote.

SQL constants beside a job state the same result in DuckDB over the same
tables; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlog.functions import int_text, text_to_epoch, utc_datetime_text
from gridlog.operators import sampling, sessions
from gridlog.operators import validation as checks
from gridlog.operators import weblog as ops
from gridlog.session import list_files, read_table, work_path
from gridlog.sources import files
from gridlog.sources.access_lines import split_access_lines, write_parsed_lines


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _req(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.requests(_log(spark, data_dir))


# DuckDB fragments shared by the SQL below: integer typing of text and UTC calendar fields.
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"
_REQ = (
    "SELECT source_file, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, "
    "method, url, " + _INT.format(c="time", t="BIGINT") + " AS epoch, "
    + _INT.format(c="response", t="INTEGER") + " AS response, "
    + _INT.format(c="bytes", t="INTEGER") + " AS bytes FROM access_log"
)
_DATE = "(DATE '1970-01-01' + CAST(floor(epoch / 86400) AS INTEGER))"
_TS = "make_timestamp(CAST({e} AS BIGINT) * 1000000)"
_SAMPLED = (
    "SELECT * FROM access_log WHERE "
    "('0x' || substr(md5('3:' || concat_ws(':', host, time, url)), 1, 8))::BIGINT < 429496729"
)


# ------------------------------------------------------------ core jobs ---

def success_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful requests (2xx) per UTC hour of day, all days pooled."""
    return ops.success_by_hour(_req(spark, data_dir))


SUCCESS_BY_HOUR_SQL = f"""
SELECT CAST(((epoch % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS hour, count(*) AS count
FROM ({_REQ}) WHERE response >= 200 AND response < 300 GROUP BY 1
"""


def success_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful requests per exact URL, most requested first."""
    return ops.success_by_url(_req(spark, data_dir))


SUCCESS_BY_URL_SQL = f"""
SELECT url, count(*) AS count FROM ({_REQ}) WHERE response >= 200 AND response < 300
GROUP BY url ORDER BY count DESC, url ASC NULLS FIRST
"""


def url_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per exact URL over all statuses, globally sorted most first."""
    return ops.url_counts_sorted(_log(spark, data_dir))


URL_COUNTS_SORTED_SQL = """
SELECT url, count(*) AS count FROM access_log GROUP BY url ORDER BY count DESC, url ASC NULLS FIRST
"""


def top_urls_export(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 10) -> DataFrame:
    """The ten most requested URLs of the 10% keyed sample, any status, stored in a new folder.

    The write refuses an existing folder; the stored rows are read back.
    """
    out = out or work_path(spark, "top-urls")
    top = ops.top_k(sampling.sample_log(_log(spark, data_dir)).select("url"), "url", k)
    files.write_parquet_once(top.coalesce(1), out)
    return files.read_parquet(spark, out)


TOP_URLS_EXPORT_SQL = f"""
SELECT url, count(*) AS count FROM ({_SAMPLED}) GROUP BY url
ORDER BY count DESC, url ASC NULLS FIRST LIMIT 10
"""


def first_rows(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """A stable preview: the earliest ``n`` requests under a total order."""
    return ops.first_rows(_log(spark, data_dir), n)


FIRST_ROWS_SQL = f"""
SELECT source_file, host, logname, time, method, url, response, bytes FROM access_log
ORDER BY {_INT.format(c='time', t='BIGINT')} ASC NULLS LAST, source_file ASC NULLS FIRST, host ASC NULLS FIRST,
         url ASC NULLS FIRST, method ASC NULLS FIRST, response ASC NULLS FIRST, bytes ASC NULLS FIRST,
         logname ASC NULLS FIRST, time ASC NULLS FIRST
LIMIT 500
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the converted log and of the raw log lines."""
    return ops.row_counts({"access_log": _log(spark, data_dir),
                           "access_lines": read_table(spark, data_dir, "access_lines")})


ROW_COUNT_SQL = """
SELECT 'access_log' AS table_name, count(*) AS rows FROM access_log
UNION ALL SELECT 'access_lines', count(*) FROM access_lines
"""


def epoch_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch -> 'yyyy-MM-dd HH:mm:ss' (UTC) -> epoch for every request, to check the round trip."""
    epoch = int_text("time", "bigint")
    typed = _log(spark, data_dir).select("time", epoch.alias("epoch"))
    text = utc_datetime_text("epoch")
    return typed.select("time", "epoch", text.alias("unixtime"), text_to_epoch(text).alias("epoch_back"))


EPOCH_ROUND_TRIP_SQL = f"""
SELECT time, epoch, strftime({_TS.format(e='epoch')}, '%Y-%m-%d %H:%M:%S') AS unixtime, epoch AS epoch_back
FROM (SELECT time, {_INT.format(c='time', t='BIGINT')} AS epoch FROM access_log)
"""


def typed_load(spark: SparkSession, folder: str, out: str | None = None, multi_line: bool = False) -> DataFrame:
    """Reads every log file of a folder (comma-separated, with header) and stores the typed table as Parquet (overwrite).

    Text columns pass unchanged: a field "" is empty text, one without quotes NULL.
    Set ``multi_line`` where fields may hold line breaks.
    """
    out = out or work_path(spark, "typed-log")
    log = files.read_csv_header(spark, folder, multi_line=multi_line, keep_empty=True)
    files.write_parquet(ops.typed_log(log), out, mode="overwrite")
    return files.read_parquet(spark, out)


TYPED_LOAD_SQL = f"""
SELECT source_file, host, logname, time, method, url,
       {_INT.format(c='response', t='INTEGER')} AS response, {_INT.format(c='bytes', t='INTEGER')} AS bytes,
       strftime({_TS.format(e='e')}, '%Y-%m-%d %H:%M:%S') AS unixtime, {_TS.format(e='e')} AS timestamp
FROM (SELECT *, {_INT.format(c='time', t='BIGINT')} AS e FROM access_log)
"""


def quarantine_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows whose time, status or size cannot be typed, with the reason; good rows go to the typed table.

    One pass over the log stores both tables as the two partitions of one
    write; the quarantine table is returned as read back.
    """
    out = out or work_path(spark, "log-quarantine")
    _, rejected = ops.write_typed_and_rejected(spark, _log(spark, data_dir), out)
    return rejected


QUARANTINE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {_INT.format(c='time', t='BIGINT')} IS NULL THEN 'time'
                 WHEN {_INT.format(c='response', t='INTEGER')} IS NULL THEN 'response'
                 WHEN NOT coalesce(bytes = '-' OR {_INT.format(c='bytes', t='INTEGER')} IS NOT NULL, false) THEN 'bytes'
            END AS reason
  FROM access_log) WHERE reason IS NOT NULL
"""


# -------------------------------------------------------- calendar reports ---

def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: requests, successes, bytes served and distinct client hosts."""
    return ops.daily_traffic(_req(spark, data_dir))


DAILY_TRAFFIC_SQL = f"""
SELECT {_DATE} AS date, count(*) AS requests,
       count(*) FILTER (WHERE response >= 200 AND response < 300) AS success,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_total, count(DISTINCT host) AS distinct_hosts
FROM ({_REQ}) WHERE epoch IS NOT NULL GROUP BY 1
"""


def hourly_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and successes for every UTC calendar hour with rows."""
    return ops.hourly_by_day(_req(spark, data_dir))


HOURLY_BY_DAY_SQL = f"""
SELECT {_TS.format(e='epoch - (((epoch % 3600) + 3600) % 3600)')} AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE response >= 200 AND response < 300) AS success
FROM ({_REQ}) WHERE epoch IS NOT NULL GROUP BY 1
"""


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests per UTC calendar hour answered with a client or server error."""
    return ops.error_rate_by_hour(_req(spark, data_dir))


ERROR_RATE_BY_HOUR_SQL = f"""
SELECT hour_start, requests, errors, errors::DOUBLE / requests AS error_rate FROM (
  SELECT {_TS.format(e='epoch - (((epoch % 3600) + 3600) % 3600)')} AS hour_start, count(*) AS requests,
         count(*) FILTER (WHERE response >= 400) AS errors
  FROM ({_REQ}) WHERE epoch IS NOT NULL GROUP BY 1)
"""


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC date and status class."""
    return ops.status_mix(_req(spark, data_dir))


_CLASS = ("CASE WHEN response BETWEEN 200 AND 599 THEN CAST(response // 100 AS VARCHAR) || 'xx' "
          "ELSE 'other' END")
STATUS_MIX_SQL = f"""
SELECT {_DATE} AS date, {_CLASS} AS status_class, count(*) AS requests
FROM ({_REQ}) WHERE epoch IS NOT NULL GROUP BY 1, 2
"""


def local_hour_counts(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Requests per local calendar hour in a named zone, as the site's operators see their day."""
    return ops.local_hour_counts(_req(spark, data_dir), zone)


LOCAL_HOUR_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS local_date, CAST(hour(ts) AS INTEGER) AS local_hour, count(*) AS requests
FROM (SELECT timezone('America/New_York', to_timestamp(epoch)) AS ts FROM ({_REQ}) WHERE epoch IS NOT NULL)
GROUP BY 1, 2
"""


def peak_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest UTC minute of each date and its request count."""
    return ops.peak_minutes(_req(spark, data_dir))


PEAK_MINUTES_SQL = f"""
SELECT date, {_TS.format(e='minute')} AS peak_minute, requests FROM (
  SELECT {_DATE.replace('epoch', 'minute')} AS date, minute, requests,
         row_number() OVER (PARTITION BY {_DATE.replace('epoch', 'minute')} ORDER BY requests DESC, minute) AS rn
  FROM (SELECT epoch - (((epoch % 60) + 60) % 60) AS minute, count(*) AS requests
        FROM ({_REQ}) WHERE epoch IS NOT NULL GROUP BY 1))
WHERE rn = 1
"""


# ------------------------------------------------------------ host reports ---

def top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten client hosts with most requests, with the bytes they received."""
    return ops.top_hosts(_req(spark, data_dir), k)


TOP_HOSTS_SQL = f"""
SELECT host, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_total
FROM ({_REQ}) GROUP BY host ORDER BY requests DESC, host LIMIT 10
"""


def bursty_hosts(spark: SparkSession, data_dir: str, threshold: int = 60) -> DataFrame:
    """Hosts that sent more than ``threshold`` requests in a single UTC minute."""
    return ops.bursty_hosts(_req(spark, data_dir), threshold)


BURSTY_HOSTS_SQL = f"""
SELECT host, {_TS.format(e='m')} AS minute, count(*) AS requests, count(DISTINCT url) AS distinct_urls
FROM (SELECT host, url, epoch - (((epoch % 60) + 60) % 60) AS m FROM ({_REQ}) WHERE epoch IS NOT NULL)
GROUP BY host, m HAVING count(*) > 60
"""


def file_overlap_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts present in both the July and August 2025 log files, with their requests in each."""
    return ops.file_overlap_hosts(_req(spark, data_dir), "2025-07", "2025-08")


FILE_OVERLAP_HOSTS_SQL = f"""
SELECT host, count(*) FILTER (WHERE contains(source_file, '2025-07')) AS requests_07,
             count(*) FILTER (WHERE contains(source_file, '2025-08')) AS requests_08
FROM ({_REQ}) GROUP BY host HAVING requests_07 > 0 AND requests_08 > 0
"""


def new_hosts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: distinct hosts, first-time hosts and returning hosts."""
    return ops.new_hosts_by_day(_req(spark, data_dir))


NEW_HOSTS_BY_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT host, {_DATE} AS date FROM ({_REQ}) WHERE epoch IS NOT NULL),
     f AS (SELECT host, min(date) AS first_date FROM d GROUP BY host)
SELECT date, count(*) AS hosts, count(*) FILTER (WHERE date = first_date) AS new_hosts,
       count(*) - count(*) FILTER (WHERE date = first_date) AS returning
FROM d JOIN f USING (host) GROUP BY date
"""


def host_domain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct hosts per client top-level domain, with a grand total."""
    return ops.host_domain_rollup(_req(spark, data_dir))


HOST_DOMAIN_ROLLUP_SQL = f"""
WITH r AS (SELECT host, CASE WHEN regexp_full_match(host, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
                             AND list_bool_and(list_transform(string_split(host, '.'), lambda x: CAST(x AS INTEGER) <= 255))
                        THEN 'ip' ELSE string_split(host, '.')[-1] END AS domain FROM ({_REQ}))
SELECT domain, count(*) AS requests, count(DISTINCT host) AS distinct_hosts FROM r GROUP BY ROLLUP (domain)
"""


def host_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Visits per client host, split by more than thirty minutes of silence."""
    return sessions.host_sessions(_req(spark, data_dir), gap)


HOST_SESSIONS_SQL = f"""
WITH r AS (SELECT host, epoch, url FROM ({_REQ}) WHERE epoch IS NOT NULL),
     s AS (SELECT host, epoch, CASE WHEN lag(epoch) OVER w IS NULL OR epoch - lag(epoch) OVER w > 1800
                                    THEN 1 ELSE 0 END AS new_s
           FROM (SELECT DISTINCT host, epoch FROM r) WINDOW w AS (PARTITION BY host ORDER BY epoch)),
     n AS (SELECT host, epoch, sum(new_s) OVER (PARTITION BY host ORDER BY epoch) AS sid FROM s)
SELECT host, {_TS.format(e='min(epoch)')} AS session_start, {_TS.format(e='max(epoch)')} AS session_end,
       count(*) AS requests, count(DISTINCT url) AS distinct_urls
FROM r JOIN n USING (host, epoch) GROUP BY host, sid
"""


def daily_visits(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Visits per UTC day (by visit start): count, requests, single-request visits and mean length."""
    return sessions.daily_visits(sessions.host_sessions(_req(spark, data_dir), gap))


DAILY_VISITS_SQL = f"""
WITH v AS ({HOST_SESSIONS_SQL})
SELECT CAST(session_start AS DATE) AS date, count(*) AS visits, sum(requests)::BIGINT AS requests,
       count(*) FILTER (WHERE requests = 1) AS single_request_visits,
       avg(epoch(session_end) - epoch(session_start)) AS avg_seconds,
       count(*) FILTER (WHERE requests = 1) / count(*) AS single_request_share
FROM v GROUP BY 1
"""


def url_transitions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Counts of consecutive URL pairs within visits, for navigation analysis."""
    return sessions.url_transitions(_req(spark, data_dir), gap)


URL_TRANSITIONS_SQL = f"""
WITH r AS (SELECT host, epoch, url FROM ({_REQ}) WHERE epoch IS NOT NULL AND url IS NOT NULL),
     o AS (SELECT url AS from_url, lead(url) OVER w AS to_url, lead(epoch) OVER w - epoch AS gap
           FROM r WINDOW w AS (PARTITION BY host ORDER BY epoch, url))
SELECT from_url, to_url, count(*) AS transitions FROM o WHERE to_url IS NOT NULL AND gap <= 1800
GROUP BY 1, 2
"""


def bot_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifies client hosts as automated or human from their request behaviour."""
    return sessions.classify_hosts(sessions.host_behaviour(_req(spark, data_dir)))


def bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 3) -> DataFrame:
    """Spark's seeded 10% row sample of the log (draws depend on how the input is partitioned)."""
    return sampling.bernoulli_sample(read_table(spark, data_dir, "access_log"), fraction, seed)


# ------------------------------------------------------------ url reports ---

def not_found_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten URLs most often answered with 404."""
    return ops.not_found_urls(_req(spark, data_dir), k)


NOT_FOUND_URLS_SQL = f"""
SELECT url, count(*) AS not_found FROM ({_REQ}) WHERE response = 404 AND url IS NOT NULL
GROUP BY url ORDER BY not_found DESC, url LIMIT 10
"""


def bytes_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL: requests, sized replies, total and largest reply size."""
    return ops.bytes_by_url(_req(spark, data_dir))


BYTES_BY_URL_SQL = f"""
SELECT url, count(*) AS requests, count(bytes) AS sized, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_total,
       max(bytes) AS bytes_max
FROM ({_REQ}) GROUP BY url
"""


def path_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by site section and status class, with section subtotals and a grand total."""
    return ops.path_rollup(_req(spark, data_dir))


PATH_ROLLUP_SQL = f"""
SELECT section, status_class, count(*) AS requests FROM (
  SELECT CASE WHEN starts_with(url, '/') THEN split_part(substr(url, 2), '/', 1) ELSE '?' END AS section,
         {_CLASS} AS status_class
  FROM ({_REQ}) WHERE url IS NOT NULL)
GROUP BY ROLLUP (section, status_class)
"""


def method_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts for every method and status combination, with all-method and all-status totals."""
    return ops.method_status_cube(_req(spark, data_dir))


METHOD_STATUS_CUBE_SQL = f"""
SELECT CAST(grouping(method, response) AS INTEGER) AS level, method, response, count(*) AS requests
FROM ({_REQ}) GROUP BY CUBE (method, response)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows delivered more than once, with their number of copies."""
    return ops.exact_duplicates(_log(spark, data_dir))


EXACT_DUPLICATES_SQL = """
SELECT source_file, host, logname, time, method, url, response, bytes, count(*) AS copies
FROM access_log GROUP BY ALL HAVING count(*) >= 2
"""


# ------------------------------------------------------------ approximate ---

def distinct_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: exact requests and an estimate of distinct client hosts in fixed memory."""
    return ops.distinct_hosts_approx(_req(spark, data_dir))


def bytes_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 reply size per status class."""
    return ops.bytes_quantiles_approx(_req(spark, data_dir))


def heavy_hitter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs drawing at least one percent of all requests, with counts estimated in one pass."""
    return ops.heavy_hitter_urls(_log(spark, data_dir))


HEAVY_HITTER_URLS_SQL = """
SELECT url, count(*) AS est_count FROM access_log WHERE url IS NOT NULL GROUP BY url
HAVING count(*) >= 0.01 * (SELECT count(*) FROM access_log WHERE url IS NOT NULL)
"""


def sampled_hourly_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful requests per UTC hour of day, estimated from the keyed 10% sample."""
    return ops.sampled_hourly_estimate(_log(spark, data_dir))


SAMPLED_HOURLY_ESTIMATE_SQL = f"""
SELECT hour, count(*) AS sampled, 10 * count(*) AS estimate FROM (
  SELECT CAST(((epoch % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS hour, response
  FROM ({_REQ.replace('FROM access_log', 'FROM (' + _SAMPLED + ')')}))
WHERE response >= 200 AND response < 300 GROUP BY hour
"""


# ------------------------------------------------------ storage and checks ---

def sample_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stores the keyed 10% sample of the untyped log as Parquet and checks the copy read back.

    The write replaces earlier output; the written files are listed and the
    copy must hold exactly the sampled rows.
    """
    out = out or work_path(spark, "sample-archive")
    sample = sampling.sample_log(_log(spark, data_dir))
    files.write_parquet(sample, out, mode="overwrite")
    if not [p for p, _ in list_files(spark, out) if p.endswith(".parquet")]:
        if sample.limit(1).count():
            raise checks.LoadMismatch(f"no data files written under {out}")
    copy = files.read_parquet(spark, out)
    checks.assert_same_rows(sample, copy, "sample archive")
    return copy


SAMPLE_ARCHIVE_SQL = _SAMPLED


def parquet_round_trip(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Writes the log over existing Parquet output (replacing it) and reads the folder back."""
    log = _log(spark, data_dir)
    files.write_parquet(log, out, mode="overwrite")
    return files.read_parquet(spark, out)


def parquet_create_once(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the log to a new Parquet folder; a second write must fail and change nothing."""
    out = out or work_path(spark, "create-once")
    log = _log(spark, data_dir)
    files.write_parquet_once(log, out)
    before = sorted(list_files(spark, out))
    try:
        files.write_parquet_once(log, out)
    except Exception as err:
        if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
            raise
    else:
        raise checks.LoadMismatch(f"second write to {out} did not fail")
    if sorted(list_files(spark, out)) != before:
        raise checks.LoadMismatch(f"failed second write changed {out}")
    return files.read_parquet(spark, out)


ACCESS_LOG_SQL = "SELECT * FROM access_log"


def verify_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the log to a new Parquet folder, reads it back and counts rows lost and added."""
    out = out or work_path(spark, "verify-load")
    log = _log(spark, data_dir)
    files.write_parquet_once(log, out)
    return checks.load_diff(log, files.read_parquet(spark, out))


VERIFY_LOAD_SQL = """
SELECT count(*) AS rows_source, count(*) AS rows_copy, 0::BIGINT AS lost, 0::BIGINT AS added FROM access_log
"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced record counts against rows delivered per file, flagging short, missing and unannounced files."""
    delivered = _log(spark, data_dir).select("source_file").unionByName(
        read_table(spark, data_dir, "access_lines").select("source_file"))
    return checks.reconcile_counts(read_table(spark, data_dir, "log_manifest"), delivered)


RECONCILE_COUNTS_SQL = """
WITH a AS (SELECT source_file, count(*) AS actual FROM
             (SELECT source_file FROM access_log UNION ALL SELECT source_file FROM access_lines) GROUP BY 1)
SELECT coalesce(m.source_file, a.source_file) AS source_file, m.expected_records AS expected, a.actual,
       CASE WHEN a.actual IS NULL THEN 'missing' WHEN m.expected_records IS NULL THEN 'unexpected'
            WHEN m.expected_records <> a.actual THEN 'mismatch' ELSE 'ok' END AS status
FROM log_manifest m FULL OUTER JOIN a ON m.source_file = a.source_file
"""


# ------------------------------------------------------------- raw lines ---

def access_log_parse(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parses raw common-log-format lines into the request table, quarantining lines that do not parse.

    One pass: every line is parsed once and stored with its outcome, so the
    request table and the quarantine table are two partitions of one write.
    """
    out = out or work_path(spark, "access-parse")
    requests_table, _ = write_parsed_lines(spark, read_table(spark, data_dir, "access_lines"), out)
    return requests_table


# DuckDB: raw lines parsed with the same pattern and a strict date parse.
_PARSED_LINES = r"""
SELECT source_file, line_no, g.host AS host, g.logname AS logname, epoch(try_strptime(g.stamp, '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS time,
       g.method AS method, g.url AS url, nullif(g.protocol, '') AS protocol, CAST(g.status AS INTEGER) AS response,
       CASE WHEN g.bytes = '-' THEN NULL ELSE TRY_CAST(g.bytes AS INTEGER) END AS bytes
FROM (SELECT source_file, line_no,
             regexp_extract(line, '^(\S+) (\S+) (\S+) \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "(\S+) (.*?)(?: (HTTP/[0-9]+\.[0-9]+))?" ([0-9]{3}) ([0-9]+|-)$',
                            ['host', 'logname', 'user', 'stamp', 'method', 'url', 'protocol', 'status', 'bytes']) AS g
      FROM access_lines)
WHERE g.stamp <> '' AND try_strptime(g.stamp, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
"""
ACCESS_LOG_PARSE_SQL = _PARSED_LINES


def lines_vs_tsv_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed request table from both sources: converted rows and parsed raw lines."""
    converted = _log(spark, data_dir).select(
        "source_file", "host", int_text("time", "bigint").alias("time"), "method", "url",
        int_text("response", "int").alias("response"), int_text("bytes", "int").alias("bytes"))
    good, _ = split_access_lines(read_table(spark, data_dir, "access_lines"))
    return converted.unionByName(good.select(*converted.columns))


LINES_VS_TSV_UNION_SQL = f"""
SELECT source_file, host, {_INT.format(c='time', t='BIGINT')} AS time, method, url,
       {_INT.format(c='response', t='INTEGER')} AS response, {_INT.format(c='bytes', t='INTEGER')} AS bytes
FROM access_log
UNION ALL
SELECT source_file, host, time, method, url, response, bytes FROM ({_PARSED_LINES})
"""
