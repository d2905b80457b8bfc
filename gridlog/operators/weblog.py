"""Web-log operators: typing the converted log and the traffic reports built on it.

Input is the converted access log as text (``source_file, host, logname,
time, method, url, response, bytes``). Every report is a single declarative
plan: filters and projections reach the Parquet scan, aggregations run as a
partial (map-side) aggregate before the shuffle, so a URL or host holding a
large share of all rows is combined on every executor before it is
exchanged, and top-k reports plan as ``TakeOrderedAndProject`` instead of a
full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlog.functions import (
    epoch_to_timestamp,
    floor_epoch,
    in_timestamp_range,
    int_text,
    is_success,
    local_wall_time,
    lower_ascii,
    status_class,
    utc_date,
    utc_datetime_text,
    utc_hour,
)
from gridlog.operators.sampling import sample_log
from gridlog.session import open_partitions, work_path

LOG_TEXT_COLUMNS = ("host", "logname", "time", "method", "url", "response", "bytes")
LOG_COLUMNS = ("source_file", *LOG_TEXT_COLUMNS)


# ---------------------------------------------------------------- typing ---

def typed_log(log: DataFrame) -> DataFrame:
    """Converted log with typed status, size and time.

    Text columns pass unchanged; ``response`` and ``bytes`` become 32-bit
    integers; ``unixtime`` is the request second as UTC text and
    ``timestamp`` its instant. Bad values become NULL; no row is dropped.
    """
    epoch = int_text("time", "bigint")
    return log.select(
        "source_file", "host", "logname", "time", "method", "url",
        int_text("response", "int").alias("response"),
        int_text("bytes", "int").alias("bytes"),
        utc_datetime_text(epoch).alias("unixtime"),
        epoch_to_timestamp(epoch).alias("timestamp"),
    )


def requests(log: DataFrame) -> DataFrame:
    """Analysis view of the log: lower-cased host, epoch seconds, typed status and size."""
    return log.select(
        "source_file",
        lower_ascii("host").alias("host"),
        "method",
        "url",
        int_text("time", "bigint").alias("epoch"),
        int_text("response", "int").alias("response"),
        int_text("bytes", "int").alias("bytes"),
    )


def reject_reason(log: DataFrame) -> Column:
    """Why a row cannot be typed: 'time', else 'response', else 'bytes'; NULL when it can."""
    bytes_ok = (F.col("bytes") == "-") | int_text("bytes", "int").isNotNull()
    return (
        F.when(int_text("time", "bigint").isNull(), F.lit("time"))
        .when(int_text("response", "int").isNull(), F.lit("response"))
        .when(~F.coalesce(bytes_ok, F.lit(False)), F.lit("bytes"))
    )


def write_typed_and_rejected(spark, log: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Types the log once and stores typed rows and rejected rows as one table split by ``outcome``.

    Returns (typed table, rejected rows with ``reason``) as read back, each a
    partition-pruned read of ``out``; raises if they do not add up to the input.
    """
    reason = reject_reason(log)
    epoch = int_text("time", "bigint")
    ok = reason.isNull()
    table = log.select(
        "source_file", "host", "logname", "time", "method", "url",
        F.when(~ok, F.col("response")).alias("raw_response"),
        F.when(~ok, F.col("bytes")).alias("raw_bytes"),
        F.when(ok, int_text("response", "int")).alias("response"),
        F.when(ok, int_text("bytes", "int")).alias("bytes"),
        F.when(ok, utc_datetime_text(epoch)).alias("unixtime"),
        F.when(ok, epoch_to_timestamp(epoch)).alias("timestamp"),
        reason.alias("reason"),
        F.when(ok, F.lit("typed")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    with open_partitions(spark, 2):
        table.write.mode("overwrite").partitionBy("outcome").parquet(out)
    stored = spark.read.schema(table.schema).parquet(out)
    typed = stored.where(F.col("outcome") == "typed").select(
        "source_file", "host", "logname", "time", "method", "url", "response", "bytes", "unixtime", "timestamp")
    rejected = stored.where(F.col("outcome") == "rejected").select(
        "source_file", "host", "logname", "time", "method", "url",
        F.col("raw_response").alias("response"), F.col("raw_bytes").alias("bytes"), "reason")
    total = log.count()
    if typed.count() + rejected.count() != total:
        raise AssertionError(f"typed and rejected rows do not add up to the {total} input rows")
    return typed, rejected


# ---------------------------------------------------------- counts/top-k ---

def count_desc(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Rows per ``key`` (NULL is one group), most first, ties by key with NULL first."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_first())
    )


def top_k(df: DataFrame, key: str, k: int, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent values of ``key``; plans as TakeOrderedAndProject."""
    return count_desc(df, key, count_name).limit(k)


def url_counts_sorted(log: DataFrame) -> DataFrame:
    """Requests per exact URL over all statuses, globally sorted most first."""
    return count_desc(log.select("url"), "url")


def success_by_hour(req: DataFrame) -> DataFrame:
    """Successful requests per UTC hour of day, all days pooled; NULL hour for NULL time."""
    return (
        req.where(is_success("response"))
        .groupBy(utc_hour("epoch").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def success_by_url(req: DataFrame) -> DataFrame:
    """Successful requests per exact URL, most first."""
    return count_desc(req.where(is_success("response")).select("url"), "url")


def first_rows(log: DataFrame, n: int = 500) -> DataFrame:
    """The earliest ``n`` requests under a total order (typed time, then the text columns)."""
    epoch = int_text("time", "bigint")
    ordered = log.orderBy(
        epoch.asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ("source_file", "host", "url", "method", "response", "bytes",
                                               "logname", "time")],
    )
    return ordered.limit(n).select(*LOG_COLUMNS)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (0 for an empty table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- calendar reports ---

def _timed(req: DataFrame) -> DataFrame:
    """Requests with a time that has a calendar date (years 1 to 9999)."""
    return req.where(in_timestamp_range("epoch"))


def daily_traffic(req: DataFrame) -> DataFrame:
    """Per UTC date: requests, successes, bytes served and distinct hosts."""
    return (
        _timed(req).groupBy(utc_date("epoch").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(is_success("response")).alias("success"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_total"),
            F.count_distinct("host").alias("distinct_hosts"),
        )
    )


def hourly_by_day(req: DataFrame) -> DataFrame:
    """Requests and successes for every calendar hour (UTC) that has rows."""
    return (
        _timed(req).groupBy(epoch_to_timestamp(floor_epoch("epoch", 3600)).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_success("response")).alias("success"))
    )


def error_rate_by_hour(req: DataFrame) -> DataFrame:
    """Share of requests per calendar hour answered with status >= 400."""
    return (
        _timed(req).groupBy(epoch_to_timestamp(floor_epoch("epoch", 3600)).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("requests"),
             F.count_if(F.coalesce(F.col("response") >= 400, F.lit(False))).alias("errors"))
        .withColumn("error_rate", F.col("errors").cast("double") / F.col("requests"))
    )


def status_mix(req: DataFrame) -> DataFrame:
    """Requests per UTC date and status class."""
    return (
        _timed(req).groupBy(utc_date("epoch").alias("date"), status_class("response").alias("status_class"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def local_hour_counts(req: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Requests per local calendar hour in ``zone``, daylight saving applied."""
    wall = local_wall_time("epoch", zone)
    return (
        _timed(req).groupBy(F.to_date(wall).alias("local_date"), F.hour(wall).cast("int").alias("local_hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def peak_minutes(req: DataFrame) -> DataFrame:
    """Busiest UTC minute of each date (earliest on a tie) and its request count."""
    per_minute = (
        _timed(req).groupBy(floor_epoch("epoch", 60).alias("minute"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    best = (
        per_minute.groupBy(utc_date("minute").alias("date"))
        .agg(F.min(F.struct((-F.col("requests")).alias("neg"), F.col("minute"))).alias("best"))
    )
    return best.select(
        "date",
        epoch_to_timestamp(F.col("best.minute")).alias("peak_minute"),
        (-F.col("best.neg")).alias("requests"),
    )


# --------------------------------------------------------- host reports ---

def top_hosts(req: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most requests (ties by host), with bytes received."""
    return (
        req.groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_total"))
        .orderBy(F.col("requests").desc(), F.col("host").asc())
        .limit(k)
    )


def bursty_hosts(req: DataFrame, threshold: int = 60) -> DataFrame:
    """(host, UTC minute) pairs with more than ``threshold`` requests."""
    return (
        _timed(req).groupBy("host", floor_epoch("epoch", 60).alias("m"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("url").alias("distinct_urls"))
        .where(F.col("requests") > threshold)
        .select("host", epoch_to_timestamp("m").alias("minute"), "requests", "distinct_urls")
    )


def file_overlap_hosts(req: DataFrame, first: str = "2025-07", second: str = "2025-08") -> DataFrame:
    """Hosts present in both monthly files (by file name), with their requests in each."""
    a, b = f"requests_{first[-2:]}", f"requests_{second[-2:]}"
    return (
        req.groupBy("host")
        .agg(F.count_if(F.col("source_file").contains(first)).alias(a),
             F.count_if(F.col("source_file").contains(second)).alias(b))
        .where((F.col(a) > 0) & (F.col(b) > 0))
    )


def new_hosts_by_day(req: DataFrame) -> DataFrame:
    """Per UTC date: distinct hosts, those seen for the first time, and returning ones."""
    days = _timed(req).select("host", utc_date("epoch").alias("date")).distinct()
    first = days.withColumn("first_date", F.min("date").over(Window.partitionBy("host")))
    return (
        first.groupBy("date")
        .agg(F.count(F.lit(1)).alias("hosts"), F.count_if(F.col("date") == F.col("first_date")).alias("new_hosts"))
        .withColumn("returning", F.col("hosts") - F.col("new_hosts"))
    )


def host_domain(host: str | Column) -> Column:
    """'ip' for a dotted-quad IPv4 address, else the lower-cased part after the last dot."""
    h = lower_ascii(host)
    parts = F.split(h, r"\.")
    is_ip = h.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$") & F.forall(
        parts, lambda p: p.cast("int") <= 255)
    return F.when(is_ip, F.lit("ip")).otherwise(F.substring_index(h, ".", -1))


def host_domain_rollup(req: DataFrame) -> DataFrame:
    """Requests and distinct hosts per client top-level domain, plus a grand total (domain NULL)."""
    return (
        req.select("host", host_domain("host").alias("domain"))
        .rollup("domain")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("distinct_hosts"))
    )


# -------------------------------------------------------- url reports ---

def not_found_urls(req: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` URLs most often answered 404."""
    hits = req.where((F.col("response") == 404) & F.col("url").isNotNull()).select("url")
    return top_k(hits, "url", k, "not_found")


def bytes_by_url(req: DataFrame) -> DataFrame:
    """Per exact URL: requests, sized replies, total and largest size."""
    return req.groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("bytes").alias("sized"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_total"),
        F.max("bytes").alias("bytes_max"),
    )


def url_section(url: str | Column) -> Column:
    """Text between a URL's first and second '/', '' for '/', '?' when it does not start with '/'."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.startswith("/"), F.substring_index(F.substring(u, F.lit(2), F.length(u)), "/", 1)).otherwise(F.lit("?"))


def path_rollup(req: DataFrame) -> DataFrame:
    """Requests per (section, status class), with section subtotals and a grand total."""
    return (
        req.where(F.col("url").isNotNull())
        .select(url_section("url").alias("section"), status_class("response").alias("status_class"))
        .rollup("section", "status_class")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def method_status_cube(req: DataFrame) -> DataFrame:
    """Counts for every (method, status), per method, per status and overall; ``level`` tells which."""
    return (
        req.cube("method", "response")
        .agg(F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("requests"))
        .select("level", "method", "response", "requests")
    )


def exact_duplicates(log: DataFrame) -> DataFrame:
    """Rows delivered more than once (all eight columns equal, NULL equal to NULL) and their copies.

    Copies have the same digest. Digests are counted first, which takes far less memory
    than whole rows; only rows whose digest is met again are then compared in full.
    """
    digest = F.xxhash64(*LOG_COLUMNS)
    again = log.groupBy(digest.alias("digest")).count().where(F.col("count") >= 2).select("digest")
    stored = work_path(log.sparkSession, "repeated-digests")
    again.write.parquet(stored)  # its size then tells Spark how to join it
    again = log.sparkSession.read.schema("digest long").parquet(stored)
    return (
        log.join(again, digest == again.digest, "left_semi")
        .groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# --------------------------------------------------------- approximate ---

def distinct_hosts_approx(req: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact requests and a HyperLogLog++ estimate of distinct hosts."""
    return (
        _timed(req).groupBy(utc_date("epoch").alias("date"))
        .agg(F.count(F.lit(1)).alias("requests"),
             F.approx_count_distinct("host", rsd).cast("double").alias("hosts_est"))
    )


def bytes_quantiles_approx(req: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 reply size per status class (rank error <= n / accuracy)."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        req.where(F.col("bytes").isNotNull())
        .groupBy(status_class("response").alias("status_class"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("status_class", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def heavy_hitter_urls(log: DataFrame, share: float = 0.01) -> DataFrame:
    """URLs drawing at least ``share`` of all requests with a URL, with estimated counts.

    One pass with a frequent-items sketch of fixed size per task, so rare URLs
    are never shuffled. An estimate is never below the true count and exceeds
    it by less than a twentieth of ``share`` of all requests; no URL at or above
    ``share`` is missed. Counts are exact while few distinct URLs occur.
    """
    tracked = int(100 / share)  # the sketch errs by at most 3.5 / tracked of all requests
    found = log.where(F.col("url").isNotNull()).agg(
        F.count("url").alias("total"),
        F.expr(f"approx_top_k(url, {int(2 / share)}, {tracked})").alias("top"),
    )
    return found.select("total", F.inline("top")).where(F.col("count") >= F.lit(share) * F.col("total")).select(
        F.col("item").alias("url"), F.col("count").alias("est_count"))


def sampled_hourly_estimate(log: DataFrame, fraction: float = 0.1, seed: int = 3) -> DataFrame:
    """Successful requests per UTC hour of day in the keyed sample, scaled up by 1/fraction."""
    factor = int(round(1 / fraction))
    hourly = success_by_hour(requests(sample_log(log, fraction, seed)))
    return hourly.select("hour", F.col("count").alias("sampled"), (F.col("count") * factor).alias("estimate"))
