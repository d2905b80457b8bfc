"""Visit (session) analysis per client host, built to survive hot hosts.

A few proxy or crawler hosts can hold a large share of all requests, so no
step here orders a host's raw rows in one window partition. Rows are first
combined per (host, second, URL) with a partial aggregate; the per-host window
then runs over distinct seconds without their URL lists, so its size is bounded
by the time span of the log rather than by its volume. Per-visit counts and distinct URLs are plain
grouped aggregates, which Spark combines map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlog.functions import epoch_to_timestamp, floor_epoch, utc_date

SESSION_GAP_SECONDS = 1800


def mark_sessions(per_second: DataFrame, gap: int) -> DataFrame:
    """Adds ``session_start`` (epoch) to rows keyed by (host, epoch), one row per second."""
    w = Window.partitionBy("host").orderBy("epoch")
    prev = F.lag("epoch").over(w)
    starts = per_second.withColumn(
        "start", F.when(prev.isNull() | (F.col("epoch") - prev > gap), F.col("epoch")))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("session_start", F.max("start").over(running)).drop("start")


def host_sessions(req: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per visit: a new visit starts after more than ``gap`` seconds of silence.

    Input: ``host`` (already case-folded), ``epoch`` and ``url``. Rows with no
    time are left out. Output: host, session_start, session_end, requests,
    distinct_urls (non-NULL URLs).
    """
    cells = req.where(F.col("epoch").isNotNull()).groupBy("host", "epoch", "url").agg(F.count(F.lit(1)).alias("n"))
    # The per-host window sees seconds only; URLs join their visit afterwards.
    marked = mark_sessions(cells.select("host", "epoch").distinct(), gap)
    per_url = cells.join(marked, ["host", "epoch"]).groupBy("host", "session_start", "url").agg(
        F.sum("n").alias("n"), F.max("epoch").alias("last"))
    return (
        per_url.groupBy("host", "session_start")
        .agg(F.max("last").alias("session_end"), F.sum("n").alias("requests"), F.count("url").alias("distinct_urls"))
        .select(
            "host",
            epoch_to_timestamp("session_start").alias("session_start"),
            epoch_to_timestamp("session_end").alias("session_end"),
            F.col("requests").cast("bigint").alias("requests"),
            F.col("distinct_urls").cast("bigint").alias("distinct_urls"),
        )
    )


def daily_visits(visits: DataFrame) -> DataFrame:
    """Per UTC date of the visit start: visits, requests, single-request visits and mean visit length.

    Input is the output of ``host_sessions``.
    """
    start, end = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    return (
        visits.groupBy(utc_date(start).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum("requests").cast("bigint").alias("requests"),
            F.count_if(F.col("requests") == 1).alias("single_request_visits"),
            F.avg(end - start).alias("avg_seconds"),
        )
        .withColumn("single_request_share", F.col("single_request_visits") / F.col("visits"))
    )


def url_transitions(req: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Counts of consecutive (from_url, to_url) pairs within a host's visits.

    A host's rows are ordered by time, then URL. Consecutive rows in the same
    visit form one transition; repeated rows give transitions to themselves.
    Computed without ordering raw rows: each (host, second) gathers its
    distinct URLs with their counts into a sorted array (bounded by what one
    host requests in one second), which gives the repeats (``c - 1`` self
    transitions per URL) and the pairs of neighbouring URLs. The per-host
    window over seconds carries only the first and last URL of each; it
    links the last one to the next second's first when the gap is at most
    ``gap``.
    """
    rows = req.where(F.col("epoch").isNotNull() & F.col("url").isNotNull()).select("host", "epoch", "url")
    cells = rows.groupBy("host", "epoch", "url").agg(F.count(F.lit(1)).alias("c"))
    seconds = cells.groupBy("host", "epoch").agg(F.array_sort(F.collect_list(F.struct("url", "c"))).alias("cells"))

    def move(a: Column, b: Column, n: Column) -> Column:
        return F.struct(a.alias("from_url"), b.alias("to_url"), n.cast("bigint").alias("n"))

    repeats = F.transform(F.filter("cells", lambda x: x["c"] > 1), lambda x: move(x["url"], x["url"], x["c"] - 1))
    neighbours = F.zip_with(F.slice("cells", 1, F.size("cells") - 1), F.slice("cells", 2, F.size("cells")),
                            lambda a, b: move(a["url"], b["url"], F.lit(1)))
    within = seconds.select(F.explode(F.concat(repeats, neighbours)).alias("m"))
    by_time = Window.partitionBy("host").orderBy("epoch")
    ends = cells.groupBy("host", "epoch").agg(F.min("url").alias("first"), F.max("url").alias("last"))
    across = ends.select("first", F.lag("last").over(by_time).alias("before"),
                         (F.col("epoch") - F.lag("epoch").over(by_time)).alias("step")).where(F.col("step") <= gap)
    moves = within.unionByName(across.select(move(F.col("before"), F.col("first"), F.lit(1)).alias("m")))
    return moves.groupBy(F.col("m.from_url").alias("from_url"), F.col("m.to_url").alias("to_url")).agg(
        F.sum("m.n").cast("bigint").alias("transitions"))


# Request methods a browser sends for pages and forms; anything else counts as tooling.
BROWSER_METHODS = ("GET", "POST")
# Page assets a browser fetches along with pages (path suffix, query string ignored).
ASSET_PATTERN = r"(?i)\.(gif|png|jpe?g|ico|svg|css|js|woff2?)$"


def host_behaviour(req: DataFrame) -> DataFrame:
    """Per-host behaviour features for bot detection, from one pass over the requests.

    requests, distinct_urls (an HLL estimate, merged from per-minute
    sketches), active_minutes, peak_minute_requests, robots_hits (fetches of
    /robots.txt), other_method_share (methods other than GET and POST),
    error_share (status >= 400) and asset_share (images, styles and scripts,
    which browsers fetch along with pages and crawlers mostly skip). Requests
    without a time form one extra "minute" of their host.
    """
    path = F.substring_index(F.coalesce("url", F.lit("")), "?", 1)
    per_minute = req.groupBy("host", floor_epoch("epoch", 60).alias("m")).agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("url").alias("urls"),
        F.count_if(F.lower(F.col("url")).startswith("/robots.txt")).alias("robots"),
        F.count_if(~F.upper(F.coalesce("method", F.lit(""))).isin(*BROWSER_METHODS)).alias("other"),
        F.count_if(F.coalesce(F.col("response") >= 400, F.lit(False))).alias("errors"),
        F.count_if(path.rlike(ASSET_PATTERN)).alias("assets"),
    )
    per_host = per_minute.groupBy("host").agg(
        F.sum("n").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("distinct_urls"),
        F.count("m").alias("active_minutes"),
        F.coalesce(F.max(F.when(F.col("m").isNotNull(), F.col("n"))), F.lit(0)).alias("peak_minute_requests"),
        F.sum("robots").alias("robots_hits"),
        F.sum("other").alias("other"),
        F.sum("errors").alias("errors"),
        F.sum("assets").alias("assets"),
    )
    return per_host.select(
        "host", "requests", "distinct_urls", "robots_hits",
        (F.col("other") / F.col("requests")).alias("other_method_share"),
        (F.col("errors") / F.col("requests")).alias("error_share"),
        (F.col("assets") / F.col("requests")).alias("asset_share"),
        "active_minutes", "peak_minute_requests",
    )


def classify_hosts(features: DataFrame, burst: int = 60, min_requests: int = 100, spread: float = 0.9,
                   assets: float = 0.1, below: float = 0.5, sure: float = 4.0, other_methods: float = 0.5) -> DataFrame:
    """Labels each host automated or human from its behaviour features, with the rule that fired.

    Rules, first match wins: asked for robots.txt; more than ``burst`` requests
    in one minute; at least ``min_requests`` requests nearly all to different
    URLs (``spread``) with almost no page assets (``assets``); far fewer page assets than other hosts fetch (less than
    ``below`` times the median host's share, and ``sure`` standard errors
    under it, so a host of few requests is not judged by chance); mostly
    non-browser methods; a crawler-like host name.
    """
    usual = features.agg(F.percentile_approx("asset_share", 0.5, 10000).alias("usual_assets"))
    error = F.sqrt(F.col("usual_assets") * (1 - F.col("usual_assets")) / F.col("requests"))
    reason = (
        F.when(F.col("robots_hits") > 0, F.lit("robots"))
        .when(F.col("peak_minute_requests") > burst, F.lit("burst"))
        .when((F.col("requests") >= min_requests)
              & (F.col("distinct_urls") >= F.lit(spread) * F.col("requests"))
              & (F.col("asset_share") < assets), F.lit("crawl"))
        .when((F.col("asset_share") < below * F.col("usual_assets"))
              & (F.col("usual_assets") - F.col("asset_share") > sure * error), F.lit("no assets"))
        .when((F.col("requests") >= 10) & (F.col("other_method_share") >= other_methods), F.lit("methods"))
        .when(F.col("host").rlike(r"(crawl|spider|bot)"), F.lit("name"))
    )
    judged = features.join(F.broadcast(usual)).withColumn("reason", reason).drop("usual_assets")  # one row
    return judged.withColumn("automated", F.col("reason").isNotNull())
