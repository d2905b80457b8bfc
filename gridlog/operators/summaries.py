"""Small traffic summaries per day, from which reports for any period are made.

A day's summary is one row: its requests, and sketches of its hosts, reply sizes and URLs.
Sketches merge, so new files are added to the summaries of their days without the files
before them, in any order, and a week's or a year's report reads summaries alone.

Errors stay within these bounds however many summaries are merged: distinct hosts 2%
(standard error 0.6%), the rank of a reply size 0.6% of all replies, the count of a URL
0.05% of all requests. The sketches of a day take a few hundred kilobytes at most, of
which most are the URLs that it keeps track of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlog.functions import in_timestamp_range, utc_date
from gridlog.operators.merge import PARTITION, day_partition, merge_partitions

#: Sizes of the sketches of hosts (as a power of two), reply sizes and URLs.
HOSTS_LG, SIZES_K, URLS_TRACKED = 15, 600, 5000


def summarise(req: DataFrame) -> DataFrame:
    """One row per UTC date; requests without a time in the years 1 to 9999 are left out."""
    return (
        req.where(in_timestamp_range("epoch"))
        .groupBy(utc_date("epoch").alias("date"), day_partition(F.col("epoch")).alias(PARTITION))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.hll_sketch_agg("host", HOSTS_LG).alias("hosts"),
            F.count("bytes").alias("sized"),
            F.kll_sketch_agg_bigint(F.col("bytes").cast("bigint"), SIZES_K).alias("sizes"),
            F.count("url").alias("with_url"),
            F.expr(f"approx_top_k_accumulate(url, {URLS_TRACKED})").alias("urls"),
        )
    )


def merge_summaries(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """Summaries of the same keys as one."""
    return summaries.groupBy(*keys).agg(
        F.sum("requests").alias("requests"),
        F.hll_union_agg("hosts").alias("hosts"),
        F.sum("sized").alias("sized"),
        F.kll_merge_agg_bigint("sizes", SIZES_K).alias("sizes"),
        F.sum("with_url").alias("with_url"),
        F.expr("approx_top_k_combine(urls)").alias("urls"),
    )


def add_to_summaries(spark: SparkSession, table: str, req: DataFrame) -> DataFrame:
    """Adds the requests of new files to the stored summaries of their dates; returns all summaries."""
    return merge_partitions(spark, table, summarise(req), lambda rows: merge_summaries(rows, "date", PARTITION))


def weekly_report(summaries: DataFrame) -> DataFrame:
    """Traffic per week (its Monday), and of all weeks with week NULL, from daily summaries."""
    week = F.to_date(F.date_trunc("week", "date"))
    known = summaries.withColumn("week", F.explode(F.array(week, F.lit(None).cast("date"))))
    merged = merge_summaries(known, "week")
    quantile = lambda q: F.when(F.col("sized") > 0, F.kll_sketch_get_quantile_bigint("sizes", F.lit(q))).cast("int")
    top = F.expr("approx_top_k_estimate(urls, 2)")  # text that is missing may be among them
    return merged.select(
        "week",
        "requests",
        F.hll_sketch_estimate("hosts").cast("double").alias("hosts_est"),
        quantile(0.5).alias("bytes_p50"),
        quantile(0.99).alias("bytes_p99"),
        F.when(F.col("with_url") > 0, F.get(F.filter(top["item"], lambda url: url.isNotNull()), F.lit(0))).alias("top_url"),
    )
