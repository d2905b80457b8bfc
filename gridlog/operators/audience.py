"""Who comes back, and where visits begin and end.

Both reports reduce a host's requests before they order or gather anything: to one bit
for each week, and to one row for each second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlog.functions import in_timestamp_range, utc_date
from gridlog.operators.sessions import SESSION_GAP_SECONDS, mark_sessions

#: Weeks in one bit set; the sign bit stays free.
ERA_WEEKS = 63
#: Days from 1970-01-01 to the first Monday.
FIRST_MONDAY = 4


def weekly_retention(req: DataFrame) -> DataFrame:
    """Hosts of each first week that came again n weeks later: first_week, weeks_later, hosts, group_hosts, share.

    Weeks begin on Monday, UTC. Requests without a time in the years 1 to 9999 are left
    out. A host's weeks are bits, combined by OR before and after the shuffle; what is
    shuffled again is about one row a host.
    """
    week = F.floor((F.unix_date(utc_date("epoch")) - FIRST_MONDAY) / 7)
    timed = req.where(in_timestamp_range("epoch")).select("host", week.alias("week"))
    eras = timed.groupBy("host", F.floor(F.col("week") / ERA_WEEKS).alias("era")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(week, {ERA_WEEKS}) AS int))")).alias("bits"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(ERA_WEEKS - 1)), lambda i: F.getbit("bits", i) == 1)
    weeks = eras.select("host", F.transform(bits, lambda i: F.col("era") * ERA_WEEKS + i).alias("weeks"))
    hosts = weeks.groupBy("host").agg(F.flatten(F.collect_list("weeks")).alias("weeks")).withColumn("first", F.array_min("weeks"))
    counts = hosts.select("first", F.explode("weeks").alias("week")).groupBy("first", "week").agg(F.count(F.lit(1)).alias("hosts"))
    group = F.max(F.when(F.col("week") == F.col("first"), F.col("hosts"))).over(Window.partitionBy("first"))
    return counts.withColumn("group_hosts", group).select(
        F.date_from_unix_date((F.col("first") * 7 + FIRST_MONDAY).cast("int")).alias("first_week"),
        (F.col("week") - F.col("first")).cast("int").alias("weeks_later"),
        "hosts",
        "group_hosts",
        (F.col("hosts") / F.col("group_hosts")).alias("share"),
    )


def entry_exit_urls(req: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per URL, the visits that began there, ended there, or had no other: url, entries, exits, only.

    A host's requests are taken by time, then URL; those without either are left out. Of
    each second only the first and last URL matter, so busy hosts have one row a second.
    """
    rows = req.where(F.col("epoch").isNotNull() & F.col("url").isNotNull())
    seconds = rows.groupBy("host", "epoch").agg(F.min("url").alias("first"), F.max("url").alias("last"))
    visits = mark_sessions(seconds, gap).groupBy("host", "session_start").agg(
        F.min_by("first", "epoch").alias("entry"), F.max_by("last", "epoch").alias("exit"),
        (F.min("first") == F.max("last")).alias("single"))
    end = lambda url, entry, exit: F.struct(F.col(url).alias("url"), F.lit(entry).alias("entry"), F.lit(exit).alias("exit"))
    ends = visits.select(F.explode(F.array(end("entry", 1, 0), end("exit", 0, 1))).alias("end"), "single")
    return ends.groupBy("end.url").agg(
        F.sum("end.entry").alias("entries"),
        F.sum("end.exit").alias("exits"),
        F.count_if(F.col("single") & (F.col("end.entry") == 1)).alias("only"),
    )
