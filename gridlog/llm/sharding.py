"""Balanced shards that keep linked documents together.

Documents start on shards drawn by hash, exactly balanced. In each step linked documents
vote: every group of links prefers the shard where most of its members are, and they all
ask to move there. A shard takes as many documents as its quota allows, linked ones
first and group by group; the rest fill the room that other shards have left. Steps end
when the number of cut links no longer falls. All of it is joins, sums and row numbers.

Row numbers within a shard are distributed: documents fall into ranges of a bounded
number of rows, whose counts are summed first. A group that would fill more than a range
is spread over several, so neither a shard nor a group has to fit into one task.

Defined results: shard counts differ by one row at most, for any input; null texts are
linked like equal texts; repeated rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlog.llm.common import stored

SHARDS = 8
#: Rows that one task numbers, on average.
RANGE_ROWS = 20_000
MOST_STEPS = 5


def numbered(rows: DataFrame, shard: str, total: int) -> DataFrame:
    """Adds ``rank``, from 0 without gaps within each shard: linked documents first, group by group."""
    bits = max(0, total // RANGE_ROWS).bit_length()
    near = F.shiftrightunsigned("hub", 64 - bits) if bits else F.lit(0).cast("long")
    large = F.col("members") > RANGE_ROWS
    ranges = {
        "_alone": F.col("members") <= 1,
        "_large": F.when(large, F.col("hub")),
        "_near": F.when(~large, near),
        "_part": F.when(large, F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / RANGE_ROWS))).otherwise(0),
    }
    ranges = {name: F.coalesce(c.cast("long"), F.lit(0)) for name, c in ranges.items()}
    keys = [shard, *ranges]
    placed = rows.withColumns(ranges)
    before = Window.partitionBy(shard).orderBy(*ranges).rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*keys).agg(F.count("*").alias("_n"))
    counts = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy("hub", F.xxhash64("id"), "id")
    return placed.join(counts, keys).withColumn("rank", F.col("_before") + F.row_number().over(within) - 1).drop(*ranges, "_before")


def cut_links(rows: DataFrame, shard: str) -> int:
    """Pairs of linked documents whose shards differ."""
    here = rows.where("members > 1").groupBy("hub", shard).agg(F.count("*").alias("n"))
    pairs = lambda n: n * (n - 1) / 2
    groups = here.groupBy("hub").agg(F.sum("n").alias("all"), F.sum(pairs(F.col("n").cast("double"))).alias("together"))
    return int(groups.agg(F.sum(pairs(F.col("all").cast("double")) - F.col("together"))).first()[0] or 0)


def settle(rows: DataFrame, wanted: str, total: int, shards: int) -> DataFrame:
    """(id, hub, members, shard, slot): as many wishes as the quotas allow, all others where room is left."""
    spark = rows.sparkSession
    quota = F.lit(total // shards) + (F.col("_shard") < total % shards).cast("long")
    asked = stored(numbered(rows, wanted, total), "shard-claims").withColumn("_shard", F.col(wanted))
    taken = asked.where(F.col("rank") < quota).select("id", "hub", "members", F.col("_shard").cast("int").alias("shard"), F.col("rank").alias("slot"))
    over = asked.where(F.col("rank") >= quota).select("id", "hub", "members", F.lit(0).alias("_all"))
    # shards with room, in a row: the k-th document left over takes the k-th free slot
    claims = asked.groupBy("_shard").agg(F.count("*").alias("_asked"))
    room = (
        spark.range(shards).select(F.col("id").alias("_shard")).join(claims, "_shard", "left")
        .withColumn("_first", F.least(F.coalesce("_asked", F.lit(0)), quota))
        .withColumn("_free", quota - F.col("_first"))
        .withColumn("_to", F.sum("_free").over(Window.partitionBy(F.lit(0)).orderBy("_shard")))
        .where("_free > 0")
    )
    bounds = [(r["_shard"], r["_first"], r["_to"] - r["_free"], r["_to"]) for r in room.collect()]  # one row per shard
    shard, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for s, first, lo, hi in bounds:
        inside = (F.col("rank") >= lo) & (F.col("rank") < hi)
        shard = F.when(inside, F.lit(s).cast("int")).otherwise(shard)
        slot = F.when(inside, F.col("rank") - lo + first).otherwise(slot)
    filled = numbered(over, "_all", total).select("id", "hub", "members", shard.alias("shard"), slot.alias("slot"))
    return stored(taken.unionByName(filled), "shards")


def assign(links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(id, shard, slot) for every row of ``links`` (id, hub: bigint); rows with equal hubs are linked.

    ``slot`` numbers the rows of each shard from 0 without gaps.
    """
    sizes = links.groupBy("hub").agg(F.count("*").alias("members"))
    rows = stored(links.join(sizes, "hub").select("id", "hub", "members"), "shard-links")
    total = rows.count()
    current = settle(rows.withColumn("_draw", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards))), "_draw", total, shards)
    cut = cut_links(current, "shard")
    for _ in range(MOST_STEPS):
        votes = current.where("members > 1").groupBy("hub", "shard").agg(F.count("*").alias("n"))
        prefers = votes.groupBy("hub").agg(F.max_by("shard", F.struct("n", F.xxhash64("hub", "shard"))).alias("_prefers"))
        wishes = current.join(prefers, "hub", "left").withColumn("_wish", F.coalesce("_prefers", "shard")).select("id", "hub", "members", "_wish")
        moved = settle(wishes, "_wish", total, shards)
        now = cut_links(moved, "shard")
        if now >= cut:
            break
        current, cut = moved, now
    return current.select("id", "shard", "slot")
