"""Mixing sources to target weights, cut at each source's exact budget.

Every document gets a hash-random key. Within its source the documents stand in the
order of their keys; running sums of their sizes tell which of them fall into the
source's budget. A budget above the source's size takes whole passes over the source
first and cuts the next one.

The running sums are distributed: documents fall into key ranges of a bounded number of
rows, the totals of the ranges are summed up first, and each range then adds its own
rows. A source that holds most of the corpus is so shared out over many tasks.

Defined results: a null or empty text has size 0 and is never taken; null is a source of
its own, after all others; equal keys are ordered by id and size; an empty table gives an
empty mix. The same rows give the same mix, however they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlog.llm.common import WORD, join_back, row_key, stored

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of the size of all sources.
SHARE = 1.5
#: Most passes over one source.
PASSES = 2
#: Documents of a source that one task orders, on average.
RANGE_ROWS = 5_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """(source, place, source_size, target) from (source, source_size), one row per source.

    The mix is shared out by weight. A source whose part exceeds ``passes`` times its size
    stops there, and the rest goes to the others by weight. In the order of size per weight,
    the sources that stop come first: the first that does not stop fixes the part per weight (later ones would give less).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = Window.partitionBy()
    ahead = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1))
        .withColumn("most", F.col("source_size") * float(passes))
        .withColumn("mix", F.sum("source_size").over(everything) * share)
    )
    level = (F.col("mix") - F.coalesce(F.sum("most").over(ahead), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")))
        .select("source", "place", "source_size", "target")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES, seed: int = 0) -> DataFrame:
    """(doc_id, row_key, size, source_size, target, taken) for every row of ``docs`` (doc_id, source, text).

    ``taken`` counts the words that the mix takes of a document, repeats included; the
    document at the border of a budget gives only the words that are left of it.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), row_key("doc_id", "source", "text").alias("row_key"))
    sized = stored(sized.withColumn("key", F.xxhash64(F.lit(seed), "row_key")), "mix-sizes")
    sources = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, passes), "mix-sources")
    bits = max(0, sized.count() // RANGE_ROWS).bit_length()
    key_range = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
    placed = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("range", key_range)
    ranges = placed.groupBy("place", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("place", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("ranges_before"))
    within = Window.partitionBy("place", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("ranges_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    left = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    return (
        placed.join(ranges, ["place", "range"])
        .withColumn("before", before)
        .withColumn("taken", whole * F.col("size") + F.greatest(F.lit(0), F.least("size", left - F.col("before"))))
        .select("doc_id", "row_key", "size", "source_size", "target", F.col("taken").cast("long"))
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of the mix, each as often as it is taken, with the columns of ``docs``.

    Texts stay whole: a document at the border of a budget is in if at least half of it is.
    Rows equal in id, source and text share one decision.
    """
    times = F.round(F.try_divide("taken", "size")).cast("int")
    plan = mix(docs, **settings).withColumn("times", times).where("times > 0")
    plan = plan.groupBy("doc_id", "row_key").agg(F.max("times").alias("times"))
    planned, names = join_back(docs, ("doc_id", "source", "text"), plan)
    return planned.select(F.inline(F.array_repeat(F.struct(*docs.columns), F.col(names["times"]))))
