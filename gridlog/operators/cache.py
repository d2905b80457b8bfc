"""How often a cache of the last requested URLs would have answered.

The requests are cut, in their order, into chunks of one task each. Within a chunk the
cache is simulated from empty, which settles every request whose URL came up earlier in
the chunk. What is left are the first requests of each URL there: they depend on the
URLs that earlier chunks requested last, of which only as many matter as the largest
cache holds. These are merged over all earlier chunks in steps that double their reach.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlog.functions import is_success
from gridlog.session import work_path

SIZES = (100, 1_000, 10_000)


def count_hits(urls: Iterable[str], caches: dict[int, OrderedDict]) -> dict[int, int]:
    """Hits per cache size; the caches keep the URLs requested last, the latest at the end."""
    hits = dict.fromkeys(caches, 0)
    for url in urls:
        for size, cache in caches.items():
            if url in cache:
                hits[size] += 1
                cache.move_to_end(url)
            else:
                cache[url] = None
                if len(cache) > size:
                    cache.popitem(last=False)
    return hits


def hit_curve(req: DataFrame, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """cache_size, requests, hits and hit_rate over successful requests with a time and a URL, by time, then URL."""
    spark, most = req.sparkSession, max(sizes)
    counted = req.where(is_success("response") & F.col("epoch").isNotNull() & F.col("url").isNotNull())
    ordered = counted.select("epoch", "url").repartitionByRange("epoch", "url").sortWithinPartitions("epoch", "url")

    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, requests, hits = TaskContext.get().partitionId(), 0, dict.fromkeys(sizes, 0)
        caches, first = {size: OrderedDict() for size in sizes}, {}
        for batch in batches:
            urls = batch.column(1).to_pylist()
            requests += len(urls)
            for size, n in count_hits(urls, caches).items():
                hits[size] += n
            for url in urls if len(first) < most else ():
                first.setdefault(url, None)
        rows = [("hits", None, size, n) for size, n in hits.items()] + [("requests", None, 0, requests)]
        rows += [("first", url, i, 0) for i, url in enumerate(first)] + [("last", url, i, 0) for i, url in enumerate(caches[most])]
        kinds, urls, places, numbers = zip(*rows)
        for at in range(0, len(rows), 10_000):
            part = slice(at, at + 10_000)
            columns = [pa.array([chunk] * len(kinds[part]), pa.int32()), pa.array(kinds[part]), pa.array(urls[part], pa.string()), pa.array(places[part], pa.int64()), pa.array(numbers[part], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", "kind", "url", "place", "n"])

    path = work_path(spark, "cache-chunks")
    ordered.mapInArrow(simulate, "chunk int, kind string, url string, place long, n long").write.parquet(path)
    found = spark.read.parquet(path)
    held = requested_before(found.where("kind = 'last'").select("chunk", "url", F.struct("chunk", "place").alias("at")), most)

    def settle(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("held", "descending"), ("order", "ascending")])
        split = sum(rows.column("held").to_pylist())
        urls = rows.column("url").to_pylist()
        caches = {size: OrderedDict.fromkeys(urls[max(0, split - size) : split]) for size in sizes}
        hits = count_hits(urls[split:], caches)
        return pa.table({"place": pa.array(hits.keys(), pa.int64()), "n": pa.array(hits.values(), pa.int64())})

    firsts = found.where("kind = 'first'").select("chunk", "url", F.col("place").alias("order"), F.lit(False).alias("held"))
    settled = firsts.unionByName(held).groupBy("chunk").applyInArrow(settle, "place long, n long")
    hits = found.where("kind = 'hits'").select("place", "n").unionByName(settled).groupBy("place").agg(F.sum("n").alias("hits"))
    requests = found.where("kind = 'requests'").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("requests"))
    every = spark.createDataFrame([(size,) for size in sizes], "cache_size int")
    return every.join(requests).join(hits, F.col("cache_size") == F.col("place"), "left").select(
        "cache_size", "requests", F.coalesce("hits", F.lit(0)).alias("hits"), F.try_divide(F.coalesce("hits", F.lit(0)), "requests").alias("hit_rate"))


def requested_before(last: DataFrame, most: int) -> DataFrame:
    """(chunk, url, order, held): the URLs requested last before each chunk, from those requested last in each (chunk, url, at)."""
    spark = last.sparkSession
    chunks = (last.agg(F.max("chunk")).first()[0] or 0) + 1
    latest = Window.partitionBy("chunk").orderBy(F.desc("at"))
    state, reach = last.withColumn("chunk", F.col("chunk") + 1), 1
    while reach < chunks:
        further = state.unionByName(state.withColumn("chunk", F.col("chunk") + reach)).where(F.col("chunk") < chunks)
        merged = further.groupBy("chunk", "url").agg(F.max("at").alias("at"))
        path = work_path(spark, "cache-states")
        merged.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= most).drop("rank").write.parquet(path)
        state, reach = spark.read.parquet(path), reach * 2
    return state.where(F.col("chunk") < chunks).select("chunk", "url", (-F.row_number().over(latest)).cast("long").alias("order"), F.lit(True).alias("held"))
