"""Delimited files whose quoted fields hold line breaks, read by many tasks each.

A line break lies inside a field if an odd number of quotes stands before it in its file.
A first pass counts the quotes of every input split. The running count over a file's
splits tells which of them begin inside a field; each split's task then puts the lines of
its own records together. A record that runs over the end of a split belongs to the split
in which it begins, which is handed the missing lines.

Quotes must stand in pairs: fields with a quote in them are quoted, and the quote is
doubled. That is what writers of such files do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlog.session import work_path


def split_borders(spark: SparkSession, lines: DataFrame, quote: str) -> DataFrame:
    """(path, block, inside, rest) of the splits that begin inside a field or end in an unfinished record.

    ``rest`` holds the lines that finish the record. There are at most two rows for each
    record that crosses the border of a split.
    """
    numbered = lines.withColumn("row", F.monotonically_increasing_id())
    odd = F.length(F.replace("line", F.lit(quote), F.lit(""))) % 2 != F.length("line") % 2
    splits = numbered.groupBy("path", "block").agg(F.count_if(odd).alias("odd"), F.min(F.when(odd, F.col("row"))).alias("first_odd"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1
    # the record open at a split's start began in the last earlier split with a line of odd quotes
    begun = F.last(F.when(F.col("odd") > 0, F.col("block")), ignorenulls=True).over(earlier)
    summary = work_path(spark, "quoted-splits")
    splits.select("path", "block", "first_odd", inside.alias("inside"), begun.alias("begun")).where("inside").write.parquet(summary)
    opened = spark.read.parquet(summary)
    leads = numbered.join(F.broadcast(opened), ["path", "block"]).where(F.col("first_odd").isNull() | (F.col("row") <= F.col("first_odd")))
    rests = leads.groupBy("path", F.col("begun").alias("block")).agg(F.array_sort(F.collect_list(F.struct("row", "line"))).alias("lines"))
    rests = rests.select("path", "block", F.array_join("lines.line", "\n").alias("rest"))
    return opened.select("path", "block", "inside").join(rests, ["path", "block"], "full")


class RecordJoiner:
    """Puts the lines of one split after another together into records."""

    def __init__(self, quote: str, skip_first: bool):
        self.quote, self.skip_first = quote, skip_first
        self.split = None

    def begin(self, split: tuple[str, int], inside: bool, rest: str | None) -> None:
        self.split, self.rest = split, rest
        self.inside = self.foreign = inside  # the lines up to the first closing quote belong to an earlier split
        self.parts: list[str] = []
        self.header = self.skip_first and split[1] == 0

    def add(self, lines: pa.Array) -> Iterator[tuple[str, pa.Array]]:
        odd = pc.count_substring(lines, self.quote).to_numpy() % 2
        after = (np.cumsum(odd) + self.inside) % 2 == 1
        before = np.concatenate([[self.inside], after[:-1]])
        whole = ~(before | after)
        found = []
        for at in np.flatnonzero(~whole):
            if not self.foreign:
                self.parts.append(lines[at].as_py())
            if not after[at]:
                if not self.foreign:
                    found.append((at, "\n".join(self.parts)))
                self.parts, self.foreign = [], False
        self.inside = bool(after[-1])
        if self.header and (whole.any() or found):
            if found and not (first := np.flatnonzero(whole)[:1]).size or found and found[0][0] < first[0]:
                found.pop(0)
            else:
                whole[np.flatnonzero(whole)[0]] = False
            self.header = False
        yield self.split[0], lines.filter(pa.array(whole))
        if found:
            yield self.split[0], pa.array([record for _, record in found], lines.type)

    def end(self) -> Iterator[tuple[str, pa.Array]]:
        if self.split and self.inside and not self.foreign and not self.header:
            yield self.split[0], pa.array(["\n".join([*self.parts, *([] if self.rest is None else [self.rest])])])


def read_records(spark: SparkSession, lines: DataFrame, quote: str = '"', skip_first: bool = False) -> DataFrame:
    """(path, record) from ``line, path, block`` as scanned; ``skip_first`` leaves out each file's first record."""
    borders = split_borders(spark, lines, quote)
    marked = lines.join(F.broadcast(borders), ["path", "block"], "left")  # keeps the order of the lines

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joiner = RecordJoiner(quote, skip_first)

        def batch_of(found: Iterator[tuple[str, pa.Array]]) -> Iterator[pa.RecordBatch]:
            for path, records in found:
                yield pa.RecordBatch.from_arrays([pa.repeat(path, len(records)), records.cast(pa.string())], names=["path", "record"])

        for batch in batches:
            paths, blocks = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
            moved = (np.diff(blocks) != 0) | (np.diff(paths.indices.to_numpy()) != 0)
            starts = [0, *(np.flatnonzero(moved) + 1).tolist()] if len(batch) else []
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                first = batch.slice(start, 1).to_pylist()[0]
                if (split := (first["path"], first["block"])) != joiner.split:
                    yield from batch_of(joiner.end())
                    joiner.begin(split, bool(first["inside"]), first["rest"])
                yield from batch_of(joiner.add(batch.column(2).slice(start, end - start)))
        yield from batch_of(joiner.end())

    return marked.select("path", "block", "line", "inside", "rest").mapInArrow(join, "path string, record string")
