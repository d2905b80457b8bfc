"""Near-duplicate texts by 64-bit similarity fingerprints.

A text's fingerprint holds, for every bit, the majority among the hashes of its word
shingles; texts that share most shingles differ in few bits. To find all fingerprints
within ``distance`` bits of each other, the 64 bits are divided into partitions. If every
partition has a threshold and the thresholds sum to ``distance - partitions + 1``, two
such fingerprints lie within the threshold of at least one partition. Bits that go
together are put into the same partition, and thresholds may differ: both the division
and the thresholds are chosen by dynamic programming on the candidates that the
fingerprints' own bit statistics let expect. Every candidate is then compared in full,
so the plan decides the cost and never the result.

Texts with the same fingerprint count as one node. Fingerprints that meet at a value of
a partition are compared in blocks and leave a spanning set of links, never all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlog.llm.common import add_from_text, join_back, row_key, spare_name, stored
from gridlog.llm.graph import components

BITS = 64
SHINGLE = 4
DISTANCE = 4
#: Fingerprints of one partition value that are compared within one block.
BLOCK = 4096
#: Rows that one comparison task takes at a time.
TASK_ROWS = 60_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles (A-Z in lower case)."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hash64, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter([hash64(join(run), 42) for run in runs], np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        some = np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        ones += some.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n).view(">u8")[0])


def fingerprints(df: DataFrame, text: str = "text", shingle: int = SHINGLE, name: str = "simhash") -> DataFrame:
    """Replaces the text column by its fingerprint (bigint, the 64 bits as a signed number).

    Null and empty texts have fingerprint 0; a text of fewer words than a shingle is one shingle.
    """

    def prepare():
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            return [pa.array(found.view(np.int64))]

        return compute

    return add_from_text(df, text, prepare, [T.StructField(name, T.LongType())])


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each fingerprint; column 0 is the highest bit."""
    return np.unpackbits(values.astype(">i8").view(np.uint8)).reshape(-1, BITS)


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many of them have bits i and j both set."""

    def count(batches):
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = bit_matrix(batch.column(0).to_numpy()).astype(np.float32)
            total += len(bits)
            for at in range(0, len(bits), 1 << 16):
                both += bits[at : at + (1 << 16)].T @ bits[at : at + (1 << 16)]
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), total).astype(np.int64)})

    rows = distinct.select("simhash").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for r in rows:
        cells[r["cell"]] = r["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_order(total: int, both: np.ndarray) -> list[int]:
    """Bits in an order that puts each beside the one it correlates with most."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs((both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread))
    order, left = [0], set(range(1, BITS))
    while left:
        order.append(max(left, key=lambda b: (tie[order[-1], b], -b)))
        left.remove(order[-1])
    return order


def plan(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The partitions (bits, threshold) expected to need the fewest probes and comparisons.

    A threshold of -1 leaves a partition out: the others then bear the whole search.
    """
    share = np.diag(both) / max(total, 1)
    differ = 2 * share * (1 - share)
    order = correlated_order(total, both)
    best = (float("inf"), [])
    for parts in range(1, distance + 2):
        cuts = [BITS * i // parts for i in range(parts + 1)]
        chosen = {0: (0.0, [])}  # sum of (threshold + 1) so far -> cheapest cost and thresholds
        for lo, hi in zip(cuts, cuts[1:]):
            apart = np.zeros(distance + 2)  # chance that two fingerprints differ in k of these bits
            apart[0] = 1
            for b in order[lo:hi]:
                apart[1:] = apart[1:] * (1 - differ[b]) + apart[:-1] * differ[b]
                apart[0] *= 1 - differ[b]
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, thresholds) in chosen.items():
                for t in range(-1, distance + 1 - used):
                    probes = sum(comb(hi - lo, k) for k in range(t + 1))
                    more = cost + 50.0 * total * probes + total * total / 2 * apart[: t + 1].sum()
                    if used + t + 1 not in step or more < step[used + t + 1][0]:
                        step[used + t + 1] = (more, [*thresholds, t])
            chosen = step
        cost, thresholds = chosen[distance + 1]
        if cost < best[0]:
            best = (cost, [(order[lo:hi], t) for lo, hi, t in zip(cuts, cuts[1:], thresholds) if t >= 0])
    return best[1]


def probes(distinct: DataFrame, partitions: list[tuple[list[int], int]]) -> DataFrame:
    """(part, value, own, simhash): each fingerprint at its own value of every partition and at those near it."""
    masks = []
    for part, (bits, threshold) in enumerate(partitions):
        mask = sum(1 << (BITS - 1 - b) for b in bits)
        flips = [sum(1 << (BITS - 1 - b) for b in some) for k in range(threshold + 1) for some in combinations(bits, k)]
        masks += [(part, mask, flip) for flip in flips]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    schema = "part int, value long, own boolean, simhash long"
    table = [(p, np.int64(signed(m)), np.int64(signed(f))) for p, m, f in masks]

    def emit(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            for part, mask, flip in table:
                # of two fingerprints one flip apart, the one with the smaller value visits the other
                own = values & mask
                there = own ^ flip
                keep = there >= own
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(keep.sum(), part, np.int32)), pa.array(there[keep]), pa.array(np.full(keep.sum(), flip == 0)), pa.array(values[keep])],
                    names=["part", "value", "own", "simhash"],
                )

    return distinct.select("simhash").mapInArrow(emit, schema)


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of n nodes along the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare(keys: np.ndarray, own: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal keys, as few as connect them; keys are sorted."""
    n = len(keys)
    ends = np.searchsorted(keys, keys, side="right")
    at, step = np.arange(n), 1
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    while True:
        at = at[at + step < ends[at]]
        if not len(at):
            break
        other = at + step
        near = (np.bitwise_count(values[at] ^ values[other]) <= distance) & (own[at] | own[other])
        if near.any():
            found.append((at[near], other[near]))
            held += int(near.sum())
        if held > 4 * n + 1_000_000:
            label = spanning(*map(np.concatenate, zip(*found)), n)
            moved = np.flatnonzero(label != np.arange(n))
            found, held = [(moved, label[moved])], len(moved)
        step += 1
    if not found:
        return np.array([], np.int64), np.array([], np.int64)
    label = spanning(*map(np.concatenate, zip(*found)), n)
    moved = np.flatnonzero(label != np.arange(n))
    return values[moved], values[label[moved]]


def links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other."""
    total, both = bit_statistics(distinct)
    met = probes(distinct, plan(total, both, distance))
    met = stored(met.withColumn("place", F.xxhash64("part", "value")), "simhash-probes")
    # A value where more fingerprints meet than a block holds is compared block by block:
    # every pair of its blocks meets in a task of its own.
    crowded = met.groupBy("place").count().where(F.col("count") > BLOCK).select("place", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    here = F.pmod(F.xxhash64("simhash", F.lit(7)), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (
        met.join(crowded, "place", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("block", here)
        .withColumn("with", other)
        .select(F.xxhash64("place", F.least("block", "with"), F.greatest("block", "with")).alias("key"), "own", "simhash")
    )
    tasks = max(1, met.count() // TASK_ROWS)

    def link(table: pa.Table) -> pa.Table:
        keys, own, values = (table.column(c).to_numpy() for c in ("key", "own", "simhash"))
        order = np.argsort(keys, kind="stable")
        a, b = compare(keys[order], own[order], values[order], distance)
        return pa.table({"a": a, "b": b})

    return dealt.withColumn("task", F.pmod("key", F.lit(tasks))).groupBy("task").applyInArrow(link, "a long, b long")


def grouped(found: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Adds root and component_id to rows of (doc_id, simhash and any others).

    The root is the smallest fingerprint of the component, so every component has its own; the
    component_id is its smallest doc_id, or null if none of its rows has one.
    """
    distinct = stored(found.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = components(links(distinct, distance))
    rooted = distinct.join(roots, distinct["simhash"] == roots["node"], "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return found.join(rooted.join(smallest, "root").select("simhash", "root", "component_id"), "simhash")


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, simhash, component_id) for every row: the smallest id reachable over near fingerprints.

    Rows that share an id are one document with several texts: each keeps its own fingerprint.
    A row without an id gets the smallest id of the others, or null if it stands alone.
    """
    slim = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = stored(fingerprints(slim, "text", shingle), "simhash")
    return grouped(found, distance).select("doc_id", "simhash", "component_id")


def first_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) with one row of each near-duplicate group.

    The row with the smallest id stays. Different texts that share an id, or have none, are
    different documents: each group of them keeps one. Rows without an id stay only where no
    document with an id is near them.
    """
    slim = docs.select("doc_id", "text", row_key("doc_id", "text").alias("row"))
    found = stored(fingerprints(slim, "text", shingle), "simhash")
    first = grouped(found, distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    stays = first.groupBy("root", "component_id").agg(F.min("row").alias("row_key"))
    row = spare_name(docs, "row")
    kept, _ = join_back(docs, ("doc_id", "text"), stays.select(F.col("component_id").alias("doc_id"), "row_key"), "left_semi")
    return kept.withColumn(row, row_key("doc_id", "text")).dropDuplicates(["doc_id", row]).drop(row)
