"""Document fingerprints that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraphs (its lines that
are not blank). Every paragraph's digest is added to one cell in each of three tables; a
cell holds how many digests it got and their exclusive or. Subtracting the cells of one
version from those of another leaves only the digests that differ. A cell with one digest
left gives it away; removing it from its other cells frees more, until all are known.
Where too many digests differ for the cells, both versions are divided by their digests'
bits into four parts with a sketch each, as often as needed.

A digest has 40 bits of the paragraph's hash and 24 bits that check them, so a cell with
several digests cannot pass for one with a single digest. All steps are SQL expressions on
arrays within a row; no paragraph of a text leaves its row.

Defined results: null and empty texts have no paragraphs and an empty sketch; a paragraph
that a text repeats counts once; two texts without paragraphs are alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlog.llm.common import stored

TABLES, CELLS = 3, 8
HASH_BITS, CHECK_BITS = 40, 24
ROUNDS = 10


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def digest(paragraph: Column) -> Column:
    low = F.xxhash64(paragraph).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    return let(low, lambda x: F.shiftleft(check_of(x), HASH_BITS).bitwiseOR(x))


def check_of(low: Column) -> Column:
    return F.xxhash64(low, F.lit(1)).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def is_digest(key: Column) -> Column:
    return F.shiftrightunsigned(key, HASH_BITS) == check_of(key.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), r"\n"), lambda line: F.trim(line) != "")
    return F.array_distinct(F.transform(lines, digest))


def falls_into(key: Column, cell: Column) -> Column:
    """Whether a digest belongs to the cell of that number, counted through all tables."""
    table = F.floor(cell / CELLS).cast("int")
    return F.call_function("shiftright", key, table * 3).bitwiseAND(F.lit(CELLS - 1)) == cell % CELLS


def xor_all(keys: Column, start: Column) -> Column:
    return F.aggregate(keys, start, lambda x, key: x.bitwiseXOR(key))


def sketch(digests: Column) -> Column:
    """The cells (n, x) of a set of digests: their number and exclusive or."""
    cells = F.sequence(F.lit(0), F.lit(TABLES * CELLS - 1))
    members = lambda cell: F.filter(digests, lambda key: falls_into(key, cell))
    return F.transform(
        F.transform(cells, members),
        lambda keys: F.struct(F.size(keys).alias("n"), xor_all(keys, F.lit(0).cast("long")).alias("x")),
    )


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda p, q: F.struct((p["n"] - q["n"]).alias("n"), p["x"].bitwiseXOR(q["x"]).alias("x")))


def peel(cells: Column) -> Column:
    """(cells, only_a, only_b) after recovering digests from a difference of two sketches."""
    none = F.array().cast("array<bigint>")
    start = F.struct(cells.alias("cells"), none.alias("only_a"), none.alias("only_b"))

    def single(state: Column, n: int) -> Column:
        lone = F.filter(state["cells"], lambda c: (c["n"] == n) & is_digest(c["x"]))
        return F.array_distinct(F.transform(lone, lambda c: c["x"]))

    def remove(state: Column, found: Column) -> Column:
        def without(cell: Column, i: Column) -> Column:
            inside = lambda keys: F.filter(keys, lambda key: falls_into(key, i))
            return let(
                F.struct(inside(found["a"]).alias("a"), inside(found["b"]).alias("b")),
                lambda here: F.struct(
                    (cell["n"] - F.size(here["a"]) + F.size(here["b"])).alias("n"),
                    xor_all(here["b"], xor_all(here["a"], cell["x"])).alias("x"),
                ),
            )

        return F.struct(
            F.transform(state["cells"], without).alias("cells"),
            F.concat(state["only_a"], found["a"]).alias("only_a"),
            F.concat(state["only_b"], found["b"]).alias("only_b"),
        )

    def step(state: Column, _: Column) -> Column:
        found = F.struct(single(state, 1).alias("a"), single(state, -1).alias("b"))
        return let(found, lambda f: F.when(F.size(f["a"]) + F.size(f["b"]) == 0, state).otherwise(remove(state, f)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def is_empty(cells: Column) -> Column:
    return F.forall(cells, lambda c: (c["n"] == 0) & (c["x"] == 0))


def as_text(cells: Column) -> Column:
    """A sketch as a string: the cells' counts and exclusive ors in hexadecimal."""
    return F.lower(F.array_join(F.transform(cells, lambda c: F.concat(F.hex(c["n"]), F.lit("."), F.hex(c["x"]))), " "))


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text column by ``digests``, their ``sketch`` and its ``fingerprint`` string."""
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), "digests", "sketch", "fingerprint")]
    found = docs.select(*kept, paragraph_digests(F.col(text)).alias("digests")).withColumn("sketch", sketch(F.col("digests")))
    return found.withColumn("fingerprint", as_text(F.col("sketch")))


def differences(pairs: DataFrame) -> DataFrame:
    """(pair, only_a, only_b, likeness) from (pair, a, b): digests that two versions do not share.

    ``a`` and ``b`` hold the digests and sketch of a version each. Likeness is the share of
    all paragraphs that both have, from 0 to 1.
    """
    total = F.size("a.digests") + F.size("b.digests")
    first = pairs.select("pair", total.alias("total"), F.col("a.digests").alias("a"), F.col("b.digests").alias("b"), peel(subtract(F.col("a.sketch"), F.col("b.sketch"))).alias("left"))
    tried = stored(first.withColumn("done", is_empty(F.col("left.cells"))), "sketch-differences")
    columns = ["pair", "total", F.col("left.only_a").alias("only_a"), F.col("left.only_b").alias("only_b")]
    found = tried.where("done").select(*columns)
    again, depth = tried.where("not done"), TABLES * 3
    while depth < HASH_BITS - 1 and not again.isEmpty():
        quarter = F.explode(F.sequence(F.lit(0), F.lit(3)))
        part = lambda side: F.filter(side, lambda key: F.shiftright(key, depth).bitwiseAND(F.lit(3)) == F.col("quarter"))
        parts = again.select("pair", "total", "a", "b", quarter.alias("quarter")).select("pair", "total", part("a").alias("a"), part("b").alias("b"))
        peeled = parts.withColumn("left", peel(subtract(sketch(F.col("a")), sketch(F.col("b")))))
        tried = stored(peeled.withColumn("done", is_empty(F.col("left.cells"))), "sketch-differences")
        found = found.unionByName(tried.where("done").select(*columns))
        again, depth = tried.where("not done"), depth + 2
    found = found.unionByName(again.select("pair", "total", F.array_except("a", "b").alias("only_a"), F.array_except("b", "a").alias("only_b")))
    joined = found.groupBy("pair").agg(F.max("total").alias("total"), *[F.flatten(F.collect_list(c)).alias(c) for c in ("only_a", "only_b")])
    apart = F.size("only_a") + F.size("only_b")
    return joined.select("pair", "only_a", "only_b", F.when(F.col("total") == 0, 1.0).otherwise(1 - apart / F.col("total")).alias("likeness"))
