"""Data checks that return their findings as DataFrames.

Each check is one or two aggregates over the whole table (never a sample or
a driver-side loop over rows), so its result can be stored, joined or
asserted on like any other table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class LoadMismatch(AssertionError):
    """Rows were lost or added between a source and its stored copy."""


def check_values(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each named rule; a rule that is false or NULL counts as broken.

    Output: rule, broken, rows (the table's row count), one row per rule.
    """
    names = list(rules)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(f"r{i}") for i, rule in enumerate(rules.values())],
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("broken")) for i, n in enumerate(names)])
    return agg.select(F.inline(pairs), "rows")


def meter_rules() -> dict[str, Column]:
    """Value rules for meter readings, by name."""
    s1, s2, s3 = (F.col(f"submetering.submeter_{i}") for i in (1, 2, 3))
    ap = F.col("global.active_power")
    return {
        "voltage_positive": F.col("Voltage") > 0,
        "time_on_minute": F.pmod(F.col("time"), F.lit(60)) == 0,
        "power_nonnegative": ap >= 0,
        "submeters_nonnegative": (s1 >= 0) & (s2 >= 0) & (s3 >= 0),
        "submeters_within_total": s1 + s2 + s3 <= ap * 1000 / 60,
    }


def leaf_columns(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """(dotted path, type) of every non-struct leaf, depth first."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_columns(f.dataType, path + "."))
        else:
            out.append((path, f.dataType))
    return out


def _leaf(path: str) -> Column:
    parts = path.split(".")
    c = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        c = c.getField(p)
    return c


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and leaf column: path, 1-based position, type, row count, non-NULL count.

    The schema walk is metadata only; all counting is one aggregate per table.
    """
    parts = []
    for name, df in tables.items():
        leaves = leaf_columns(df.schema)
        agg = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(_leaf(p)).alias(f"c{i}") for i, (p, _) in enumerate(leaves)])
        entries = F.array(*[
            F.struct(F.lit(p).alias("column_path"), F.lit(i + 1).alias("position"),
                     F.lit(t.simpleString().lower()).alias("data_type"), F.col(f"c{i}").alias("non_null"))
            for i, (p, t) in enumerate(leaves)
        ])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.inline(entries), "rows")
                     .select("table_name", "column_path", "position", "data_type", "rows", "non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multiset_diff(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: rows_source, rows_copy, lost and added, comparing the two as multisets.

    NULLs compare equal. Done with one grouped aggregate over both inputs
    tagged by side, so duplicates are counted with their multiplicity and no
    join is needed.
    """
    row = F.struct(*source.columns).alias("row")
    tagged = source.select(row, F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(copy.select(row, F.lit(0).alias("s"), F.lit(1).alias("c")))
    per_row = tagged.groupBy("row").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    return per_row.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("rows_source"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows_copy"),
        F.coalesce(F.sum(F.greatest(F.col("s") - F.col("c"), F.lit(0))), F.lit(0)).cast("bigint").alias("lost"),
        F.coalesce(F.sum(F.greatest(F.col("c") - F.col("s"), F.lit(0))), F.lit(0)).cast("bigint").alias("added"),
    )


#: Buckets of rows whose checksums are compared.
BUCKETS = 4096


def load_diff(source: DataFrame, copy: DataFrame) -> DataFrame:
    """The same row as ``multiset_diff``, without shuffling rows that are the same on both sides.

    Both sides are reduced to counts and sums of row digests per bucket, in any order of the
    rows. Only the rows of buckets that differ are compared with each other. Digests have 64
    bits; two different rows with the same one would pass for equal.
    """
    nulls = F.array(*[F.isnull(c) for c in source.columns])

    def sums(df: DataFrame, sign: int) -> DataFrame:
        digest = df.select(F.xxhash64(*source.columns, nulls).alias("digest"))
        halves = (F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("digest", 32))
        return digest.select(F.pmod("digest", F.lit(BUCKETS)).alias("bucket"), F.lit(sign).alias("sign"), *[(h * sign).alias(c) for h, c in zip(halves, ("low", "high"))])

    buckets = sums(source, 1).unionByName(sums(copy, -1)).groupBy("bucket").agg(
        F.count_if(F.col("sign") > 0).alias("s"), F.count_if(F.col("sign") < 0).alias("c"), F.sum("low").alias("low"), F.sum("high").alias("high")).collect()
    differ = [b["bucket"] for b in buckets if b["s"] != b["c"] or b["low"] or b["high"]]
    same = sum(b["s"] for b in buckets) - sum(b["s"] for b in buckets if b["bucket"] in set(differ))
    suspect = F.pmod(F.xxhash64(*source.columns, nulls), F.lit(BUCKETS)).isin(differ) if differ else F.lit(False)
    return multiset_diff(source.where(suspect), copy.where(suspect)).select(
        *[(F.col(c) + same).alias(c) for c in ("rows_source", "rows_copy")], "lost", "added")


def assert_same_rows(source: DataFrame, copy: DataFrame, what: str = "copy") -> None:
    """Raises ``LoadMismatch`` unless ``copy`` holds exactly ``source``'s rows (as a multiset)."""
    r = load_diff(source, copy).first()
    if r["lost"] or r["added"]:
        raise LoadMismatch(f"{what}: {r['lost']} rows lost, {r['added']} rows added "
                           f"({r['rows_source']} written, {r['rows_copy']} read back)")


def reconcile_counts(expected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compares announced record counts with rows delivered per file name.

    ``expected``: source_file, expected_records. ``delivered``: one row per
    delivered record with its source_file. Status is 'missing' (announced,
    nothing arrived), 'unexpected' (arrived, never announced), 'mismatch' or 'ok'.
    """
    actual = delivered.groupBy("source_file").agg(F.count(F.lit(1)).alias("actual"))
    joined = expected.select("source_file", F.col("expected_records").alias("expected")).join(
        actual, "source_file", "full")
    status = (
        F.when(F.col("actual").isNull(), F.lit("missing"))
        .when(F.col("expected").isNull(), F.lit("unexpected"))
        .when(F.col("expected") != F.col("actual"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("source_file", "expected", "actual", status.alias("status"))
