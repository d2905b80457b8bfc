"""Parsing meter reading lines (one JSON object per line).

Field extraction runs JVM-side with ``from_json`` against a schema whose
leaves are read as text, so keys may come in any order and a number quoted
as a string still reads as that number. Spark's JSON reader tolerates text
after the first object (``{"a":1} junk``), so validity is decided by its
strict parser on the wrapped line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlog.session import open_partitions

# Numbers as JSON writes them, optionally with surrounding spaces, when they arrive as text.
NUMBER_TEXT = r"^\s*-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"

TEXT_SCHEMA = (
    "meter_id string, time string, Voltage string, "
    "global struct<active_power:string, intensity:string, reactive_power:string>, "
    "submetering struct<submeter_1:string, submeter_2:string, submeter_3:string>"
)
READING_COLUMNS = ("meter_id", "Voltage", "global", "submetering", "time")


def is_blank(line: str | Column) -> Column:
    """Empty or white space only."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


def _number(c: Column, dtype: str) -> Column:
    return F.when(c.rlike(NUMBER_TEXT), F.trim(c).try_cast(dtype))


def _integer(c: Column) -> Column:
    return F.when(c.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(c).try_cast("bigint"))


def reading_fields(parsed: str | Column) -> Column:
    """The nested reading from a line's fields as text (``TEXT_SCHEMA``); absent keys and JSON null give NULL.

    Pass a column that already holds the fields: Spark would parse the line once more for each of them
    if ``from_json`` stood in here.
    """
    j = F.col(parsed) if isinstance(parsed, str) else parsed
    g, s = j.getField("global"), j.getField("submetering")
    return F.struct(
        _integer(j.getField("meter_id")).alias("meter_id"),
        _number(j.getField("Voltage"), "double").alias("Voltage"),
        F.when(g.isNotNull(), F.struct(
            _number(g.getField("active_power"), "double").alias("active_power"),
            _number(g.getField("intensity"), "double").alias("intensity"),
            _number(g.getField("reactive_power"), "double").alias("reactive_power"),
        )).alias("global"),
        F.when(s.isNotNull(), F.struct(
            _number(s.getField("submeter_1"), "double").alias("submeter_1"),
            _number(s.getField("submeter_2"), "double").alias("submeter_2"),
            _number(s.getField("submeter_3"), "double").alias("submeter_3"),
        )).alias("submetering"),
        _integer(j.getField("time")).alias("time"),
    )


def is_json_object(line: str | Column) -> Column:
    """Whether a line is one complete JSON object; white space around it does not matter.

    The strict parser must accept the line both as the only value of an array
    and as a member of an object: text after the object, or brackets that
    would close the wrapper early, fail at least one of the two. An object
    that repeats a key is not accepted, as its value would be a guess.
    """
    t = F.trim(F.col(line) if isinstance(line, str) else line, F.lit(" \t\r\n"))
    wrapped = [F.concat(F.lit(a), t, F.lit(b)) for a, b in (("[", "]"), ('{"x":', "}"))]
    return F.coalesce(t.startswith("{"), F.lit(False)) & F.try_parse_json(wrapped[0]).isNotNull() & F.try_parse_json(wrapped[1]).isNotNull()


def classify_meter_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind``: 'blank', 'good' (exactly one complete JSON object) or 'bad'."""
    kind = F.when(is_blank("line"), F.lit("blank")).when(is_json_object("line"), F.lit("good")).otherwise(F.lit("bad"))
    return lines.withColumn("kind", kind)


def _parsed(kinds: DataFrame) -> DataFrame:
    """Adds ``fields``, the fields of good lines as text; every line is parsed once."""
    return kinds.withColumn("fields", F.when(F.col("kind") == "good", F.from_json("line", TEXT_SCHEMA)))


def split_meter_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nested readings with source_file and line_no, quarantined lines) from ``source_file, line_no, line``.

    Blank lines go to neither output.
    """
    kinds = classify_meter_lines(lines)
    good = (
        _parsed(kinds.where(F.col("kind") == "good"))
        .select("source_file", "line_no", reading_fields("fields").alias("r"))
        .select("source_file", "line_no", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS])
    )
    bad = kinds.where(F.col("kind") == "bad").select("source_file", "line_no", "line")
    return good, bad


def write_classified_lines(spark, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Classifies and parses numbered lines once, storing them as one table split by ``kind``.

    Readings keep their parsed fields, bad lines their text, and blank lines
    only their position. Returns (readings with source_file and line_no,
    quarantined lines) as read back. Every input line is stored exactly
    once, which is checked on the stored table alone: per file, line numbers
    must run from 1 to the file's line count without repeats, so the raw
    input is not read again.
    """
    table = _parsed(classify_meter_lines(lines)).select(
        "source_file", "line_no",
        F.when(F.col("kind") == "bad", F.col("line")).alias("line"),
        F.when(F.col("kind") == "good", reading_fields("fields")).alias("r"),
        "kind",
    )
    with open_partitions(spark, 3):
        table.write.mode("overwrite").partitionBy("kind").parquet(out)
    stored = spark.read.schema(table.schema).parquet(out)
    gaps = (
        stored.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("line_no").alias("distinct"),
             F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .where((F.col("n") != F.col("distinct")) | (F.col("first") != 1) | (F.col("last") != F.col("n")))
    )
    if gaps.limit(1).count():
        raise AssertionError(f"stored lines under {out} do not cover every input line exactly once")
    good = stored.where(F.col("kind") == "good").select(
        "source_file", "line_no", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS])
    bad = stored.where(F.col("kind") == "bad").select("source_file", "line_no", "line")
    return good, bad
