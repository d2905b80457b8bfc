"""What JSON lines really hold: every field at any depth, its types and how often they occur."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "fraction"}


def reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# only the types matter, so numbers of any length are read as their length
DECODER = json.JSONDecoder(parse_int=len, parse_float=lambda text: 0.5, parse_constant=reject)


def fields(line: str) -> set[tuple[str, str]] | None:
    """(dotted path, type) of each field of a line that is one JSON object, level by level; None for other lines."""
    try:
        whole = DECODER.decode(line.strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None
    if not isinstance(whole, dict):
        return None
    found, level = set(), [("", whole)]
    while level:
        deeper = []
        for prefix, held in level:
            for key, value in held.items():
                path = prefix + key
                found.add((path, TYPES[type(value)]))
                if isinstance(value, dict):
                    deeper.append((path + ".", value))
        level = deeper
    return found


def field_types(lines: DataFrame, column: str = "line") -> DataFrame:
    """path, json_type, lines and good_lines (all lines that are one JSON object) from a column of JSON text.

    Fields of objects inside objects count, entries of arrays don't. Each task counts its
    own lines and hands on one row for each field and type. Numbers are 'integer' if they
    are written without fraction and exponent, else 'fraction'. Objects nested too deeply to
    be read, some thousand levels, are not good lines.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for line in batch.column(0):
                if line.is_valid and (found := fields(line.as_py())) is not None:
                    counts.update(found)
                    counts[None, None] += 1
        paths, types = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(types, pa.string()), pa.array(counts.values(), pa.int64())], names=["path", "json_type", "lines"])

    counted = lines.select(column).mapInArrow(count, "path string, json_type string, lines long")
    totals = counted.groupBy("path", "json_type").agg(F.sum("lines").alias("lines"))
    good = F.struct("path", "json_type", "lines")
    whole = totals.agg(F.max(F.when(F.col("path").isNull(), F.col("lines"))).alias("good_lines"), F.collect_list(good).alias("found"))
    return whole.select(F.inline("found"), "good_lines").where(F.col("path").isNotNull())
