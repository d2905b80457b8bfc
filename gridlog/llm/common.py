"""Shared steps of the text operators: reading tables, cutting lineage, Arrow-batched text work."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlog.session import work_path

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back.

    Later steps then start from files that every executor can reach, so the loss of an
    executor costs no more than the tasks it was running.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(*columns: str) -> Column:
    """A 64-bit digest of the named columns, to find a row again beside its id."""
    return F.xxhash64(*[F.col(c) for c in columns])


def join_back(docs: DataFrame, key: tuple[str, ...], found: DataFrame, how: str = "inner") -> tuple[DataFrame, dict[str, str]]:
    """Joins ``found`` (doc_id, row_key and any others) to the rows of ``docs`` with that id and digest of ``key``.

    Also returns the names under which the columns of ``found`` stand beside those of ``docs``.
    """
    names = {c: spare_name(docs, f"found_{c}") for c in found.columns}
    other = found.select(*[F.col(c).alias(name) for c, name in names.items()])
    same = F.col("doc_id").eqNullSafe(F.col(names["doc_id"])) & (row_key(*key) == F.col(names["row_key"]))
    return docs.join(other, same, how), names


def add_from_text(
    df: DataFrame,
    text: str,
    prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    fields: list[T.StructField],
    drop_text: bool = True,
) -> DataFrame:
    """Adds columns computed from a text column, one Arrow batch at a time.

    ``prepare`` runs once per task and returns the function that turns a batch of texts
    into one array per field. Input columns of the same names are replaced.
    """
    new = {f.name.lower() for f in fields} | ({text.lower()} if drop_text else set())
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in new]
    at = [c.lower() for c in df.columns].index(text.lower())
    schema = T.StructType([df.schema.fields[i] for i in kept] + fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            made = compute(batch.column(at))
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + made, names=names)

    return df.mapInArrow(run, schema)
