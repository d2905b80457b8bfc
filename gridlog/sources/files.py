"""File sources and sinks: delimited text, raw lines, JSON, Parquet, listings, JDBC and object stores.

Readers take a folder and read every data file under it, skipping the
commit markers and hidden files (names starting with '_' or '.') that
writers leave behind; each row carries ``source_file``, its file's path
relative to the folder. Splittable formats stay splittable: line numbers are
recovered per input split and offset by the line counts of earlier splits,
so no file has to be read by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlog.session import qualified, work_path
from gridlog.sources.quoted import read_records

def relative_source(spark: SparkSession, folder: str, path: Column | None = None) -> Column:
    """A file's path relative to ``folder``, from ``_metadata.file_path``, which is URL-encoded like the root."""
    root = qualified(spark, folder).rstrip("/") + "/"
    p = path if path is not None else F.col("_metadata.file_path")
    rel = F.when(p.startswith(root), F.substring(p, F.lit(len(root) + 1), F.char_length(p))).otherwise(p)
    return F.when(rel.contains("%"), F.url_decode(F.replace(rel, F.lit("+"), F.lit("%2B")))).otherwise(rel)


def _reader(spark: SparkSession):
    return spark.read.option("recursiveFileLookup", "true")


# ---------------------------------------------------------------- lines ---

def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file: ``source_file``, ``value`` (exact text, empty lines kept)."""
    df = _reader(spark).option("lineSep", "\n").text(folder)
    return df.select(relative_source(spark, folder).alias("source_file"), "value")


def text_scan(reader, folder: str) -> DataFrame:
    """Lines of every file under ``folder`` with their file and split: ``line, path, block``.

    ``reader`` is ``spark.read`` or ``spark.readStream``; lines split on
    newline only, so a carriage return stays part of its line.
    """
    raw = reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return raw.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_block_start").alias("block"))


def number_lines(spark: SparkSession, scanned: DataFrame, folder: str) -> DataFrame:
    """``source_file, line_no, line`` from the rows of ``text_scan`` (before any shuffle).

    Within a split, rows keep file order, so a line's position is its row id
    minus the split's first row id; the split's offset is the number of lines
    in the same file's earlier splits, taken from a small per-split summary.
    The summary is stored first: Spark then knows its size and need not shuffle
    the lines to join it.
    """
    raw = scanned.withColumn("rid", F.monotonically_increasing_id())
    splits = raw.groupBy("path", "block").agg(F.min("rid").alias("rid0"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "block", "rid0", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    summary = work_path(spark, "line-offsets")
    offsets.write.parquet(summary)
    offsets = spark.read.schema(offsets.schema).parquet(summary)
    return raw.join(offsets, ["path", "block"]).select(
        relative_source(spark, folder, F.col("path")).alias("source_file"),
        (F.col("offset") + F.col("rid") - F.col("rid0") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_lines_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line: ``source_file``, 1-based ``line_no``, ``line``; files stay splittable."""
    return number_lines(spark, text_scan(spark.read, folder), folder)


# ------------------------------------------------------- delimited text ---

def _with_source(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    return df.select(relative_source(spark, folder).alias("source_file"), *df.columns)


def _read_quoted(spark: SparkSession, folder: str, header: bool, options: Mapping[str, str]) -> DataFrame:
    """Standard comma-separated files whose quoted fields may hold line breaks; large files are read by many tasks."""
    options = {"sep": ",", "quote": '"', "escape": '"', **options}
    schema = _reader(spark).options(header=header, multiLine=True, **options).csv(folder).schema  # from the first record
    records = read_records(spark, text_scan(spark.read, folder), options["quote"], skip_first=header)
    record = F.regexp_replace("record", r"\r\z", "")
    names = [*schema.names[:-1], *(name.removesuffix("\r") for name in schema.names[-1:])]
    fields = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    parsed = records.where(F.trim(record) != "").select("path", F.from_csv(record, fields, options).alias("fields"))
    return parsed.select(relative_source(spark, folder, F.col("path")).alias("source_file"), "fields.*")


def read_positional(spark: SparkSession, folder: str, sep: str = "\t", quote: str = "") -> DataFrame:
    """Delimited files without a header: columns ``_c0, _c1, ...``; every record is a row, header lines too.

    ``quote=""`` turns quote handling off, and every line is a record. With a quote, a
    doubled one inside a quoted field reads as one, and quoted fields may hold line breaks.
    """
    if quote:
        return _read_quoted(spark, folder, False, {"sep": sep, "quote": quote, "escape": quote})
    return _with_source(spark, folder, _reader(spark).csv(folder, sep=sep, quote="", header=False, lineSep="\n"))


def read_tsv_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-separated files with a header and quote handling off; all columns text, empty field NULL."""
    df = _reader(spark).csv(folder, sep="\t", quote="", header=True, lineSep="\n")
    return _with_source(spark, folder, df)


def read_csv_header(spark: SparkSession, folder: str, multi_line: bool = False, keep_empty: bool = False) -> DataFrame:
    """Standard comma-separated files with a header and "" as the escaped quote.

    Set ``multi_line`` when quoted fields may hold line breaks. Empty strings read as NULL;
    with ``keep_empty`` only fields without quotes do, and "" stays empty text.
    """
    # without quotes, an empty field reads as the null value; a lone NUL is no text that a log holds
    options = {"nullValue": "\0"} if keep_empty else {}
    if multi_line:
        out = _read_quoted(spark, folder, True, options)
    else:
        out = _with_source(spark, folder, _reader(spark).options(**options).csv(folder, header=True, quote='"', escape='"'))
    if keep_empty:
        return out
    return out.select("source_file", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in out.columns if c != "source_file"])


def read_json_folder(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """JSON-lines files; the schema (DDL text or StructType) is inferred from the data unless given.

    It is inferred from the files' lines: given the folder, Spark would look up every file once more by name.
    """
    if schema is None:
        lines = getattr(_reader(spark).text(folder).select("value")._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
        schema = DataFrame(spark.read._jreader.json(lines), spark).schema
    return _with_source(spark, folder, _reader(spark).schema(schema).json(folder))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data file under ``folder``: ``file_name`` (relative) and ``size_bytes``.

    Listed by Spark's binary-file source with only path and length selected,
    so file contents are never read; markers and hidden files are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(relative_source(spark, folder).alias("file_name"),
                        F.col("length").alias("size_bytes"))


# -------------------------------------------------------------- parquet ---

def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    """Writes ``df`` as Parquet; ``mode='overwrite'`` replaces whatever is at ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_parquet_once(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet to a new folder; raises (PATH_ALREADY_EXISTS) if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


# ------------------------------------------------- databases and stores ---

def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               mode: str = "overwrite", truncate: bool = True) -> None:
    """Loads ``df`` into a database table; by default replaces its contents and keeps its definition."""
    props = dict(properties or {})
    w = df.write.mode(mode).option("truncate", str(truncate).lower())
    w.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              num_partitions: int | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Reads a database table, in parallel ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def export_dataset(df: DataFrame, uri: str, fmt: str = "parquet",
                   partition_by: Sequence[str] | None = None, options: Mapping[str, str] | None = None) -> None:
    """Writes a part-file dataset with a commit marker to a storage URI, replacing earlier output.

    With ``partition_by``, rows are first rebalanced on those columns, so each
    partition folder gets a few files of the advisory size instead of one
    small file from every task (adaptive execution splits a heavy partition).
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").format(fmt).options(**dict(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(uri)


def read_dataset(spark: SparkSession, uri: str, like: DataFrame, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Reads an exported dataset back with ``like``'s schema and column order (partition columns included)."""
    df = spark.read.format(fmt).options(**dict(options or {})).schema(like.schema).load(uri)
    return df.select(*like.columns)
