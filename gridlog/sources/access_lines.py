"""Parsing raw access-log lines in the common log format.

A good line is::

    host logname user [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD url[ HTTP/x.y]" status bytes

with an English month abbreviation and a real calendar date. The URL is
whatever lies between the method and the optional protocol, spaces
included. Parsing is a regular expression plus Spark's strict date-time
parser, all JVM-side; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlog.session import open_partitions

# Month abbreviations accepted in the time stamp, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

STAMP = r"[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
LINE_PATTERN = (
    r"(?s)\A(\S+) (\S+) (\S+) \[(" + STAMP + r")\] "
    r'"(\S+) (.*?)(?: (HTTP/[0-9]+\.[0-9]+))?" '
    r"([0-9]{3}) ([0-9]+|-)\z"
)
STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Output columns of a parsed line.
PARSED_COLUMNS = ("host", "logname", "time", "method", "url", "protocol", "response", "bytes")


def log_time_to_epoch(stamp: str | Column) -> Column:
    """Epoch seconds of an access-log time stamp with its UTC offset; NULL if not a real date."""
    s = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.unix_seconds(F.try_to_timestamp(s, F.lit(STAMP_FORMAT)))


# Capture groups of LINE_PATTERN, in order.
GROUPS = ("host", "logname", "user", "stamp", "method", "url", "protocol", "status", "bytes")


def parse_access_line(line: str | Column) -> Column:
    """A struct of the parsed fields plus ``good``; fields are NULL for a bad line.

    The pattern is matched once to test the line and once more to rewrite it
    into its capture groups joined by newlines (a line holds no newline), so
    the cost does not grow with the number of fields.
    """
    text = F.col(line) if isinstance(line, str) else line
    matched = F.coalesce(text.rlike(LINE_PATTERN), F.lit(False))
    joined = F.regexp_replace(text, LINE_PATTERN, "\n".join(f"${i + 1}" for i in range(len(GROUPS))))
    parts = F.when(matched, F.split(joined, "\n"))

    def group(name: str) -> Column:
        return F.get(parts, GROUPS.index(name))

    epoch = log_time_to_epoch(group("stamp"))
    good = matched & epoch.isNotNull()
    protocol = group("protocol")
    size = group("bytes")

    def keep(c: Column) -> Column:
        return F.when(good, c)

    return F.struct(
        keep(group("host")).alias("host"),
        keep(group("logname")).alias("logname"),
        keep(epoch).alias("time"),
        keep(group("method")).alias("method"),
        keep(group("url")).alias("url"),
        keep(F.when(protocol != "", protocol)).alias("protocol"),
        keep(group("status").cast("int")).alias("response"),
        keep(F.when(size != "-", size.try_cast("int"))).alias("bytes"),
        good.alias("good"),
    )


def split_access_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed requests, quarantined lines) from ``source_file, line_no, line``.

    Every input line lands in exactly one of the two outputs.
    """
    parsed = lines.select("source_file", "line_no", "line", parse_access_line("line").alias("p"))
    good = parsed.where("p.good").select("source_file", "line_no", *[F.col(f"p.{c}").alias(c) for c in PARSED_COLUMNS])
    bad = parsed.where(~F.col("p.good")).select("source_file", "line_no", "line")
    return good, bad


def write_parsed_lines(spark, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parses lines once and stores requests and quarantined lines as one table split by ``outcome``.

    Returns (requests, quarantine) as read back; each is a partition-pruned
    read of ``out``. Raises if they do not add up to the input lines.
    """
    parsed = lines.select("source_file", "line_no", "line", parse_access_line("line").alias("p"))
    good = F.col("p.good")
    table = parsed.select(
        "source_file", "line_no",
        F.when(~good, F.col("line")).alias("line"),
        *[F.col(f"p.{c}").alias(c) for c in PARSED_COLUMNS],
        F.when(good, F.lit("requests")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    with open_partitions(spark, 2):
        table.write.mode("overwrite").partitionBy("outcome").parquet(out)
    stored = spark.read.schema(table.schema).parquet(out)
    requests = stored.where(F.col("outcome") == "requests").select("source_file", "line_no", *PARSED_COLUMNS)
    quarantine = stored.where(F.col("outcome") == "quarantine").select("source_file", "line_no", "line")
    total = lines.count()
    if requests.count() + quarantine.count() != total:
        raise AssertionError(f"parsed and quarantined lines do not add up to the {total} input lines")
    return requests, quarantine
