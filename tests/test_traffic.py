"""Stores, summaries and JSON fields against exact counts; rows that the tests write are made up."""

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlog.operators import audience, delivery, json_fields, stores, summaries
from gridlog.operators import weblog as ops
from gridlog.plans import traffic
from gridlog.session import list_files, read_table, work_path
from helpers import data_dir

LOG = "source_file string, host string, logname string, time string, method string, url string, response string, bytes string"


def request(time, host="h", url="/", size="1", file="a"):
    return (file, host, "-", None if time is None else str(time), "GET", url, "200", size)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_store_by_day(spark, scale, monkeypatch):
    monkeypatch.setattr(stores, "FILE_ROWS", 40)
    out = work_path(spark, "test-by-day")
    first = {r["date"]: r for r in traffic.store_by_day(spark, data_dir(scale), out).collect()}
    log = read_table(spark, data_dir(scale), "access_log")
    counts = {r[0]: r[1] for r in log.groupBy(ops.utc_date(ops.int_text("time", "bigint"))).count().collect()}
    assert {d: r["requests"] for d, r in first.items()} == counts
    assert all(r["files"] <= 1 + r["requests"] // 40 for r in first.values())
    assert {r["date"]: r["requests"] for r in traffic.store_by_day(spark, data_dir(scale), out).collect()} == counts


def test_store_by_day_without_rows(spark):
    out = work_path(spark, "test-by-day")
    stores.write_by_day(spark.createDataFrame([], LOG), out)
    assert [p for p, _ in list_files(spark, out) if p.endswith(".parquet")] == []


def test_lookups_read_few_blocks(spark):
    log = read_table(spark, data_dir("sf0.01"), "access_log")
    out = work_path(spark, "test-lookup")
    stores.write_for_lookup(spark, log, out, block_rows=500)
    found = {r["lookup"]: r for r in stores.lookup_shares(spark, out).collect()}
    rows = [(r["host"], r["time"], r["file"]) for r in spark.read.parquet(out).select("host", "time", F.col("_metadata.file_path").alias("file")).collect()]
    blocks = Counter(r[2] for r in rows)
    assert max(blocks.values()) <= 500 and len(rows) == log.count()
    for column, lookup in enumerate(("host", "time")):
        held = {}
        for r in rows:
            if r[column] is not None:
                low, high = held.get(r[2], (r[column],) * 2)
                held[r[2]] = min(low, r[column]), max(high, r[column])
        values = Counter(r[column] for r in rows if r[column] is not None)
        share = sum(sum(low <= v <= high for low, high in held.values()) for v in values) / len(values) / len(blocks)
        assert found[lookup]["requests"] == len(rows) and found[lookup]["blocks"] == len(blocks)
        assert found[lookup]["read_share"] == pytest.approx(share)
        assert share <= 2 / len(blocks) ** 0.5 + max(values.values()) / len(rows)


def test_summaries_meet_their_bounds(spark):
    folder = data_dir("sf0.01")
    table = work_path(spark, "test-summaries")
    found = {r["week"]: r for r in traffic.traffic_summaries(spark, folder, table).collect()}
    weeks = {}
    for r in ops.requests(read_table(spark, folder, "access_log")).where("epoch is not null").collect():
        day = datetime.date(1970, 1, 1) + datetime.timedelta(seconds=r["epoch"] // 86400 * 86400)
        for week in (day - datetime.timedelta(days=day.weekday()), None):
            weeks.setdefault(week, []).append(r)
    assert found.keys() == weeks.keys()
    for week, rows in weeks.items():
        r, urls = found[week], Counter(x["url"] for x in rows if x["url"] is not None)
        hosts, sizes = {x["host"] for x in rows}, sorted(x["bytes"] for x in rows if x["bytes"] is not None)
        assert r["requests"] == len(rows) and abs(r["hosts_est"] - len(hosts)) <= 0.05 * len(hosts)
        for q, value in ((0.5, r["bytes_p50"]), (0.99, r["bytes_p99"])):
            ranks = [i + 1 for i, size in enumerate(sizes) if size == value]
            assert ranks[0] - 0.01 * len(sizes) - 1 <= q * len(sizes) <= ranks[-1] + 0.01 * len(sizes) + 1
        assert urls[r["top_url"]] >= max(urls.values()) - 0.001 * len(rows)
    stored = spark.read.parquet(table).select((F.length("hosts") + F.length("sizes") + F.length("urls.sketch")).alias("size")).agg(F.max("size")).first()[0]
    assert stored < 1_000_000


def test_summaries_of_odd_rows(spark):
    late = 253402300800  # the first second of the year 10000
    rows = [request(0, url=None, size="-"), request(late), request(None), request(5, "H", None, "x")]
    found = summaries.weekly_report(summaries.summarise(ops.requests(spark.createDataFrame(rows, LOG)))).collect()
    assert sorted((str(r["week"]), r["requests"], r["hosts_est"], r["bytes_p50"], r["top_url"]) for r in found) == [
        ("1969-12-29", 2, 1.0, None, None), ("None", 2, 1.0, None, None)]


def test_retention_over_many_years(spark):
    week = 7 * 86400
    monday = 4 * 86400
    rows = [request(monday + week * w, h) for h, w in (("a", 0), ("A", 70), ("a", 70), ("b", 0), ("c", -100), ("b", 1))] + [request(253402300800, "d")]
    found = sorted(tuple(r) for r in audience.weekly_retention(ops.requests(spark.createDataFrame(rows, LOG))).collect())
    first = datetime.date(1970, 1, 5)
    assert found == [(first - datetime.timedelta(weeks=100), 0, 1, 1, 1.0), (first, 0, 2, 2, 1.0), (first, 1, 1, 2, 0.5), (first, 70, 1, 2, 0.5)]


def test_held_files_leave_no_row(spark):
    log = spark.createDataFrame([request(1, file="short"), request(2, file="full"), request(None, file="full"), request(3, file="unannounced")], LOG)
    lines = spark.createDataFrame([("full", 1, "no log line")], "source_file string, line_no long, line string")
    manifest = spark.createDataFrame([("short", 2), ("full", 3), ("never sent", 0)], "source_file string, expected_records long")
    out = work_path(spark, "test-delivery")
    found = {r["source_file"]: tuple(r)[1:] for r in delivery.load_complete_files(spark, manifest, log, lines, out).collect()}
    assert found == {
        "short": ("held", 1, 0, 0, None, None),
        "full": ("loaded", 3, 1, 2, 2, 2),
        "unannounced": ("held", 1, 0, 0, None, None),
        "never sent": ("missing", 0, 0, 0, None, None),
    }
    stored = spark.read.parquet(out)
    assert {r["source_file"] for r in stored.collect()} == {"full"}
    assert "no log line" in {r["raw"] for r in stored.where("outcome = 'rejected'").collect()}


def test_json_fields_at_any_depth(spark):
    lines = [
        '{"a": {"b": {"c": 1}}, "a.b": 2.0, "n": null}',
        ' {"a": {"b": [1, {"x": 2}]}, "A": "1", "n": 1e3, "t": true}\t',
        '{"n": 123456789012345678901234567890123456789012345}', '{"n": NaN}', '{"a": 1} x', '{"a": 1', "[1]", "3", "", None, "{}",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    found = {(r["path"], r["json_type"]): r["lines"] for r in json_fields.field_types(df).collect()}
    assert found == {
        ("a", "object"): 2, ("a.b", "object"): 1, ("a.b.c", "integer"): 1, ("a.b", "fraction"): 1, ("a.b", "array"): 1,
        ("A", "string"): 1, ("n", "null"): 1, ("n", "fraction"): 1, ("n", "integer"): 1, ("t", "boolean"): 1,
    }
    assert {r["good_lines"] for r in json_fields.field_types(df).collect()} == {4}
    assert json_fields.field_types(df.where("line = '3'")).count() == 0
