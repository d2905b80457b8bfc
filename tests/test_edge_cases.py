"""Hand-written edge cases for operators, with odd rows (NULLs, ties, repeats, junk)."""

import pytest
from pyspark.sql import functions as F

from gridlog.functions import is_success
from gridlog.operators import flatten, meter, validation, weblog
from gridlog.operators.flatten import SchemaMismatch
from gridlog.sources.access_lines import split_access_lines
from gridlog.sources.meter_json import split_meter_lines

READING = ("meter_id bigint, Voltage double, global struct<active_power:double,intensity:double,"
           "reactive_power:double>, submetering struct<submeter_1:double,submeter_2:double,submeter_3:double>, "
           "time bigint")


def test_success_range_keeps_200_to_299(spark):
    df = spark.createDataFrame([(199,), (200,), (299,), (300,), (None,)], "r int")
    assert [r[0] for r in df.where(is_success("r")).collect()] == [200, 299]


def test_flatten_keeps_rows_with_null_struct_and_rejects_name_clash(spark):
    df = spark.createDataFrame([(1, (1.0, 2.0, 3.0)), (2, None)],
                               "id int, global struct<active_power:double,intensity:double,reactive_power:double>")
    out = flatten.flatten_struct(df, "global")
    assert out.columns == ["id", "global_active_power", "global_intensity", "global_reactive_power"]
    assert out.where("id = 2").first()[1:] == (None, None, None)
    clash = df.withColumn("global_intensity", F.lit(0.0))
    with pytest.raises(SchemaMismatch, match="global_intensity"):
        flatten.flatten_struct(clash, "global")


def test_conform_names_the_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "meter_id bigint, date string")
    with pytest.raises(SchemaMismatch, match="'time'"):
        flatten.conform(df, [("meter_id", "bigint"), ("date", "string"), ("time", "string")])


def test_empty_input_gives_zero_count_and_no_rows(spark):
    empty = spark.createDataFrame([], "url string")
    assert weblog.row_counts({"t": empty}).collect()[0]["rows"] == 0
    assert weblog.top_k(empty, "url", 10).collect() == []
    assert weblog.count_desc(empty, "url").collect() == []


def test_top_k_breaks_ties_by_smaller_key_and_returns_fewer(spark):
    df = spark.createDataFrame([(u,) for u in ["b", "a", "c", "c", None, None, "d"]], "url string")
    assert [tuple(r) for r in weblog.top_k(df, "url", 3).collect()] == [(None, 2), ("c", 2), ("a", 1)]
    assert len(weblog.top_k(df, "url", 50).collect()) == 5


def test_reconcile_flags_short_missing_and_unexpected(spark):
    expected = spark.createDataFrame([("a", 2), ("b", 1), ("c", 1)], "source_file string, expected_records bigint")
    delivered = spark.createDataFrame([("a",), ("c",), ("d",)], "source_file string")
    got = {r["source_file"]: r["status"] for r in validation.reconcile_counts(expected, delivered).collect()}
    assert got == {"a": "mismatch", "b": "missing", "c": "ok", "d": "unexpected"}


def test_rule_that_is_null_counts_as_broken(spark):
    df = spark.createDataFrame([(1.0,), (None,), (-1.0,)], "v double")
    got = validation.check_values(df, {"positive": F.col("v") > 0}).first()
    assert (got["rule"], got["broken"], got["rows"]) == ("positive", 2, 3)


def test_multiset_diff_counts_repeats(spark):
    src = spark.createDataFrame([("x", None), ("x", None), ("y", 1)], "a string, b int")
    copy = spark.createDataFrame([("x", None), ("y", 1), ("z", 2)], "a string, b int")
    r = validation.multiset_diff(src, copy).first()
    assert (r["rows_source"], r["rows_copy"], r["lost"], r["added"]) == (3, 3, 1, 1)


def _minutes(start, count, meter_id=1):
    return [(meter_id, 230.0, (1.0, 4.0, 0.1), (0.0, 0.0, 1.0), start + 60 * i) for i in range(count)]


def test_missing_readings_counts_absent_minutes(spark):
    day = 86400
    rows = [r for r in _minutes(0, 3 * 1440) if r[4] != 600 and not (day <= r[4] < 2 * day)]
    rows.append((1, None, None, (0.0, 0.0, 0.0), 60))
    got = {r["date"].isoformat(): (r["rows"], r["null_rows"], r["absent_minutes"])
           for r in meter.missing_readings(spark.createDataFrame(rows, READING)).collect()}
    assert got == {"1970-01-01": (1440, 1, 1), "1970-01-02": (0, 0, 1440), "1970-01-03": (1440, 0, 0)}


def test_settling_prefers_greatest_power_with_null_lowest(spark):
    rows = [
        (1, 230.0, (None, 9.0, 0.1), (0.0, 0.0, 0.0), 60),
        (1, 231.0, (2.0, 1.0, 0.1), (0.0, 0.0, 0.0), 60),
        (1, 231.0, (2.0, 1.0, 0.1), (0.0, 0.0, 0.0), 60),
        (1, 232.0, (2.0, None, 0.1), (0.0, 0.0, 0.0), 60),
    ]
    r = meter.one_reading_per_minute(spark.createDataFrame(rows, READING)).first()
    assert (r["Voltage"], r["global"]["intensity"], r["copies"]) == (231.0, 1.0, 4)


ACCESS_LINES = [
    # Made-up log lines for the parser: good, odd-but-good, and malformed.
    ('h1 - - [02/Jan/2024:07:00:00 -0500] "GET /a HTTP/1.0" 200 512', True),
    ('h2 - - [02/Jan/2024:07:00:00 +0000] "GET /a b c HTTP/1.1" 404 -', True),
    ('h3 - - [02/Jan/2024:07:00:00 +0200] "POST /form" 201 7', True),
    ('h4 - - [31/Feb/2024:07:00:00 -0500] "GET /a HTTP/1.0" 200 512', False),
    ('h5 - - [02/Jan/2024:07:00:00 -0500] "GET /a HTTP/1.0 200 512', False),
    ('h6 - - [02/Jan/2024:07:00:00 -0500] "GET /a HTTP/1.0" 200', False),
    ('h7 - - [02/Foo/2024:07:00:00 -0500] "GET /a HTTP/1.0" 200 1', False),
    ("", False),
    ("\x00\x01binary", False),
]


def test_access_line_parser_splits_good_and_bad(spark):
    lines = spark.createDataFrame([("f", i + 1, l) for i, (l, _) in enumerate(ACCESS_LINES)],
                                  "source_file string, line_no bigint, line string")
    good, bad = split_access_lines(lines)
    got = {r["line_no"]: r for r in good.collect()}
    assert set(got) == {i + 1 for i, (_, ok) in enumerate(ACCESS_LINES) if ok}
    assert bad.count() == len(ACCESS_LINES) - len(got)
    assert got[1]["time"] == 1704196800 and got[1]["protocol"] == "HTTP/1.0" and got[1]["bytes"] == 512
    assert got[2]["url"] == "/a b c" and got[2]["bytes"] is None
    assert got[3]["protocol"] is None and got[3]["time"] == 1704196800 - 7 * 3600


METER_LINES = [
    # Made-up reading lines: key order, quoted numbers, missing parts and broken JSON.
    ('{"meter_id": 7, "time": 60, "Voltage": "241.3", "global": {"active_power": 1.5, "intensity": 6, '
     '"reactive_power": null}, "submetering": {"submeter_1": 0, "submeter_2": "x", "submeter_3": 2}}', "good"),
    ('{"time": 120, "meter_id": 7, "global": null}', "good"),
    ('{"meter_id": 7, "time": 180} junk', "bad"),
    ('{"meter_id": 7, "time": 240', "bad"),
    ("[1, 2]", "bad"),
    ("   ", "blank"),
    ("", "blank"),
    ('{"meter_id": 7, "time": 300}}', "bad"),
    ('{"meter_id": 7, "time": 360, "note": "a\tb"}', "bad"),
    ("{'meter_id': 7, 'time': 420}", "bad"),
    ('{"meter_id": 7, "time": 480}] junk [{}', "bad"),
    ('{"meter_id": 7, "time": 540, "tags": [1, 2]}', "good"),
]


def test_meter_lines_good_bad_and_blank(spark):
    lines = spark.createDataFrame([("f", i + 1, l) for i, (l, _) in enumerate(METER_LINES)],
                                  "source_file string, line_no bigint, line string")
    good, bad = split_meter_lines(lines)
    rows = {r["line_no"]: r for r in good.collect()}
    assert set(rows) == {1, 2, 12}
    assert {r["line_no"] for r in bad.collect()} == {3, 4, 5, 8, 9, 10, 11}
    first = rows[1]
    assert first["Voltage"] == 241.3 and first["global"]["intensity"] == 6.0
    assert first["global"]["reactive_power"] is None and first["submetering"]["submeter_2"] is None
    assert rows[2]["global"] is None and rows[2]["submetering"] is None and rows[2]["Voltage"] is None


def test_host_classifier_rules(spark):
    from gridlog.operators import sessions

    # Made-up request logs: a robots.txt reader, a burst sender, a page crawler and a browsing person.
    rows = [("robot", 0, "/robots.txt", "GET", 200)]
    rows += [("burst", 5, f"/p{i}", "GET", 200) for i in range(80)]
    rows += [("crawler", 100 * i, f"/page{i}.html", "GET", 200) for i in range(150)]
    rows += [("person", 50 * i, "/home.html" if i % 3 == 0 else f"/img/{i}.png", "GET", 200) for i in range(150)]
    req = spark.createDataFrame(rows, "host string, epoch bigint, url string, method string, response int")
    got = {r["host"]: r["reason"] for r in sessions.classify_hosts(sessions.host_behaviour(req)).collect()}
    assert got == {"robot": "robots", "burst": "burst", "crawler": "crawl", "person": None}


def test_csv_reader_handles_quotes_commas_and_optional_line_breaks(spark):
    import os

    from gridlog.session import work_path
    from gridlog.sources import files

    folder = work_path(spark, "csv-test")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(os.path.join(local, "n1"))
    # Made-up rows: a quoted comma, doubled quotes, an empty field and a field with a line break.
    with open(os.path.join(local, "n1", "a.csv"), "w") as f:
        f.write('host,url\nh1,"/a,b"\nh2,"""/q"""\nh3,\nh4,"/x\ny"\n')
    with open(os.path.join(local, "_SUCCESS"), "w") as f:
        f.write("")
    rows = files.read_csv_header(spark, folder, multi_line=True).collect()
    assert sorted((r["host"], r["url"]) for r in rows) == [
        ("h1", "/a,b"), ("h2", '"/q"'), ("h3", None), ("h4", "/x\ny")]
    assert {r["source_file"] for r in rows} == {"n1/a.csv"}


def test_array_item_out_of_range_is_null(spark):
    df = spark.createDataFrame([("2024-01-02",)], "t string")
    assert df.select(F.get(F.split("t", " "), 1)).first()[0] is None


def test_success_ignores_method_and_top_urls_count_every_status(spark):
    # Made-up log rows: a POST that succeeded and a URL that only ever returned 404.
    rows = [("f", "h", "-", "100", "POST", "/form", "200", "1"),
            ("f", "h", "-", "101", "GET", "/gone", "404", "-"),
            ("f", "h", "-", "102", "GET", "/gone", "404", "-")]
    log = spark.createDataFrame(rows, "source_file string, host string, logname string, time string, "
                                      "method string, url string, response string, bytes string")
    assert [tuple(r) for r in weblog.success_by_url(weblog.requests(log)).collect()] == [("/form", 1)]
    assert [tuple(r) for r in weblog.top_k(log.select("url"), "url", 10).collect()] == [("/gone", 2), ("/form", 1)]


def test_stored_lines_must_cover_every_line_once(spark):
    from gridlog.session import work_path
    from gridlog.sources.meter_json import write_classified_lines

    good = '{"meter_id": 1, "time": 60}'
    complete = spark.createDataFrame([("f", 1, good), ("f", 2, ""), ("f", 3, "{bad")],
                                     "source_file string, line_no bigint, line string")
    readings, bad = write_classified_lines(spark, complete, work_path(spark, "lines-ok"))
    assert readings.count() == 1 and bad.count() == 1
    gap = spark.createDataFrame([("f", 1, good), ("f", 3, good)], "source_file string, line_no bigint, line string")
    with pytest.raises(AssertionError, match="exactly once"):
        write_classified_lines(spark, gap, work_path(spark, "lines-gap"))
