"""Characters, file names and times that deliveries may hold; all input here is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from gridlog.functions import columns as C
from gridlog.operators.merge import PARTITION, merge_archive, merge_partitions
from gridlog.plans import meter, weblog
from gridlog.session import work_path
from gridlog.sources import access_lines, files, meter_json
from gridlog.streaming import jobs


def _values(spark, column, values, kind):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(column(F.col("v"))).collect()]


def test_integers_with_line_ends_are_not_typed(spark):
    assert _values(spark, C.int_text, ["200", " 200 ", "200\n", "200\r", "\n200", "2\u0085"], "string") == [200, 200, None, None, None, None]


def test_extreme_times_have_an_hour_and_never_fail(spark):
    times = [2**63 - 1, -(2**63), C.MAX_EPOCH + 1, None]
    assert _values(spark, C.utc_hour, times, "long") == [(2**63 - 1) % 86400 // 3600, -(2**63) % 86400 // 3600, 0, None]
    assert _values(spark, C.utc_date, times, "long") == [None] * 4
    assert _values(spark, C.utc_time_text, [0, 3661, -1], "long") == ["00:00:00", "01:01:01", "23:59:59"]


def test_access_lines_keep_odd_characters_in_urls(spark):
    line = 'h - - [01/Jul/2025:00:00:00 +0000] "GET {} HTTP/1.1" 200 5{}'
    rows = [line.format("/a\u0085b", ""), line.format("/a\rb", ""), line.format("/a", "\r")]
    got = _values(spark, access_lines.parse_access_line, rows, "string")
    assert [(r["good"], r["url"]) for r in got] == [(True, "/a\u0085b"), (True, "/a\rb"), (False, None)]


@pytest.mark.parametrize(
    "line, good",
    [
        ('{"a":1}', True),
        ('{"a":1}\r', True),
        ('\t {"a":{"b":[1,2]}} ', True),
        ('{"a":1} x', False),
        ('{"a":1}{"a":2}', False),
        ('{"a":1}]', False),
        ('{"a":1}],[{"a":1}', False),
        ('{"a":1},"y":{"a":1}', False),
        ("{'a':1}", False),
        ('{"a":1', False),
        ("[1]", False),
        ('{"a":1,"a":2}', False),
    ],
)
def test_json_lines(spark, line, good):
    assert _values(spark, meter_json.is_json_object, [line], "string") == [good]


def test_readers_keep_carriage_returns_and_file_names(spark, tmp_path):
    folder = tmp_path / "my dir+%41"
    folder.mkdir()
    (folder / "a+b c%41.tsv").write_bytes(b"x\ty\n1\ra\t2\n")
    name = "a+b c%41.tsv"
    assert [tuple(r) for r in files.read_positional(spark, str(folder)).collect()] == [(name, "x", "y"), (name, "1\ra", "2")]
    assert [tuple(r) for r in files.read_tsv_raw(spark, str(folder)).collect()] == [(name, "1\ra", "2")]
    assert [tuple(r) for r in files.file_manifest(spark, str(folder)).collect()] == [(name, 10)]
    assert {r[0] for r in files.read_lines_numbered(spark, str(folder)).collect()} == {name}


def _log_file(folder, name, times):
    rows = "".join(f"h\t-\t{t}\tGET\t/u{i}\t200\t1\n" for i, t in enumerate(times))
    (folder / name).write_text("host\tlogname\ttime\tmethod\turl\tresponse\tbytes\n" + rows)


def test_files_that_arrived_share_a_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):
        _log_file(landing, f"{i}.tsv", [3600 * i, 2**63 - 1, -(2**63)])
    out = {}
    for limit in (None, 1):
        sink = tmp_path / f"sink{limit}"
        found = jobs.hourly_success_windows(spark, str(landing), str(sink), str(tmp_path / f"check{limit}"), max_files=limit)
        out[limit] = sorted((r.window_start.timestamp(), r.success) for r in found.collect())
        assert len(list(sink.glob("batch_id=*"))) == (1 if limit is None else 3)
    assert out[None] == out[1] and len(out[1]) == 3


def test_merge_resumes_after_a_stop_between_writing_and_swapping(spark):
    table = work_path(spark, "interrupted") + "/table"
    rows = lambda day, keys: spark.createDataFrame([(k, day) for k in keys], f"k int, {PARTITION} string")
    merge_partitions(spark, table, rows("2025-07-01", [1, 2]), lambda df: df.distinct())
    # as a stopped run leaves it: the merged day complete beside the table, the old day gone from it
    rows("2025-07-01", [1, 2, 3]).write.partitionBy(PARTITION).parquet(f"{table}.pending")
    rows("2025-07-02", [9]).write.mode("overwrite").partitionBy(PARTITION).parquet(table)
    merged = merge_partitions(spark, table, rows("2025-07-02", [10]), lambda df: df.distinct())
    assert sorted(r.k for r in merged.collect()) == [1, 2, 3, 9, 10]


def test_merge_keeps_each_request_once(spark):
    table = work_path(spark, "archive") + "/table"
    rows = spark.createDataFrame([("b", "h", "60"), ("a", "h", "60"), ("a", "h", None)], "source_file string, host string, time string")
    for _ in range(2):
        found = merge_archive(spark, table, rows, ["host", "time"])
    assert sorted(map(tuple, found.collect()), key=str) == [("a", "h", "60"), ("a", "h", None)]


def test_forecast_hours_end_before_the_last_reading(spark, tmp_path):
    last = 10 * 86400 + 59 * 60
    reading = "struct(cast(1 as double) as active_power, 1D as intensity, 0D as reactive_power)"
    subs = "struct(0D as submeter_1, 0D as submeter_2, 0D as submeter_3)"
    table = spark.range(0, last + 60, 60).selectExpr("1L as meter_id", "230D as Voltage", f"{reading} as global", f"{subs} as submetering", "id as time")
    table.write.parquet(str(tmp_path / "meter_readings.parquet"))
    found = meter.load_forecast(spark, str(tmp_path)).collect()
    hours = sorted(r.hour_start.timestamp() for r in found)
    assert len(hours) == 48 and hours[-1] == last // 3600 * 3600 - 3600
    assert all(abs(r.predicted_kwh - 1) < 1e-9 for r in found)


def test_typed_load_reads_every_file_and_keeps_its_text(spark, tmp_path):
    head = "host,logname,time,method,url,response,bytes\n"
    (tmp_path / "a.csv").write_text(head + '"h","-","3661","GET","/a ""b"", c","200","17"\n"","","x","","","+5","-"\n', newline="")
    (tmp_path / "b.csv").write_text(head + ',,,,,,\n"h","-","0","GET","/two\r\nlines\\N"," 404 ","1.5"\n', newline="")
    found = weblog.typed_load(spark, str(tmp_path), multi_line=True).drop("timestamp", "logname")
    assert {tuple(r) for r in found.collect()} == {
        ("a.csv", "h", "3661", "GET", '/a "b", c', 200, 17, "1970-01-01 01:01:01"),
        ("a.csv", "", "x", "", "", 5, None, None),
        ("b.csv", None, None, None, None, None, None, None),
        ("b.csv", "h", "0", "GET", "/two\r\nlines\\N", 404, None, "1970-01-01 00:00:00"),
    }
