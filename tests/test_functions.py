"""Column functions on hand-written edge cases."""

import datetime

from pyspark.sql import functions as F

from gridlog.functions import (
    epoch_to_timestamp,
    int_text,
    local_wall_time,
    lower_ascii,
    status_class,
    text_to_epoch,
    unmetered_wh,
    utc_date,
    utc_date_text,
    utc_datetime_text,
    utc_hour,
    utc_time_text,
)
from gridlog.sources.access_lines import log_time_to_epoch


def test_int_text_accepts_only_signed_digits(spark):
    values = ["-", "", "1.5", "3000000000", " 7 ", "+7", "-12", "1e3", "20O", None, "007"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(int_text("s", "int")).collect()]
    assert got == [None, None, None, None, 7, 7, -12, None, None, None, 7]
    big = spark.createDataFrame([("3000000000",)], "s string").select(int_text("s", "bigint")).first()[0]
    assert big == 3000000000


def test_split_date_time_at_day_boundary(spark):
    df = spark.createDataFrame([(86399,), (86400,), (None,)], "t bigint")
    got = df.select(utc_date_text("t"), utc_time_text("t"), utc_datetime_text("t")).collect()
    assert [tuple(r) for r in got] == [
        ("1970-01-01", "23:59:59", "1970-01-01 23:59:59"),
        ("1970-01-02", "00:00:00", "1970-01-02 00:00:00"),
        (None, None, None),
    ]


def test_calendar_fields_do_not_follow_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1704196800,)], "t bigint")
        r = df.select(utc_date("t"), utc_hour("t"), utc_datetime_text("t")).first()
        assert r[0] == datetime.date(2024, 1, 2) and r[1] == 12 and r[2] == "2024-01-02 12:00:00"
        # 2024-03-10 02:30:00 as UTC text is a wall time that does not exist in New York.
        gap = spark.createDataFrame([(1710037800,), (None,)], "t bigint")
        back = [r[0] for r in gap.select(text_to_epoch(utc_datetime_text("t"))).collect()]
        assert back == [1710037800, None]
        bad = spark.createDataFrame([("2024-02-31 02:30:00",), ("junk",)], "s string")
        assert [r[0] for r in bad.select(text_to_epoch("s")).collect()] == [None, None]
        wall = gap.select(F.hour(local_wall_time("t", "Europe/Berlin")), F.hour(local_wall_time("t", "UTC"))).first()
        assert tuple(wall) == (3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_repeated_autumn_hour_stays_two_instants(spark):
    df = spark.createDataFrame([(1730611800,), (1730615400,)], "t bigint")
    rows = df.select(epoch_to_timestamp("t").alias("ts"), F.hour(local_wall_time("t", "America/New_York"))).collect()
    assert rows[0][0] != rows[1][0]
    assert rows[0][1] == rows[1][1] == 1


def test_epoch_text_round_trip_and_range(spark):
    df = spark.createDataFrame([(0,), (-1,), (253402300799,), (253402300800,)], "t bigint")
    got = df.select(text_to_epoch(utc_datetime_text("t")), epoch_to_timestamp("t").isNull()).collect()
    assert [tuple(r) for r in got] == [(0, False), (-1, False), (253402300799, False), (None, True)]


def test_log_time_with_offset(spark):
    stamps = ["02/Jan/2024:07:00:00 -0500", "31/Feb/2024:07:00:00 -0500", "junk", "01/Aug/1995:13:19:56 -0500"]
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    assert [r[0] for r in df.select(log_time_to_epoch("s")).collect()] == [1704196800, None, None, 807301196]


def test_unmetered_energy(spark):
    df = spark.createDataFrame([(3.0, 1.0, 2.0, 17.0), (3.0, None, 2.0, 17.0), (0.06, 1.0, 1.0, 1.0)],
                               "p double, a double, b double, c double")
    got = [r[0] for r in df.select(unmetered_wh("p", "a", "b", "c")).collect()]
    assert got[0] == 30.0 and got[1] is None and got[2] < 0


def test_status_class_and_ascii_lowering(spark):
    df = spark.createDataFrame([(199, "ÉCOLE.Example"), (200, "A"), (404, None), (599, "b"), (600, "c"), (None, "d")],
                               "r int, h string")
    got = df.select(status_class("r"), lower_ascii("h")).collect()
    assert [r[0] for r in got] == ["other", "2xx", "4xx", "5xx", "other", "other"]
    assert got[0][1] == "École.example"
