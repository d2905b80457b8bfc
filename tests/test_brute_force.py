"""Operators without a SQL statement of their result, checked against brute-force Python versions."""

import random

import pandas as pd

from gridlog.operators import meter, sampling, sessions
from gridlog.session import work_path
from gridlog.sources import files


def _requests(spark, rows):
    return spark.createDataFrame(rows, "host string, epoch bigint, url string")


def _made_up_requests(seed=11, n=600):
    """Made-up requests: a hot host with most rows, repeated seconds, NULL urls and one NULL time."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        host = rng.choice(["hot"] * 6 + ["a", "b", "c"])
        epoch = rng.choice([rng.randrange(0, 20000), rng.randrange(0, 200)])
        url = rng.choice(["/x", "/y", "/z", None])
        rows.append((host, epoch, url))
    rows.append(("a", None, "/x"))
    return rows


def _brute_sessions(rows, gap=1800):
    out = []
    df = pd.DataFrame([r for r in rows if r[1] is not None], columns=["host", "epoch", "url"])
    for host, g in df.groupby("host"):
        g = g.sort_values("epoch", kind="stable")
        start, prev, members = None, None, []
        for r in g.itertuples():
            if prev is not None and r.epoch - prev > gap:
                out.append((host, start, prev, len(members), len({m for m in members if m is not None})))
                members, start = [], None
            if start is None:
                start = r.epoch
            members.append(r.url)
            prev = r.epoch
        out.append((host, start, prev, len(members), len({m for m in members if m is not None})))
    return sorted(out)


def test_host_sessions_match_brute_force(spark):
    rows = _made_up_requests()
    got = sessions.host_sessions(_requests(spark, rows)).selectExpr(
        "host", "unix_seconds(session_start)", "unix_seconds(session_end)", "requests", "distinct_urls").collect()
    assert sorted(tuple(r) for r in got) == _brute_sessions(rows)


def _brute_transitions(rows, gap=1800):
    df = pd.DataFrame([r for r in rows if r[1] is not None and r[2] is not None], columns=["host", "epoch", "url"])
    counts = {}
    for _, g in df.groupby("host"):
        g = g.sort_values(["epoch", "url"], kind="stable").reset_index(drop=True)
        for i in range(len(g) - 1):
            if g.epoch[i + 1] - g.epoch[i] <= gap:
                key = (g.url[i], g.url[i + 1])
                counts[key] = counts.get(key, 0) + 1
    return sorted((a, b, n) for (a, b), n in counts.items())


def test_url_transitions_match_brute_force(spark):
    rows = _made_up_requests(seed=5)
    got = sessions.url_transitions(_requests(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == _brute_transitions(rows)


def test_gap_fill_matches_brute_force(spark):
    values = {0: 1.0, 60: None, 120: 4.0, 300: 10.0, 360: None, 480: None}
    rows = [(1, t, v) for t, v in values.items()] + [(2, 0, None), (2, 120, 2.0)]
    flat = spark.createDataFrame(rows, "meter_id bigint, time bigint, ap double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in meter.gap_fill(flat).collect()}
    assert got[(1, 60)] == (2.5, True)
    assert got[(1, 180)] == (6.0, True) and got[(1, 240)] == (8.0, True)
    assert got[(1, 120)] == (4.0, False)
    assert got[(1, 360)] == (None, False) and got[(1, 420)] == (None, True)
    assert got[(2, 0)] == (None, False) and got[(2, 60)] == (None, True)
    assert len([k for k in got if k[0] == 1]) == 9


def test_keyed_sample_is_a_stable_subset(spark):
    df = spark.range(0, 5000).selectExpr("cast(id % 1700 as string) as host", "cast(id as string) as time",
                                         "'/u' as url")
    a = sampling.sample_log(df).collect()
    b = sampling.sample_log(df.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    assert 0 < len(a) < 5000
    kept = {r["host"] + r["time"] for r in a}
    assert kept <= {r["host"] + r["time"] for r in df.collect()}


def test_line_numbers_survive_many_splits(spark):
    folder = work_path(spark, "numbered")
    lines = [f"line {i} " + "x" * (i % 37) for i in range(4000)] + ["", "last"]
    text = "\n".join(lines)
    spark.createDataFrame([(text,)], "v string").coalesce(1).write.text(folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = files.read_lines_numbered(spark, folder).select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r[0], r[1]) for r in got) == [(i + 1, l) for i, l in enumerate(lines)]


def test_bernoulli_sample_is_a_subset_near_its_fraction(spark):
    df = spark.range(0, 20000).selectExpr("cast(id as string) as time", "'h' as host", "'/u' as url")
    got = sampling.bernoulli_sample(df, 0.1, 3)
    n = got.count()
    assert 1500 < n < 2500
    assert got.exceptAll(df).count() == 0


def test_upsert_is_order_free_and_latest_wins(spark):
    from gridlog.operators.merge import UPSERT_COLUMNS, merge_latest

    schema = ("meter_id bigint, time bigint, voltage double, global_active_power double, global_intensity double, "
              "global_reactive_power double, sub_metering_1 double, sub_metering_2 double, sub_metering_3 double, "
              "source_file string, line_no bigint")
    # Made-up curated readings: one minute delivered three times (a NULL-laden later line wins).
    rows = [
        (1, 60, 230.0, 1.0, 4.0, 0.1, 0.0, 0.0, 1.0, "gw/a", 1),
        (1, 60, None, 2.0, None, None, None, None, None, "gw/b", 7),
        (1, 60, 231.0, 3.0, 4.0, 0.1, 0.0, 0.0, 1.0, "gw/b", 2),
        (1, 86460, 229.0, 0.5, 2.0, 0.0, 0.0, 0.0, 0.0, "gw/a", 3),
        (2, 60, 240.0, 0.7, 3.0, 0.0, 1.0, 0.0, 0.0, "gw/c", 1),
    ]
    df = spark.createDataFrame(rows, schema)
    expected = sorted([(1, 60, None, 2.0, None, None, None, None, None, "gw/b", 7),
                       (1, 86460, 229.0, 0.5, 2.0, 0.0, 0.0, 0.0, 0.0, "gw/a", 3),
                       (2, 60, 240.0, 0.7, 3.0, 0.0, 1.0, 0.0, 0.0, "gw/c", 1)])
    later, earlier = df.where("source_file >= 'gw/b'"), df.where("source_file < 'gw/b'")
    for order in ((later, earlier, later), (earlier, later), (df, df)):
        base = work_path(spark, "upsert-test")
        current = None
        for i, batch in enumerate(order):
            current = merge_latest(spark, f"{base}/table", batch)
        got = sorted(tuple(r) for r in current.select(*UPSERT_COLUMNS).collect())
        assert got == expected, order


def test_archive_merge_keeps_each_request_once(spark):
    from gridlog.operators.merge import merge_archive

    keys = ("host", "logname", "time", "method", "url", "response", "bytes")
    # Made-up log rows: a re-delivered file, a repeated row, NULL fields and an untypable time.
    rows = [
        ("b.tsv", "h", "-", "100", "GET", "/a", "200", "5"),
        ("a.tsv", "h", "-", "100", "GET", "/a", "200", "5"),
        ("a.tsv", "h", "-", "100", "GET", "/a", "200", "5"),
        ("a.tsv", "h", None, "x", "GET", None, "200", None),
        ("b.tsv", "h", None, "x", "GET", None, "200", None),
        ("b.tsv", "g", "-", "90000", "GET", "/b", "404", "-"),
    ]
    df = spark.createDataFrame(rows, "source_file string, " + ", ".join(f"{k} string" for k in keys))
    base = work_path(spark, "archive-test")
    current = None
    for i, batch in enumerate((df.where("source_file = 'b.tsv'"), df.where("source_file = 'a.tsv'"), df)):
        current = merge_archive(spark, f"{base}/table", batch, keys)
    got = sorted((tuple(r) for r in current.collect()), key=lambda r: tuple("" if v is None else v for v in r))
    assert got == sorted([
        ("a.tsv", "h", "-", "100", "GET", "/a", "200", "5"),
        ("a.tsv", "h", None, "x", "GET", None, "200", None),
        ("b.tsv", "g", "-", "90000", "GET", "/b", "404", "-"),
    ], key=lambda r: tuple("" if v is None else v for v in r))
