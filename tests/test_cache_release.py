"""Cache simulation, released log and checksummed comparison against plain versions; rows written here are made up."""

import random

import pytest

from gridlog.operators import cache, release
from gridlog.operators import validation as checks
from gridlog.operators import weblog as ops
from gridlog.plans import traffic
from gridlog.session import read_table
from helpers import data_dir


def plain_hits(rows, size):
    held, hits = [], 0
    for _, url in sorted(rows):
        hits += url in held
        held = [u for u in held if u != url][-(size - 1):] + [url]
    return hits


@pytest.mark.parametrize("seed,urls", [(1, 12), (2, 60), (3, 200)])
def test_cache_hits_over_many_chunks(spark, seed, urls, monkeypatch):
    rng = random.Random(seed)
    rows = [(rng.randrange(500), f"/{min(rng.randrange(urls), rng.randrange(urls))}") for _ in range(1500)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        req = spark.createDataFrame([(t, u, 200) for t, u in rows] + [(1, None, 200), (None, "/0", 200), (1, "/0", 404)], "epoch long, url string, response int")
        found = {r["cache_size"]: r for r in cache.hit_curve(req, (2, 10, 50)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for size in (2, 10, 50):
        assert (found[size]["requests"], found[size]["hits"]) == (len(rows), plain_hits(rows, size))


def test_cache_without_requests(spark):
    found = cache.hit_curve(spark.createDataFrame([], "epoch long, url string, response int")).collect()
    assert sorted(tuple(r) for r in found) == [(size, 0, 0, None) for size in cache.SIZES]


def test_released_log_names_nobody(spark):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    hosts = {r["host"] for r in ops.requests(log).select("host").distinct().collect()}
    made = {s: traffic.anonymous_release(spark, data_dir("sf0.001"), s) for s in ("one", "two", None)}
    assert made["one"].columns == ["client", "time", "method", "path", "response", "bytes"]
    clients = {s: {r["client"] for r in df.select("client").distinct().collect()} for s, df in made.items()}
    assert all(len(c) == len(hosts) and not c & hosts for c in clients.values())
    assert not clients["one"] & clients["two"] and not clients["one"] & clients[None]
    assert {r["client"] for r in release.anonymous_log(ops.requests(log), "one").collect()} == clients["one"]
    assert made["one"].count() == log.count()
    seen = {}
    for r in ops.requests(log).collect():
        if r["url"] is not None:
            seen.setdefault(r["url"].split("?")[0], set()).add(r["host"])
    assert {r["path"] for r in made["one"].collect()} - {None} == {p for p, h in seen.items() if len(h) >= 5}


@pytest.mark.parametrize("change", ["none", "lost", "added", "changed", "nulls moved"])
def test_checksums_find_what_a_full_comparison_finds(spark, change):
    rows = [(i % 50, None if i % 7 else "x", float(i % 3)) for i in range(400)]
    other = {
        "none": rows[::-1], "lost": rows[5:], "added": rows + rows[:3], "changed": [(-1, "y", None), *rows[1:]],
        "nulls moved": [(None, "0", 0.0) if r == (0, None, 0.0) else r for r in rows],
    }[change]
    source, copy = (spark.createDataFrame(r, "a long, b string, c double") for r in (rows, other))
    assert checks.load_diff(source, copy).first() == checks.multiset_diff(source, copy).first()
