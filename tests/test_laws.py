"""Queries whose result is not fixed, checked against the laws they promise."""

import pytest

from gridlog.plans import meter, weblog
from helpers import data_dir, duck

_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_hosts_estimate_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck(folder).execute(f"""
        SELECT DATE '1970-01-01' + CAST(floor(e / 86400) AS INTEGER) AS d,
               count(DISTINCT translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        FROM (SELECT host, {_INT.format(c='time', t='BIGINT')} AS e FROM access_log) WHERE e IS NOT NULL GROUP BY 1
    """).fetchall())
    got = weblog.distinct_hosts_approx(spark, folder).collect()
    assert {r["date"] for r in got} == set(exact)
    for r in got:
        assert abs(r["hosts_est"] - exact[r["date"]]) <= 0.05 * exact[r["date"]]


def _rank_ok(values, q, v, n):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below - 0.01 * n <= q * n <= at_most + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bytes_quantiles_rank_within_one_percent(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder).execute(f"""
        SELECT CASE WHEN r BETWEEN 200 AND 599 THEN CAST(r // 100 AS VARCHAR) || 'xx' ELSE 'other' END, b
        FROM (SELECT {_INT.format(c='response', t='INTEGER')} AS r, {_INT.format(c='bytes', t='INTEGER')} AS b
              FROM access_log) WHERE b IS NOT NULL
    """).fetchall()
    by_class = {}
    for c, b in rows:
        by_class.setdefault(c, []).append(b)
    for r in weblog.bytes_quantiles_approx(spark, folder).collect():
        values = by_class[r["status_class"]]
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, r[col], len(values)), (r["status_class"], col)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_power_quantiles_rank_within_one_percent(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder).execute(
        'SELECT meter_id, "global".active_power FROM meter_readings WHERE "global".active_power IS NOT NULL').fetchall()
    by_meter = {}
    for m, p in rows:
        by_meter.setdefault(m, []).append(p)
    for r in meter.power_quantiles_approx(spark, folder).collect():
        values = by_meter[r["meter_id"]]
        assert r["n"] == len(values)
        assert _rank_ok(values, 0.5, r["p50_kw"], len(values))
        assert _rank_ok(values, 0.95, r["p95_kw"], len(values))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_is_no_worse_than_hour_of_day_mean(spark, scale):
    folder = data_dir(scale)
    got = meter.load_forecast(spark, folder).selectExpr(
        "meter_id", "unix_seconds(hour_start) AS h", "predicted_kwh", "actual_kwh").collect()
    assert got
    con = duck(folder)
    errors = {}
    for r in got:
        errors.setdefault(r["meter_id"], []).append((r["h"], r["predicted_kwh"], r["actual_kwh"]))
    for meter_id, rows in errors.items():
        start = min(h for h, _, _ in rows)
        base = dict(con.execute(f"""
            WITH s AS ({meter._SETTLED}),
                 hourly AS (SELECT time - (((time % 3600) + 3600) % 3600) AS h, sum(ap / 60) AS kwh
                            FROM s WHERE meter_id = {meter_id} AND ap IS NOT NULL GROUP BY 1)
            SELECT ((h % 86400) + 86400) % 86400 // 3600 AS hod, avg(kwh) FROM hourly WHERE h < {start} GROUP BY 1
        """).fetchall())
        assert len(rows) == 48
        ours = sum(abs(p - a) for _, p, a in rows if p is not None)
        baseline = sum(abs(base[(h % 86400) // 3600] - a) for h, _, a in rows if (h % 86400) // 3600 in base)
        assert ours <= baseline + 1e-9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hourly_success_counts_add_up_and_flatten_keeps_rows(spark, scale):
    from pyspark.sql import functions as F

    from gridlog.functions import is_success
    from gridlog.operators import flatten
    from gridlog.operators import weblog as ops
    from gridlog.session import read_table

    folder = data_dir(scale)
    req = ops.requests(read_table(spark, folder, "access_log"))
    total = ops.success_by_hour(req).agg(F.sum("count")).first()[0]
    assert total == req.where(is_success("response")).count()
    readings = read_table(spark, folder, "meter_readings")
    assert flatten.flatten_meter(readings).count() == readings.count()
