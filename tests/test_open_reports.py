"""Reports that judge hosts, readings and days, on planted cases and labelled tables."""

import os

import pytest
from pyspark.sql import functions as F

from gridlog.operators import sessions, weblog
from gridlog.plans import meter
from helpers import data_dir


def _rates(pairs):
    hits = sum(a and b for a, b in pairs)
    return hits / max(1, sum(a for a, _ in pairs)), hits / max(1, sum(b for _, b in pairs))


def test_hosts_against_known_clients(spark):
    folder = data_dir("sf0.1")
    found = sessions.classify_hosts(sessions.host_behaviour(weblog.requests(spark.read.parquet(f"{folder}/partner_log.parquet"))))
    known = spark.read.parquet(f"{folder}/known_hosts.parquet").withColumnRenamed("automated", "truth")
    precision, recall = _rates([(r.automated, r.truth) for r in found.join(known, "host").collect()])
    assert precision > 0.85 and recall > 0.9


@pytest.fixture
def trial(spark, tmp_path):
    os.symlink(f"{data_dir('sf0.1')}/trial_readings.parquet", tmp_path / "meter_readings.parquet")
    return str(tmp_path)


def test_anomalies_against_checked_readings(spark, trial):
    checks = spark.read.parquet(f"{data_dir('sf0.1')}/reading_checks.parquet")
    found = meter.reading_anomalies(spark, trial).select("meter_id", "time", F.lit(True).alias("found"))
    rows = checks.join(found, ["meter_id", "time"], "left").select(F.coalesce("found", F.lit(False)).alias("found"), "faulty").collect()
    precision, recall = _rates([(r.found, r.faulty) for r in rows])
    print(precision, recall)
    assert precision > 0.85 and recall > 0.7


def test_every_meter_day_has_a_cluster(spark, trial):
    days = {(r.meter_id, r.time // 86400) for r in spark.read.parquet(f"{trial}/meter_readings.parquet").where("global.active_power is not null").select("meter_id", "time").collect()}
    found = meter.daily_profile_clusters(spark, trial).collect()
    assert len(found) == len(days)
    assert {r.cluster for r in found} == {0, 1, 2, 3} and all(1 <= r.hours <= 24 for r in found)
