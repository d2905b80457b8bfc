"""Streaming jobs: files arrive in waves, jobs restart, and results stay exactly once."""

import os
import time

from pyspark.sql import functions as F

from gridlog.session import work_path
from gridlog.streaming import jobs

HEADER = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(folder: str, name: str, lines: list[str], stamp: float) -> None:
    path = os.path.join(_local(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


# Made-up converted log rows: a repeat inside a file, a re-sent row in a later file, a late row.
FILE_A = [HEADER, "h1\t-\t3600\tGET\t/a\t200\t10", "h1\t-\t3600\tGET\t/a\t200\t10", "h2\t-\t3700\tGET\t/b\t404\t-"]
FILE_B = [HEADER, "h2\t-\t3700\tGET\t/b\t404\t-", "h3\t-\t10\tGET\t/c\t204\t0", "h3\t-\t7300\tGET\t/c\tx\t1"]


def test_incremental_ingest_keeps_each_file_once(spark):
    base = work_path(spark, "ingest-test")
    landing, target, ckpt = f"{base}/landing", f"{base}/typed", f"{base}/ckpt"
    _write(landing, "n1/access-2025-07.tsv", FILE_A, time.time() - 100)
    assert jobs.ingest_log_files(spark, landing, target, ckpt).count() == 3
    _write(landing, "n1/access-2025-08.tsv", FILE_B, time.time() - 50)
    jobs.ingest_log_files(spark, landing, target, ckpt)
    out = jobs.ingest_log_files(spark, landing, target, ckpt)
    assert out.count() == 6
    assert sorted(r[0] for r in out.groupBy("source_file").count().select("count").collect()) == [3, 3]
    bad = out.where(F.col("host") == "h3").where(F.col("time") == "7300").first()
    assert bad["response"] is None and bad["bytes"] == 1


def test_stream_dedupe_forwards_each_request_once(spark):
    base = work_path(spark, "dedupe-test")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    _write(landing, "n1/access-2025-07.tsv", FILE_A, time.time() - 100)
    jobs.dedupe_log_stream(spark, landing, sink, ckpt)
    _write(landing, "n1/access-2025-08.tsv", FILE_B, time.time() - 50)
    jobs.dedupe_log_stream(spark, landing, sink, ckpt)
    out = jobs.dedupe_log_stream(spark, landing, sink, ckpt)
    rows = {(r["host"], r["time"]): r["source_file"] for r in out.collect()}
    assert out.count() == 4 == len(rows)
    assert rows[("h2", "3700")] == "n1/access-2025-07.tsv"


def test_hourly_windows_take_late_rows(spark):
    base = work_path(spark, "windows-test")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    _write(landing, "n1/access-2025-07.tsv", FILE_A, time.time() - 100)
    jobs.hourly_success_windows(spark, landing, sink, ckpt)
    _write(landing, "n1/access-2025-08.tsv", FILE_B, time.time() - 50)
    out = jobs.hourly_success_windows(spark, landing, sink, ckpt)
    got = {r["window_start"].timestamp(): r["success"] for r in out.collect()}
    assert got == {3600.0: 2, 0.0: 1}


# Made-up meter readings: one minute corrected in a later file, one repeated.
READINGS_1 = ['{"meter_id": 1, "time": 60, "Voltage": 230, "global": {"active_power": 1.2, "intensity": 5, '
              '"reactive_power": 0.1}, "submetering": {"submeter_1": 0, "submeter_2": 0, "submeter_3": 1}}',
              '{"meter_id": 1, "time": 120, "Voltage": 231, "global": {"active_power": 0.6, "intensity": 3, '
              '"reactive_power": 0.1}, "submetering": {"submeter_1": 0, "submeter_2": 0, "submeter_3": 0}}']
READINGS_2 = [READINGS_1[1].replace('"active_power": 0.6', '"active_power": 1.8'), READINGS_1[0]]


def test_daily_energy_stream_settles_corrections(spark):
    base = work_path(spark, "energy-test")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    _write(landing, "batch-1.json", READINGS_1, time.time() - 100)
    first = jobs.daily_energy_stream(spark, landing, sink, ckpt, fmt="json").first()
    assert first["readings"] == 2 and abs(first["active_wh"] - (1.2 + 0.6) * 1000 / 60) < 1e-9
    _write(landing, "batch-2.json", READINGS_2, time.time() - 50)
    jobs.daily_energy_stream(spark, landing, sink, ckpt, fmt="json")
    final = jobs.daily_energy_stream(spark, landing, sink, ckpt, fmt="json").collect()
    assert len(final) == 1
    assert final[0]["readings"] == 2 and abs(final[0]["active_wh"] - (1.2 + 1.8) * 1000 / 60) < 1e-9
