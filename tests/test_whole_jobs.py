"""End-to-end jobs on small delivered folders give the expected rows; all lines are made up."""

import os

from gridlog.plans import etl
from gridlog.session import work_path
from gridlog.sources import files
from gridlog.streaming import jobs

READING = '{"meter_id": %d, "time": %d, "Voltage": "230.5", "global": {"active_power": 1.5, "intensity": 2, "reactive_power": 0.1}, "submetering": {"submeter_1": 1, "submeter_2": 2, "submeter_3": null}}'
GOOD_LINE = 'h1 - - [01/Jul/2025:02:00:00 +0200] "GET /a b HTTP/1.1" 200 17'


def folder_of(spark, name, found):
    folder = work_path(spark, name).removeprefix("file:")
    for file, lines in found.items():
        os.makedirs(os.path.dirname(f"{folder}/{file}"), exist_ok=True)
        with open(f"{folder}/{file}", "w") as f:
            f.writelines(f"{line}\n" for line in lines)
    return folder


def test_weblog_job(spark):
    header = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"
    rows = [f"h{i}\t-\t{3600 * (i % 2)}\tGET\t/{i % 3}\t{'404' if i % 5 == 0 else '200'}\t-" for i in range(30)]
    folder = folder_of(spark, "job-log", {"n1/a.tsv": [header, *rows[:20]], "n2/b.tsv": [header, *rows[20:]]})
    out = work_path(spark, "job-log-out")
    top = etl.weblog_job(spark, folder, out, fraction=1.0, k=2)
    assert [tuple(r) for r in top.collect()] == [("/0", 10), ("/1", 10)]
    hours = files.read_parquet(spark, f"{out}/success_by_hour").collect()
    assert sorted(tuple(r) for r in hours) == [(0, 12), (1, 12)]
    assert files.read_parquet(spark, f"{out}/sample").count() == 30


def test_meter_job_and_ingest(spark):
    flat = etl.meter_job(spark, folder_of(spark, "job-meter", {"a.json": [(READING % (7, 86461)).replace('"230.5"', "230.5")]}), work_path(spark, "job-meter-out"))
    row = flat.first().asDict()
    assert "1970-01-02" in map(str, row.values()) and "00:01:01" in map(str, row.values()) and 230.5 in row.values()
    lines = {"g/1.json": [READING % (1, 60), "", "{broken"], "g/2.json": [READING % (1, 120)]}
    good = etl.ingest_meter_json(spark, folder_of(spark, "job-ingest", lines), work_path(spark, "job-ingest-out"))
    found = sorted((r["source_file"], r["line_no"], r["time"], r["Voltage"], r["submetering"]["submeter_3"]) for r in good.collect())
    assert found == [("g/1.json", 1, 60, 230.5, None), ("g/2.json", 1, 120, 230.5, None)]


def test_streams_of_lines(spark):
    base = work_path(spark, "job-streams")
    landing = folder_of(spark, "job-lines", {"e/1": [GOOD_LINE, "no log line"]})
    for _ in range(2):  # a restart adds nothing
        found = jobs.parse_access_line_stream(spark, landing, f"{base}/good", f"{base}/bad", f"{base}/state")
    assert [(r["source_file"], r["line_no"], r["host"], r["time"], r["url"], r["response"], r["bytes"]) for r in found.collect()] == [
        ("e/1", 1, "h1", 1751328000, "/a b", 200, 17)]
    assert [r["line"] for r in spark.read.parquet(f"{base}/bad").collect()] == ["no log line"]
    landing = folder_of(spark, "job-readings", {"g/1.json": [READING % (1, 60), "{broken"]})
    found = jobs.ingest_meter_line_stream(spark, landing, f"{base}/readings", f"{base}/rejects", f"{base}/meter-state")
    assert [(r["meter_id"], r["time"], r["global"]["intensity"]) for r in found.collect()] == [(1, 60, 2.0)]
