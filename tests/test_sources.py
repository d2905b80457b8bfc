"""File readers on small folders written by the tests (with marker and hidden files beside the data)."""

import json
import os

from gridlog.session import work_path
from gridlog.sources import files

HEADER = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"
# Made-up log lines: one URL starts with a quote, one field is empty.
LINES_A = [HEADER, 'h1\t-\t100\tGET\t"/quoted\t200\t5', "h2\t-\t\tGET\t/b\t404\t-"]
LINES_B = [HEADER, "h3\t-\t300\tPOST\t/c\t201\t7"]


def _folder(spark, job: str) -> tuple[str, str]:
    folder = work_path(spark, job)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    return folder, local


def _write(local: str, name: str, lines) -> int:
    path = os.path.join(local, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    with open(path, "wb") as f:
        f.write(data)
    return len(data)


def _log_folder(spark, job: str) -> tuple[str, dict]:
    folder, local = _folder(spark, job)
    sizes = {"n1/a.tsv": _write(local, "n1/a.tsv", LINES_A), "n2/b.tsv": _write(local, "n2/b.tsv", LINES_B)}
    _write(local, "_SUCCESS", [])
    _write(local, ".hidden", ["not data"])
    _write(local, "n1/_committed_1", ["marker"])
    return folder, sizes


def test_positional_read_keeps_each_header_line(spark):
    folder, _ = _log_folder(spark, "positional")
    rows = files.read_positional(spark, folder).collect()
    assert len(rows) == len(LINES_A) + len(LINES_B)
    assert sum(1 for r in rows if r["_c0"] == "host") == 2
    quoted = [r for r in rows if r["_c0"] == "h1"][0]
    assert quoted["_c4"] == '"/quoted' and quoted["_c6"] == "5"


def test_raw_tsv_read_keeps_quotes_and_reads_empty_as_null(spark):
    folder, _ = _log_folder(spark, "tsv")
    rows = {r["host"]: r for r in files.read_tsv_raw(spark, folder).collect()}
    assert set(rows) == {"h1", "h2", "h3"}
    assert rows["h1"]["url"] == '"/quoted' and rows["h1"]["response"] == "200"
    assert rows["h2"]["time"] is None and rows["h3"]["source_file"] == "n2/b.tsv"


def test_manifest_lists_data_files_only(spark):
    folder, sizes = _log_folder(spark, "manifest")
    got = {r["file_name"]: r["size_bytes"] for r in files.file_manifest(spark, folder).collect()}
    assert got == sizes


def test_text_lines_keep_empty_lines_and_carriage_returns(spark):
    folder, local = _folder(spark, "lines")
    _write(local, "edge/access.log", ["first", "", "with\rreturn", "last "])
    _write(local, "_SUCCESS", [])
    got = [(r["source_file"], r["value"]) for r in files.read_text_lines(spark, folder).collect()]
    assert sorted(got) == sorted([("edge/access.log", v) for v in ["first", "", "with\rreturn", "last "]])
    numbered = sorted((r["line_no"], r["line"]) for r in files.read_lines_numbered(spark, folder).collect())
    assert numbered == [(1, "first"), (2, ""), (3, "with\rreturn"), (4, "last ")]


def test_json_folder_skips_markers(spark):
    folder, local = _folder(spark, "json")
    _write(local, "gw1/part-1.json", [json.dumps({"meter_id": 1, "time": 60, "Voltage": 230.5})])
    _write(local, "_SUCCESS", [])
    rows = files.read_json_folder(spark, folder).collect()
    assert len(rows) == 1 and rows[0]["Voltage"] == 230.5 and rows[0]["source_file"] == "gw1/part-1.json"
