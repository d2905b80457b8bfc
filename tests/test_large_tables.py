"""What keeps jobs within their memory and disk on large tables; all rows here are made up for the tests."""

import pytest
from pyspark.sql import readwriter

from gridlog.operators import release
from gridlog.operators import weblog as ops
from gridlog.operators.merge import merge_archive
from gridlog.session import work_path
from gridlog.sources import files
from gridlog.sources.meter_json import split_meter_lines, write_classified_lines
from gridlog.streaming import jobs

LOG = "source_file string, host string, logname string, time string, method string, url string, response string, bytes string"


def _log(spark, *times, source="a.tsv"):
    return spark.createDataFrame([(source, "h", "-", t, "GET", "/", "200", "1") for t in times], LOG)


@pytest.fixture
def written(spark, monkeypatch):
    """(plan, partitions that a task may keep open) of every Parquet write."""
    found, write = [], readwriter.DataFrameWriter.parquet

    def record(self, *args, **options):
        open_partitions = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        found.append((self._df._jdf.queryExecution().executedPlan().toString(), open_partitions))
        return write(self, *args, **options)

    monkeypatch.setattr(readwriter.DataFrameWriter, "parquet", record)
    return found


def test_rows_are_not_sorted_to_split_them_by_outcome(spark, written):
    typed, rejected = ops.write_typed_and_rejected(spark, _log(spark, "60", "x"), work_path(spark, "outcomes"))
    assert [most for _, most in written] == [3]  # with 2, Spark would sort as soon as both outcomes are met
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert (typed.count(), rejected.count()) == (1, 1)


def test_a_merge_shuffles_rows_once(spark, written):
    table, keys = work_path(spark, "merged-once") + "/table", ("host", "time")
    for source in "ba":
        found = merge_archive(spark, table, _log(spark, "60", "60", "90000", source=source), keys)
    assert sorted(map(tuple, found.collect())) == [("a", "h", "60"), ("a", "h", "90000")]
    merges, swaps = written[::2], written[1::2]
    assert [plan.count("Exchange ") for plan, _ in merges] == [1, 1]
    assert all(most > 0 for _, most in swaps)


def test_a_log_may_arrive_in_parts(spark, tmp_path):
    log = _log(spark, "60", "60", "3600").drop("source_file")
    log.repartition(3).write.csv(str(tmp_path / "landing/n1/access.tsv"), sep="\t", header=True)
    found = jobs.dedupe_log_stream(spark, str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    assert sorted((r.source_file, r.time) for r in found.collect()) == [("n1/access.tsv", "3600"), ("n1/access.tsv", "60")]


def test_json_files_are_listed_once_to_infer_their_schema(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.json").write_text('{"meter_id": %d, "global": {"active_power": 1.5}}\n{"time": 60}\n' % i)
    (tmp_path / "_SUCCESS").write_text("marker")
    jobs_before = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)
    found = files.read_json_folder(spark, str(tmp_path))
    started = [j for j in spark.sparkContext.statusTracker().getJobIdsForGroup(None) if j > jobs_before]
    assert len(started) == 1  # the inference; listing 40 paths by name would be a job of its own
    assert found.schema.simpleString() == "struct<source_file:string,global:struct<active_power:double>,meter_id:bigint,time:bigint>"
    assert found.count() == 80


def test_rows_are_compared_in_full_only_if_their_digest_is_met_again(spark, written):
    log = _log(spark, "60", "60", "60", "3600", None, None)
    found = ops.exact_duplicates(log)
    assert sorted((r.time or "", r.copies) for r in found.collect()) == [("", 2), ("60", 3)]
    assert len(written) == 1 and "keys=[digest" in written[0][0].replace("_groupingexpression", "digest")


def test_common_paths_of_a_release_are_stored_before_the_log_is_joined(spark, written):
    log = spark.createDataFrame([("a.tsv", f"h{i}", "-", "60", "GET", url, "200", "1") for i in range(5) for url in ("/a?q", f"/{i}")], LOG)
    found = release.anonymous_log(ops.requests(log), "secret")
    assert len(written) == 1 and "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.path or "" for r in found.collect()) == [""] * 5 + ["/a"] * 5


def test_a_reading_line_is_parsed_once_for_all_its_fields(spark, written):
    line = '{"time": 60, "meter_id": "7", "global": {"active_power": "1.5"}, "Voltage": 240}'
    lines = spark.createDataFrame([("a.json", 1, line), ("a.json", 2, "{"), ("a.json", 3, " ")], "source_file string, line_no long, line string")
    stored, _ = write_classified_lines(spark, lines, work_path(spark, "parsed-once"))
    split, _ = split_meter_lines(lines)
    plans = [written[0][0], split._jdf.queryExecution().executedPlan().toString()]
    assert [plan.count("from_json(") for plan in plans] == [1, 1]
    for found in (stored, split):
        assert [tuple(r) for r in found.collect()] == [("a.json", 1, 7, 240.0, (1.5, None, None), None, 60)]
