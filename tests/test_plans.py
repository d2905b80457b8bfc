"""Physical plan shapes that the jobs rely on for scale."""

from gridlog.operators import flatten, sessions, weblog
from gridlog.session import read_table
from gridlog.sources import files
from helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_without_full_sort(spark):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    plan = _plan(weblog.top_k(log.select("url"), "url", 10))
    assert "TakeOrderedAndProject" in plan


def test_meter_flatten_has_no_shuffle(spark):
    readings = read_table(spark, data_dir("sf0.001"), "meter_readings")
    assert "Exchange" not in _plan(flatten.flatten_meter(readings))


def test_reports_read_only_needed_columns(spark):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    plan = _plan(weblog.success_by_hour(weblog.requests(log)))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "time" in read_schema and "response" in read_schema
    assert "url" not in read_schema and "host" not in read_schema


def test_counts_combine_before_the_shuffle(spark):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    plan = _plan(weblog.count_desc(log.select("url"), "url"))
    assert plan.count("HashAggregate") >= 2


def test_tables_are_read_without_a_shuffle(spark):
    assert "Exchange" not in _plan(read_table(spark, data_dir("sf0.001"), "meter_readings"))


def test_host_windows_carry_no_url_lists(spark):
    req = weblog.requests(read_table(spark, data_dir("sf0.001"), "access_log"))
    for df in (sessions.host_sessions(req), sessions.url_transitions(req)):
        plan = df._jdf.queryExecution().optimizedPlan()
        windows = [n for n in _nodes(plan) if n.nodeName() == "Window"]
        assert windows
        for w in windows:
            assert "array" not in w.child().schema().simpleString()


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def test_reports_stay_in_the_jvm(spark):
    log = read_table(spark, data_dir("sf0.001"), "access_log")
    req = weblog.requests(log)
    for df in (weblog.success_by_hour(req), weblog.daily_traffic(req), weblog.path_rollup(req)):
        df.collect()
        plan = _plan(df)
        assert "EvalPython" not in plan
        assert "isFinalPlan=true" in plan and "*(" in plan


def test_json_line_classification_reads_its_input_once(spark):
    from gridlog.sources.meter_json import classify_meter_lines

    lines = read_table(spark, data_dir("sf0.001"), "meter_lines")
    plan = _plan(classify_meter_lines(lines))
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_numbering_lines_does_not_shuffle_them(spark, tmp_path):
    (tmp_path / "log.txt").write_text("".join(f"line {i}\n" for i in range(200_000)))
    numbered = files.read_lines_numbered(spark, str(tmp_path))
    plan = _plan(numbered)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert numbered.where("line <> concat('line ', line_no - 1)").isEmpty()


def test_frequent_urls_come_from_one_pass(spark):
    """A third of the requests go to one URL, 1.2% to another, the rest to URLs seen once each."""
    log = spark.range(300_000).selectExpr("CASE WHEN id % 3 = 0 THEN '/hot' WHEN id % 250 IN (1, 2, 4, 5) THEN '/warm' ELSE concat('/', id) END AS url")
    found = weblog.heavy_hitter_urls(log)
    assert "hashpartitioning" not in _plan(found)
    true = {r["url"]: r["count"] for r in log.groupBy("url").count().where("count > 1").collect()}
    assert true["/warm"] >= 3000
    counts = {r["url"]: r["est_count"] for r in found.collect()}
    assert counts.keys() == true.keys()
    assert all(0 <= counts[u] - true[u] <= 300 for u in true)
