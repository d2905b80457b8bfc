"""Quoted CSV with line breaks inside fields, read in small splits, equals Python's csv module; all fields are made up."""

import csv
import random

import pytest

from gridlog.session import work_path
from gridlog.sources import files

CELLS = ["a", "1,5", 'say "hi"', "line\nbreak", '"', '""\n""', "\n\n", " x ", "é漢", ",,\n,", "long " * 60 + "\n" + "text " * 60]


@pytest.fixture
def small_splits(spark):
    """Cuts files into splits of about 200 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "1"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def write_csv(spark, seed, end="\n"):
    rng = random.Random(seed)
    folder = work_path(spark, "quoted-csv").removeprefix("file:")
    import os

    os.makedirs(folder)
    rows = {}
    for name in ("a.csv", "b.csv", "c d.csv"):
        rows[name] = [[f"id{i}", rng.choice(CELLS), rng.choice(CELLS) if rng.random() < 0.3 else "plain"] for i in range(rng.choice([1, 30, 80]))]
        with open(os.path.join(folder, name), "w", newline="") as f:
            csv.writer(f, lineterminator=end).writerows([["id", "first\nname", "b"], *rows[name]])
    return folder, rows


@pytest.mark.parametrize("seed,end", [(1, "\n"), (2, "\n"), (3, "\r\n"), (4, "\n")])
def test_records_stay_whole(spark, small_splits, seed, end):
    folder, rows = write_csv(spark, seed, end)
    want = sorted((name, *r) for name, found in rows.items() for r in found)
    read = files.read_csv_header(spark, folder, multi_line=True)
    assert read.columns == ["source_file", "id", "first\nname", "b"]
    assert sorted(tuple(r) for r in read.collect()) == want
    assert read.rdd.getNumPartitions() > 10
    heads = [(name, "id", "first\nname", "b") for name in rows]
    positional = files.read_positional(spark, folder, sep=",", quote='"')
    assert sorted(tuple(r) for r in positional.collect()) == sorted(want + heads)
