"""Session-level helpers: the shared work folder and Hadoop file-system access.

Jobs that write intermediate tables, sinks or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``. On a local
master with no such setting, a fresh temporary folder is taken instead so
that tests and laptops work; on a cluster the setting is required, because a
machine-local folder is not visible to other executors and is lost with them.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

def read_table(spark: SparkSession, data_dir: str, name: str):
    """Reads one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on local masters if absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="gridlog-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the checkpoint folder for one run of ``job``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/gridlog/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Lets a task that writes a partitioned table keep the files of up to ``most`` partitions open.

    Otherwise Spark sorts all rows of the task by partition first, in memory that grows with the task's input.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most + 1)  # as many open files make Spark sort the rest
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[tuple[str, int]]:
    """(full path, length) of every file under ``path``; names only, no data is read."""
    fs, p = _fs_and_path(spark, path)
    it = fs.listFiles(p, recursive)
    out = []
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified, URL-encoded URI of ``path`` (e.g. ``file:/tmp/my%20files``), as Spark reports file paths."""
    fs, p = _fs_and_path(spark, path)
    uri = p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toUri().toString()
    return re.sub(r"^(\w+):///", r"\1:/", uri)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a scratch folder this job created earlier in the same run (never call it on inputs)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
