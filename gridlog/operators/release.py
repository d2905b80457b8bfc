"""A copy of the log that can be given away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlog.session import work_path


def pseudonym(value: Column, secret: str) -> Column:
    """A digest that only the holder of ``secret`` can compute, the same for equal values."""
    key = F.lit(secret)
    return F.sha2(F.concat_ws("\0", key, F.sha2(F.concat_ws("\0", key, value), 256)), 256)


def anonymous_log(req: DataFrame, secret: str, least_clients: int = 5) -> DataFrame:
    """Requests as client, time, method, path, response and bytes, without host and query string.

    ``client`` is the host's pseudonym. A path that fewer than ``least_clients`` clients
    requested in the whole log could give one of them away and is NULL. The other paths
    are stored first: Spark then knows their size and need not shuffle and sort the log to join them.
    """
    path = F.substring_index("url", "?", 1)
    rows = req.select(pseudonym(F.col("host"), secret).alias("client"), F.col("epoch").alias("time"), "method", path.alias("path"), "response", "bytes")
    common = req.select(path.alias("known"), "host").distinct().groupBy("known").count().where(F.col("count") >= least_clients)
    stored = work_path(req.sparkSession, "common-paths")
    common.select("known").write.parquet(stored)
    common = req.sparkSession.read.schema("known string").parquet(stored)
    return rows.join(common, F.col("path") == F.col("known"), "left").select("client", "time", "method", F.col("known").alias("path"), "response", "bytes")
