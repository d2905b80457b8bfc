"""Sampling operators.

``keyed_sample`` is the reproducible form: a row is kept when a hash of
``'<seed>:<key>'`` falls below ``fraction * 2**32``. The decision depends
only on the row's key, never on partitioning, file order or cluster size,
so the same rows are drawn on every run and in every engine, and equal keys
are kept or dropped together. ``bernoulli_sample`` is Spark's own seeded
sampler, which is cheaper but depends on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_threshold(fraction: float) -> int:
    """Keep-threshold on the 32-bit hash prefix: floor(fraction * 2^32)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return int(fraction * 2**32)


def sample_key(columns: Sequence[str]) -> Column:
    """The sampling key: the columns' text joined by ':', NULLs skipped."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in columns])


def keep_in_sample(key: Column, fraction: float, seed: int) -> Column:
    """True when the first 8 hex digits of md5('<seed>:<key>') are below the threshold."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return prefix < F.lit(sample_threshold(fraction))


def keyed_sample(df: DataFrame, key_columns: Sequence[str], fraction: float = 0.1, seed: int = 3) -> DataFrame:
    """Deterministic hash sample of ``df`` keyed on ``key_columns``; no shuffle."""
    return df.where(keep_in_sample(sample_key(key_columns), fraction, seed))


def bernoulli_sample(df: DataFrame, fraction: float = 0.1, seed: int = 3) -> DataFrame:
    """Spark's seeded row sample without replacement (depends on partitioning)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


# The web-log sample key: host, epoch text and URL.
LOG_SAMPLE_KEY = ("host", "time", "url")


def sample_log(log: DataFrame, fraction: float = 0.1, seed: int = 3) -> DataFrame:
    """The reproducible sample of converted log rows used by the traffic reports."""
    return keyed_sample(log, LOG_SAMPLE_KEY, fraction, seed)
