"""Quality rules for texts: plain limits, then robust multivariate outliers.

Each text gets counts of its words, symbols, repeated lines and repeated passages. Texts
that are too short or mostly repetition fail the plain limits. The counts of the others
become a vector of transformed ratios, and the vectors of each language and source are
held against their minimum-covariance-determinant estimate: the mean and covariance of the
three quarters that lie closest together, found by repeatedly keeping the closest vectors
and estimating anew. Texts whose Mahalanobis distance exceeds the chi-square limit go.

Every step runs over all vectors as grouped sums and approximate quantiles, so a source
with most of the corpus needs no large task. A small group leans on its language's
estimate, in proportion to its size. A least spread is added to each ratio: where nearly
all texts agree exactly, a small difference is no reason to reject one. Length itself is
no part of the vectors, so long documents stay.

Defined results: null and empty texts have no words and fail the limits; null languages
and sources form groups of their own; repeated rows share their verdict.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlog.llm.common import add_from_text, join_back, row_key, stored

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of a group's texts that its estimate rests on.
CORE = 0.75
#: Times the closest texts are chosen anew.
STEPS = 3
#: Texts of a group from which its own estimate outweighs that of its language.
OWN_WEIGHT = 100
#: Chance that a text like the others is rejected, were the vectors normally distributed.
FALSE_REJECTION = 0.001
#: Transformed ratios and the spread (standard deviation) that each has at least.
RATIOS = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("ln(1 + n_symbols / n_words)", 0.05),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.2),
    "repeated_words": ("n_repeat_words / n_words", 0.2),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_words(words: list[str]) -> int:
    """Words covered by three-word windows that occur twice or more."""
    n = len(words)
    if n < 4:
        return 0
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1] if len(number) > 1 << 20 else ids[:-1] * len(number) + ids[1:]
    _, at, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[at] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= again
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one whole text."""
    words = _WORDS.findall(text or "")
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in text.split("\n") if _WORDS.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(_SYMBOLS.findall(text)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def add_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text column by its counts."""

    def prepare():
        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
            return [pa.array(rows[:, i]) for i in range(len(COUNTS))]

        return compute

    return add_from_text(df, text, prepare, [T.StructField(c, T.LongType()) for c in COUNTS])


def chi_square_below(x: float, degrees: int) -> float:
    """Chance that a chi-square variable of even degrees of freedom is below x."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_limit(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_below(middle, degrees) < share else (low, middle)
    return high


def distance() -> Column:
    """Squared Mahalanobis distance of the vector ``x`` from ``centre`` under ``inverse``."""
    size = len(RATIOS)
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum((F.col("inverse")[i * size + j] * off[i] * off[j] for i in range(size) for j in range(size)), F.lit(0.0))


def estimates(moments: DataFrame, core: float) -> DataFrame:
    """Adds ``centre``, ``spread`` and ``inverse`` to rows of (n, sums, products), leaning on ``of_centre`` and ``of_spread``.

    A covariance of the closest vectors alone is too small; a factor corrects it to what
    normally distributed vectors would have.
    """
    size = len(RATIOS)
    factor = core / chi_square_below(chi_square_limit(core, size), size + 2)
    least = np.diag([s * s for _, s in RATIOS.values()])
    kept = [f for f in moments.schema.fields if f.name not in ("n", "sums", "products", "of_centre", "of_spread")]
    doubles = T.ArrayType(T.DoubleType())
    schema = T.StructType(kept + [T.StructField(c, doubles) for c in ("centre", "spread", "inverse")])

    def solve(batches):
        for rows in batches:
            made = []
            for n, sums, products, of_centre, of_spread in zip(*(rows[c] for c in ("n", "sums", "products", "of_centre", "of_spread"))):
                centre = np.array(sums, float) / n
                spread = factor * (np.array(products, float).reshape(size, size) / n - np.outer(centre, centre))
                if of_centre is not None:
                    own = n / (n + OWN_WEIGHT)
                    centre = own * centre + (1 - own) * np.array(of_centre, float)
                    spread = own * spread + (1 - own) * np.array(of_spread, float).reshape(size, size)
                made.append((centre.tolist(), spread.ravel().tolist(), np.linalg.inv(spread + least).ravel().tolist()))
            out = rows[[f.name for f in kept]].copy()
            for i, c in enumerate(("centre", "spread", "inverse")):
                out[c] = [m[i] for m in made]
            yield out

    return moments.mapInPandas(solve, schema)


def same(keys: list[str], left: DataFrame, right: DataFrame) -> DataFrame:
    """Joins on equal keys, null equal to null; the keys of ``right`` are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in right.columns])
    on = F.lit(True)
    for c in keys:
        on &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return left.join(renamed, on).drop(*[f"_{c}" for c in keys])


def closest_estimates(vectors: DataFrame, keys: list[str], wider: DataFrame | None = None, core: float = CORE, steps: int = STEPS) -> DataFrame:
    """(keys, centre, spread, inverse): the minimum-covariance-determinant estimate of each group of ``x``.

    ``wider`` holds estimates by fewer keys, which small groups lean on.
    """
    size = len(RATIOS)
    x = [F.col("x")[i] for i in range(size)]
    moments = [
        F.count("*").alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("sums"),
        F.array(*[F.sum(a * b) for a in x for b in x]).alias("products"),
    ]
    if wider is None:
        middle = vectors.groupBy(*keys).agg(F.array(*[F.percentile_approx(v, 0.5, 1000) for v in x]).alias("centre"))
        floors = [1 / s**2 for _, s in RATIOS.values()]
        start = F.array(*[F.lit(floors[i] if i == j else 0.0) for i in range(size) for j in range(size)])
        current = middle.withColumn("inverse", start)
        lean_on = None
    else:
        lean_on = wider.select(*[c for c in keys if c in wider.columns], F.col("centre").alias("of_centre"), F.col("spread").alias("of_spread"))
        current = same([c for c in keys if c in wider.columns], vectors.select(*keys).distinct(), wider)
    current = stored(current, "quality-estimates")
    for _ in range(steps):
        far = same(keys, vectors, current.select(*keys, "centre", "inverse")).withColumn("far", distance())
        limits = far.groupBy(*keys).agg(F.percentile_approx("far", core, 1000).alias("limit"))
        sums = same(keys, far, limits).where("far <= limit").groupBy(*keys).agg(*moments)
        if lean_on is None:
            none = F.lit(None).cast("array<double>")
            sums = sums.withColumns({"of_centre": none, "of_spread": none})
        else:
            sums = same([c for c in keys if c in lean_on.columns], sums, lean_on)
        current = stored(estimates(sums, core), "quality-estimates")
    return current


def judge(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, counts, base_failed, distance, kept) for every row of ``docs`` (doc_id, lang, source, text)."""
    slim = docs.select("doc_id", "lang", "source", row_key("lang", "source", "text").alias("row_key"), "text")
    counted = stored(add_counts(slim), "quality-counts")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    vector = F.array(*[F.expr(e).cast("double") for e, _ in RATIOS.values()])
    sound = counted.where("not base_failed").withColumn("x", vector)
    vectors = sound.select("lang", "source", "x")
    by_language = closest_estimates(vectors, ["lang"])
    by_source = closest_estimates(vectors, ["lang", "source"], wider=by_language)
    limit = chi_square_limit(1 - FALSE_REJECTION, len(RATIOS))
    judged = same(["lang", "source"], sound, by_source.select("lang", "source", "centre", "inverse")).withColumn("distance", F.sqrt(distance()))
    judged = judged.withColumn("kept", F.col("distance") <= math.sqrt(limit))
    rejected = counted.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    columns = ["doc_id", "row_key", *COUNTS, "base_failed", "distance", "kept"]
    return judged.select(*columns).unionByName(rejected.select(*columns))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""
    kept = judge(docs).where("kept").select("doc_id", "row_key").distinct()
    return join_back(docs, ("lang", "source", "text"), kept, "left_semi")[0]
