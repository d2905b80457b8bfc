"""Token ids of a corpus as succinct files: one wavelet matrix for each shard.

Documents are encoded in ascending order of their ids, each followed by an end id, and cut
into shards of some million tokens. A shard is one compressed file. It holds the ids bit
by bit: a plane for every bit, highest first, the ids of each plane stably sorted by the
bits of the planes before it. Small directories of running counts make rank and select
cheap, so one token, the number of times that an id occurs up to a place, and the places
where it occurs can all be read without unpacking the ids.

Defined results: a null or empty text is its end id alone; rows without an id come first;
rows that share an id follow each other in the order of their texts; an empty table gives
no shards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlog.llm.bpe import BYTE_LEVEL, byte_letters, load
from gridlog.llm.common import stored

#: Tokens after which a shard is closed (its last document stays whole).
SHARD_TOKENS = 4_000_000
END_ID = 0
#: White space in a row from which a text takes the slower of two equal encoders.
LONG_SPACE = 50_000
LONG_SPACES = re.compile(rf"\s{{{LONG_SPACE}}}")
#: Bits between two entries of a plane's directory of running counts.
STRIDE = 512

SCHEMA = "range int, part int, n_tokens long, doc_ids array<long>, ends array<long>, zeros array<long>, planes array<binary>, counts array<binary>"


class WaveletMatrix:
    """Bit-planes of a sequence of ids, with access, rank and select."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], counts: list[bytes]):
        self.size, self.zeros = size, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, "<u4") for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, counts = [], [], []
        ids = ids.astype(np.min_scalar_type((1 << bits) - 1))
        for bit in range(bits - 1, -1, -1):
            ones = ids & ids.dtype.type(1 << bit) != 0
            packed = np.packbits(ones)
            blocks = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), STRIDE // 8), dtype=np.uint32) if len(packed) else []
            planes.append(packed.tobytes())
            counts.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
            zeros.append(int(len(ids) - ones.sum()))
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(len(ids), zeros, planes, counts)

    def ones_before(self, plane: int, at: int) -> int:
        block = at // STRIDE
        packed = self.planes[plane][block * STRIDE // 8 : at // 8 + 1]
        return int(self.counts[plane][block]) + int(np.unpackbits(packed)[: at - block * STRIDE].sum())

    def down(self, plane: int, at: int, bit: int) -> int:
        """Where the first ``at`` ids of a plane end among those with this bit in the next plane."""
        ones = self.ones_before(plane, at)
        return self.zeros[plane] + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at a place."""
        token = 0
        for plane in range(len(self.planes)):
            bit = int(self.planes[plane][at // 8] >> (7 - at % 8) & 1)
            token, at = token << 1 | bit, self.down(plane, at, bit)
        return token

    def span(self, token: int, upto: int) -> tuple[int, int]:
        lo, hi = 0, upto
        for plane in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            lo, hi = self.down(plane, lo, bit), self.down(plane, hi, bit)
        return lo, hi

    def rank(self, token: int, upto: int) -> int:
        """How often an id occurs before a place."""
        lo, hi = self.span(token, upto)
        return hi - lo

    def select(self, token: int, k: int) -> int:
        """The place of the k-th occurrence of an id, from 0."""
        at = self.span(token, self.size)[0] + k
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            at = self.find(plane, at - self.zeros[plane] if bit else at, bit)
        return at

    def find(self, plane: int, k: int, bit: int) -> int:
        """The place of the k-th bit of this value in a plane."""
        before = self.counts[plane].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * STRIDE - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        packed = self.planes[plane][block * STRIDE // 8 : (block + 1) * STRIDE // 8]
        return block * STRIDE + int(np.flatnonzero(np.unpackbits(packed) == bit)[k - before[block]])

    def ids(self) -> np.ndarray:
        """All ids in order: the planes undone from the last to the first."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for bit, (packed, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(packed, count=self.size).astype(bool)
            before = np.empty_like(ids)
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | ids.dtype.type(1 << bit)
            ids = before
        return ids.astype(np.uint32)


@lru_cache(maxsize=2)
def byte_encoder(vocabulary: str, read_special: bool = True):
    """(function from a text to its ids, bits of an id) for a byte-level vocabulary file's content.

    With ``read_special``, special tokens written out in a text become their ids; else they are plain text.
    A worker's later tasks use the encoder of its first.
    """
    import tiktoken
    from tokenizers import Tokenizer

    file = json.loads(vocabulary)
    byte_of = {c: b for b, c in byte_letters().items()}
    # the ids of such a vocabulary are the ranks of its merges
    ranks = {bytes(byte_of[c] for c in token): i for token, i in file["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {t: i for t, i in ranks.items() if i not in special.values()}
    encoding = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)
    bits = max(*ranks.values(), *special.values(), 1).bit_length()

    def encode(text: str) -> np.ndarray:
        # the faster library's pattern search gives up on very long white space
        if len(text) > LONG_SPACE and LONG_SPACES.search(text):
            slower = Tokenizer.from_str(vocabulary)
            slower.encode_special_tokens = not read_special
            return np.array(slower.encode(text, add_special_tokens=False).ids, np.uint32)
        if read_special:
            return encoding.encode_to_numpy(text, allowed_special="all")
        return np.array(encoding.encode_ordinary(text), np.uint32)

    return encode, bits


def write_shards(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encodes ``docs`` (doc_id, text) and writes their shards to a new folder, one file each."""
    vocabulary = load(vocabulary_file)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bits = byte_encoder(vocabulary)
        place, part = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            tokens = np.concatenate(ids)
            matrix = WaveletMatrix.build(tokens, bits)
            row = {
                "range": place,
                "part": part,
                "n_tokens": len(tokens),
                "doc_ids": doc_ids,
                "ends": np.cumsum([len(i) for i in ids]).tolist(),
                "zeros": matrix.zeros,
                "planes": [p.tobytes() for p in matrix.planes],
                "counts": [c.tobytes() for c in matrix.counts],
            }
            types = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, *[pa.list_(pa.binary())] * 2]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype(np.uint32))
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield shard()
                    doc_ids, ids, held, part = [], [], 0, part + 1
        if ids:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(build, SCHEMA)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from the shards in a folder.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers, with the end id.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    order = Window.partitionBy(F.lit(0)).orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.select("range", "part", "n_tokens")  # a row for each shard
    starts = stored(sizes.select("range", "part", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before")), "shard-starts")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                data = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["counts"]).ids().astype("<u4").tobytes()
                ends = [0, *row["ends"]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["before"] + e for e in ends[:-1]], pa.int64()),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = shards.join(starts, ["range", "part"])
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
