"""Alignment of two tokenizers' ids over the same texts.

A text is encoded by a byte-level vocabulary and by a piece vocabulary. Both give a list
of byte offsets at which their tokens end. The shorter list is looked up in the longer
one by galloping: from the last place found, steps double until they pass the offset, and
a binary search settles the rest. Offsets that stand in both lists cut the text into
groups; the differences of their ranks say how many tokens of each side a group covers.

Neither vocabulary has a token that runs from a word into a space or line break after it.
So the tokens of a stretch of white space and the word behind it depend on nothing else,
and stretches that repeat are aligned once in a task.

Defined results: null and empty texts, and texts that either side does not give back byte
by byte, have no tokens; control strings inside a text are plain text. Offsets count from
a space put before the text, as the piece vocabulary does by itself.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlog.llm.bpe import SPACE, byte_letters, load
from gridlog.llm.common import stored
from gridlog.llm.tokenfiles import byte_encoder

#: White space with what stands behind it, up to a space or line break after a word.
STRETCH = re.compile(rf"[{SPACE}]*+[^{SPACE}]++(?:(?![ \n])[{SPACE}]++[^{SPACE}]*+)*+|[{SPACE}]++")
#: Aligned stretches that a task remembers before it drops half of them; bounds its memory, not its results.
REMEMBERED = 120_000
#: Stretches that are aligned at once.
TOGETHER = 5_000
#: Bytes of texts, and rows of ids, that a task holds at once.
SLICE_BYTES = 1_000_000
SLICE_ROWS = 250
IDS = ("a_ids", "b_ids")


def common_ends(a: Sequence[int], b: Sequence[int]) -> tuple[list[int], list[int]]:
    """Ranks, from 1, in two strictly rising lists of the values that stand in both."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    in_short, in_long = [], []
    at, last = 0, len(long) - 1
    for rank, end in enumerate(short, 1):
        if end > long[last]:
            break
        probe, step = at, 1
        while long[probe] < end:
            at = probe + 1
            probe += step
            step += step
            if probe > last:
                probe = last
        if at < probe:
            at = bisect_left(long, end, at, probe)
        if long[at] == end:
            in_short.append(rank)
            in_long.append(at + 1)
    return (in_short, in_long) if short is a else (in_long, in_short)


class Aligner:
    """Both vocabularies, with the stretches aligned so far."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encode_a, _ = byte_encoder(byte_vocabulary, read_special=False)
        byte_of = {c: b for b, c in byte_letters().items()}
        ids = json.loads(byte_vocabulary)["model"]["vocab"]
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes_a[i] = bytes(byte_of[c] for c in token if c in byte_of)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        ]
        if any(len(STRETCH.findall(t.decode(errors="replace"))) > 1 for t in self.bytes_b):
            raise ValueError("the piece vocabulary has tokens that run from a word into a space")
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in of]) for of in (self.bytes_a, self.bytes_b))
        self.lead = self.pieces.encode("x")
        self.known: dict[str, int] = {}  # number of each stretch, -1 if bytes are lost
        self.times = np.empty(0, np.int64)  # how often each was met
        self.values = [np.empty(0, np.uint32) for _ in IDS]  # marked ids of all stretches
        self.ends = [np.zeros(1, np.int64) for _ in IDS]  # where those of each stretch end

    def forget(self) -> None:
        """Drops the half of the stretches that were met least."""
        kept = np.flatnonzero(self.times > np.median(self.times))
        stretches = [s for s, number in self.known.items() if number >= 0]  # in the order of their numbers
        for i in range(len(IDS)):
            self.values[i], self.ends[i] = self.gather(i, kept)
        self.known = {stretches[old]: new for new, old in enumerate(kept.tolist())}
        self.times = self.times[kept]

    def gather(self, i: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marked ids of stretches one after the other, and where those of each end, from 0."""
        values, ends = self.values[i], self.ends[i]
        sizes = ends[numbers + 1] - ends[numbers]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return values[np.arange(upto[-1]) + np.repeat(ends[numbers] - upto[:-1], sizes)], upto

    def learn(self, stretches: list[str]) -> None:
        """Aligns stretches as one text and remembers each one's marked ids.

        Each must end in a word, so that it stands apart from the next, or be the only one.
        """
        text = "".join(stretches)
        whole = text.encode()
        a = self.encode_a(text)
        b = self.pieces.encode("x" + text)  # the letter takes the space that is put before a text
        b = b[len(self.lead) :] if b[: len(self.lead)] == self.lead else []
        if any(b"".join([of[i] for i in ids]) != whole for of, ids in ((self.bytes_a, a.tolist()), (self.bytes_b, b))):
            if len(stretches) == 1:
                self.known[text] = -1
                return
            half = len(stretches) // 2
            self.learn(stretches[:half])
            self.learn(stretches[half:])
            return
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        ranks = [np.array(r) for r in common_ends(ends_a.tolist(), ends_b.tolist())]
        ends = np.cumsum([len(s.encode()) for s in stretches])
        group = np.searchsorted(ends_a[ranks[0] - 1], ends) + 1  # groups up to the end of each stretch
        self.known.update(zip(stretches, range(len(self.ends[0]) - 1, len(self.ends[0]) + len(stretches))))
        for i, (ids, rank) in enumerate(zip((a, b), ranks)):
            marked = 2 * np.asarray(ids, np.uint32)
            marked[rank - 1] += 1
            self.ends[i] = np.concatenate([self.ends[i], rank[group - 1] + len(self.values[i])])
            self.values[i] = np.concatenate([self.values[i], marked])

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The marked ids of both sides of each text, packed; empty without tokens."""
        if len(self.known) > REMEMBERED:
            self.forget()
        cut = [STRETCH.findall(" " + t) if t else [] for t in texts]
        flat = list(chain.from_iterable(cut))
        new = list(set(flat).difference(self.known))
        together = [s for s in new if not s[-1].isspace()]
        for at in range(0, len(together), TOGETHER):
            self.learn(together[at : at + TOGETHER])
        for s in new:
            if s[-1].isspace():
                self.learn([s])
        numbers = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        text_ends = np.cumsum([0, *map(len, cut)])
        lost = np.concatenate([[0], np.cumsum(numbers < 0)])[text_ends]
        numbers = numbers[np.repeat(np.diff(lost) == 0, np.diff(text_ends))]
        text_ends = np.cumsum([0, *np.where(np.diff(lost) == 0, np.diff(text_ends), 0)])
        met = np.bincount(numbers, minlength=len(self.ends[0]) - 1)
        met[: len(self.times)] += self.times
        self.times = met
        found = (self.gather(i, numbers) for i in range(len(IDS)))
        buffers = ([None, pa.py_buffer((4 * upto[text_ends]).astype(np.int32)), pa.py_buffer(values)] for values, upto in found)
        return [pa.Array.from_buffers(pa.binary(), len(texts), b) for b in buffers]


def in_slices(batches: Iterable[pa.RecordBatch], text: str | None = None) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in smaller ones, which bound a task's memory: by rows, and by the bytes of a text column."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy() if text else np.ones(len(batch))
        part = np.cumsum(size) // (SLICE_BYTES if text else SLICE_ROWS)
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def align(docs: DataFrame, byte_vocabulary_file: str, piece_model_file: str, text: str = "text") -> DataFrame:
    """Replaces a text column by both sides' marked ids, ``a_ids`` and ``b_ids``.

    They are packed as little-endian unsigned 32-bit integers: twice each id, plus one where
    it is the last of its group. The first group of one side covers the same bytes as that of
    the other, and so on. Columns of ``docs`` named like these are replaced.
    """
    vocabulary = load(byte_vocabulary_file)
    with open(piece_model_file, "rb") as file:
        model = file.read()
    text = next(c for c in docs.columns if c.lower() == text.lower())
    kept = [f for f in docs.schema.fields if f.name != text and f.name.lower() not in IDS]
    schema = T.StructType([*kept, *(T.StructField(c, T.BinaryType()) for c in IDS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, model)
        for batch in in_slices(batches, text):
            ids = aligner.align(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *ids], names=schema.names)

    return docs.mapInArrow(run, schema)


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids of all rows, where each group ends, number of ids of each row) from packed marked ids."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1] // 4
    marked = np.frombuffer(data, "<u4", ends[-1])[ends[0] :] if ends[-1] else np.empty(0, np.uint32)
    return (marked >> 1).astype(np.int64), np.flatnonzero(marked & 1) + 1, np.diff(ends).astype(np.int64)


class Groups:
    """The aligned ids of one Arrow batch."""

    def __init__(self, batch: pa.RecordBatch):
        (self.ids_a, self.upto_a, self.n_a), (self.ids_b, self.upto_b, self.n_b) = (unpack(batch.column(batch.schema.get_field_index(c))) for c in IDS)
        self.sizes_a, self.sizes_b = (np.diff(upto, prepend=0) for upto in (self.upto_a, self.upto_b))
        self.n_groups = np.diff(np.searchsorted(self.upto_a, np.cumsum([0, *self.n_a]), side="right"))

    def links(self) -> np.ndarray:
        """The ids that end each group, those of b in the high bits."""
        return self.ids_b[self.upto_b - 1] << 32 | self.ids_a[self.upto_a - 1]

    def texts(self) -> list[str]:
        """Each row's groups as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(self.ids_a) + len(self.ids_b), object)
        for ids, sizes, before, upto, last in (
            (self.ids_a, self.sizes_a, self.upto_b - self.sizes_b, self.upto_a, "|"),
            (self.ids_b, self.sizes_b, self.upto_a, self.upto_b, ";"),
        ):
            names = np.array([f"{i}," for i in range(int(ids.max(initial=-1)) + 1)], object)
            finals = np.array([f"{i}{last}" for i in range(len(names))], object)
            written = names[ids]
            written[upto - 1] = finals[ids[upto - 1]]
            out[np.arange(len(ids)) + np.repeat(before, sizes)] = written
        ends = np.cumsum(self.n_a + self.n_b)
        return ["".join(out[a:b])[:-1] for a, b in zip(ends - self.n_a - self.n_b, ends)]


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a_id, b_id, links, best): how often two ids end together, and whether no other id ends more often with ``b_id``.

    Of two tokens that end together one ends with the other, so there are at most as many
    rows as both vocabularies have token ends: some hundred thousand, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in in_slices(batches):
            found, times = np.unique(Groups(batch).links(), return_counts=True)
            keys, at = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times]), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys & 0xFFFFFFFF), pa.array(keys >> 32), pa.array(counts)], names=["a_id", "b_id", "links"])

    pairs = aligned.select(*IDS).mapInArrow(count, "a_id long, b_id long, links long").groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))
    most = pairs.groupBy("b_id").agg(F.max("links").alias("most"))
    return pairs.join(most, "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replaces the aligned ids of ``aligned`` by figures of each row's links and the text of its groups.

    ``n_best`` counts links to an id of a that ends most often with the id of b, ``count_sum``
    sums how often the linked ids end together in the corpus. ``counts`` comes from ``link_counts``,
    whose size the vocabularies bound, and travels with the tasks. Columns of ``aligned`` that
    are named like the new ones are replaced.
    """
    table = counts.select((F.shiftleft("b_id", 32) + F.col("a_id")).alias("pair"), "links", "best").toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "links", "best")))
    made = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kept = [f for f in aligned.schema.fields if f.name.lower() not in {*IDS, *made, "groups"}]
    schema = T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in made), T.StructField("groups", T.StringType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = shared.value
        for batch in in_slices(batches):
            groups = Groups(batch)
            at = np.searchsorted(pairs, groups.links())
            row = np.repeat(np.arange(len(batch)), groups.n_groups)
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            for into, values in zip(sums, (best, links)):
                np.add.at(into, row, values[at])
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            figures = [groups.n_a, groups.n_b, groups.n_groups, groups.n_groups, *sums]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, figures), pa.array(groups.texts(), pa.string())], names=schema.names)

    return aligned.mapInArrow(score, schema)


def linked(docs: DataFrame, byte_vocabulary_file: str, piece_model_file: str) -> DataFrame:
    """Aligns ``docs`` and scores every link by the counts of the whole corpus."""
    aligned = stored(align(docs, byte_vocabulary_file, piece_model_file), "aligned-ids")
    return score_links(aligned, link_counts(aligned))
