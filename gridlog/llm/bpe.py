"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The distinct words of a batch of texts are inserted into a trie. A depth-first walk
gives every node the last token of the encoding of the prefix that ends there; the rest
of that encoding is the encoding of a shorter prefix, which the walk has passed already.
Prefixes that many words share are so encoded once.

The walk rests on a property of byte-pair encoding: a sequence of tokens is the encoding
of its text exactly if each pair of neighbours is the encoding of the pair's text. Every
prefix has one token that ends it and fits the encoding before it.

Defined results: a null or empty text has no tokens and decodes to an empty text;
repeated rows are encoded alike; special tokens written out in a text become their ids,
as the tokenizers library does. The file is read where the job is submitted and its
content (a few MB, whatever the corpus) travels with the tasks.
"""

from __future__ import annotations

import gc
import json
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridlog.llm.common import add_from_text

#: White space as the vocabulary files' patterns see it.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Encoded words a task remembers before it starts afresh; bounds its memory, not its results.
REMEMBERED_WORDS = 250_000
#: Letters from which all prefixes of a piece are encoded from the front, so that none waits for many others.
LONG_PIECE = 200
#: The pattern of byte-level vocabularies that name none of their own.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return dict(zip(shown, map(chr, shown))) | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge rules, tokens and text rules of one vocabulary file, with the trie encoder."""

    def __init__(self, content: str):
        file = json.loads(content)
        model = file["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.byte_decoder = bool(file["decoder"])
        steps = (file["normalizer"] or {}).get("normalizers", [])
        self.fold = any(s["type"] == "Lowercase" for s in steps)
        self.compose = any(s["type"] == "NFC" for s in steps)
        splits = [s["pattern"]["Regex"] for s in file["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
        self.pieces = regex.compile(splits[0] if splits else BYTE_LEVEL)
        self.drops_space = bool(splits)
        self.is_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.letters = byte_letters()
        self.longest = max(map(len, self.ids))
        # rank of each merge; the two halves of each merged token and when it forms
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for r, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b = self.ids[left], self.ids[right]
            self.rank[a, b] = r
            self.halves.setdefault(self.ids[left + right], (a, b, r))
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that stand at one edge of a token while it forms, each with the rank that ends it."""
        if (parts := self.edges.get((token, side))) is None:
            parts = self.edges[token, side] = []
            ends = float("inf")
            while True:
                parts.append((token, ends))
                if token not in self.halves:
                    break
                *both, ends = self.halves[token]
                token = both[side]
        return parts

    def fits(self, a: int, b: int) -> bool:
        """Whether two neighbouring tokens stay as they are: no merge across their border comes first."""
        if (known := self.known_pairs.get((a, b))) is None:
            before, after = self.edge(a, 1), self.edge(b, 0)
            known = not any(
                (r := self.rank.get((x, y))) is not None and r < x_ends and r <= y_ends
                for x, x_ends in before
                for y, y_ends in after
            )
            self.known_pairs[a, b] = known
        return known

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, tuple]:
        """Encodings of distinct pieces, written in byte letters, by one walk over their trie.

        Sorted, the pieces are a trie laid out depth first: each enters it below the prefix
        that it shares with the one before. ``tokens`` and ``starts`` hold, for the prefixes of
        the current piece, the last token of their encoding and where it starts; going on to
        the next piece only those below the shared prefix change. Prefixes that no encoding
        rests on are passed over.
        """
        found: dict[str, tuple] = {}
        tokens: list[int | None] = [None]
        starts = [0]
        id_of, pairs, longest, end, fits = self.ids.get, self.known_pairs, self.longest, self.end, self.fits

        def settle(at: int) -> int:
            tokens[at], starts[at] = last_token(at)
            return tokens[at]

        def last_token(stop: int) -> tuple[int, int]:
            """The one token that ends ``word[:stop]`` and fits the encoding before it, and its start."""
            for start in range(stop - longest if stop > longest else 0, stop):
                token = id_of(word[start:stop])
                if token is not None:
                    if not start:
                        return token, 0
                    before = tokens[start]
                    pair = (settle(start) if before is None else before, token)
                    known = pairs.get(pair)
                    if known or known is None and fits(*pair):
                        return token, start
            raise ValueError(f"the vocabulary has no token for the end of {word[max(0, stop - 20):stop]!r}")

        last = ""
        for piece in sorted(pieces):
            size = len(piece)
            shared, most = 0, min(len(tokens) - 1, size - 1)
            while shared < most and piece[shared] == last[shared]:
                shared += 1
            del tokens[shared + 1 :], starts[shared + 1 :]
            tokens += [None] * (size - 1 - shared)
            starts += [0] * (size - 1 - shared)
            word = piece + end
            for at in range(1, size if size > LONG_PIECE else 1):
                if tokens[at] is None:
                    settle(at)
            token, at = last_token(len(word))
            encoding = [token]
            while at:
                encoding.append(tokens[at])
                at = starts[at]
            found[piece] = tuple(reversed(encoding))
            last = piece
        return found

    def split(self, word: str) -> list[str | int]:
        """A word's pieces in byte letters, and ids of special tokens written out in it."""
        if word.isalpha() and word.isascii():
            return [word.lower() if self.fold else word]
        if self.drops_space and word.isascii() and word.isprintable() and not self.is_special.search(word):
            return self.pieces.findall(word.lower() if self.fold else word)  # each letter stands for its own byte
        out: list[str | int] = []
        at = 0
        for m in [*self.is_special.finditer(word), None]:
            part = word[at : m.start() if m else len(word)]
            if self.compose:
                part = unicodedata.normalize("NFC", part)
            if self.fold:
                part = "".join(map(str.lower, part))
            for piece in self.pieces.findall(part):
                out.append(piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters))
            if m:
                out.append(self.special[m[0]])
                at = m.end()
        return out

    def encoder(self):
        """A function from texts to token-id lists that remembers the words it has met."""
        # No piece spans from one word into the next, so words can be encoded on their own;
        # a byte-level word carries the white space before it.
        words = regex.compile(f"[^{SPACE}]+" if self.drops_space else f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        odd_space = regex.compile("[\x1c-\x1f]")
        known: dict[str, tuple] = {}
        known_pieces: dict[str, tuple] = {}  # words differ by case and punctuation, their pieces less

        def find(text: str) -> list[str]:
            if self.drops_space and not odd_space.search(text):
                return text.split()
            return words.findall(text)

        def learn(new: list[str]) -> None:
            pieces = {w: self.split(w) for w in new}
            encoded = {p: known_pieces.get(p) for ps in pieces.values() for p in ps if isinstance(p, str)}
            encoded |= self.encode_pieces([p for p, ids in encoded.items() if ids is None])
            known_pieces.update(encoded)
            for w, ps in pieces.items():
                if len(ps) == 1 and isinstance(ps[0], str):
                    known[w] = encoded[ps[0]]
                else:
                    known[w] = tuple(i for p in ps for i in ((p,) if isinstance(p, int) else encoded[p]))

        def encode(texts: list[str | None]) -> list[list[int]]:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                known_pieces.clear()
                self.known_pairs.clear()
            collecting = gc.isenabled()
            gc.disable()  # nothing here forms cycles, and tracing all remembered words takes long
            try:
                split = [find(t) if t else [] for t in texts]
                learn(list(set(chain.from_iterable(split)).difference(known)))
                get = known.__getitem__
                return [list(chain.from_iterable(map(get, ws))) for ws in split]
            finally:
                if collecting:
                    gc.enable()

        return encode


def load(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def remembering_encoder(content: str):
    """The encoder of a vocabulary file's content; a worker's later tasks find the words of earlier ones."""
    return Vocabulary(content).encoder()


#: Texts encoded or decoded at once: bounds the lists held beside an Arrow batch.
SLICE = 1000


def encode(df: DataFrame, vocabulary_file: str, text: str = "text", tokens: str = "tokens", drop_text: bool = True) -> DataFrame:
    """Adds the token ids of each whole text as an array column."""
    content = load(vocabulary_file)

    def prepare():
        encode_texts = remembering_encoder(content)

        def compute(texts: pa.Array) -> list[pa.Array]:
            parts = []
            for at in range(0, len(texts), SLICE):
                lists = encode_texts(texts.slice(at, SLICE).to_pylist())
                ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(lists), np.int32, int(ends[-1]))
                parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
            return [pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))]

        return compute

    return add_from_text(df, text, prepare, [T.StructField(tokens, T.ArrayType(T.IntegerType()))], drop_text)


def decode(df: DataFrame, vocabulary_file: str, tokens: str = "tokens", text: str = "decoded", drop_tokens: bool = False) -> DataFrame:
    """Adds the text that each array of token ids stands for, special tokens written out."""
    content = load(vocabulary_file)

    def prepare():
        vocabulary = Vocabulary(content)
        size = max(vocabulary.tokens) + 1
        names = pa.array([vocabulary.tokens.get(i, "") for i in range(size)])
        bytes_of = {c: bytes([b]) for b, c in vocabulary.letters.items()}
        special = set(vocabulary.special.values())
        raw = [t.encode() if i in special else b"".join(bytes_of.get(c, c.encode()) for c in t) for i, t in enumerate(names.to_pylist())]

        def compute(ids: pa.Array) -> list[pa.Array]:
            parts = []
            for at in range(0, len(ids), SLICE):
                some = ids.slice(at, SLICE)
                if vocabulary.byte_decoder:
                    texts = [b"".join([raw[i] for i in one or ()]).decode("utf-8", "replace") for one in some.to_pylist()]
                    parts.append(pa.array(texts, pa.string()))
                else:
                    some = pc.fill_null(some, pa.scalar([], some.type)) if some.null_count else some
                    words = pa.ListArray.from_arrays(pc.subtract(some.offsets, some.offsets[0]), names.take(some.flatten()))
                    parts.append(pc.binary_join(words, " "))
            return [pa.concat_arrays(parts) if parts else pa.array([], pa.string())]

        return compute

    return add_from_text(df, tokens, prepare, [T.StructField(text, T.StringType())], drop_tokens)
