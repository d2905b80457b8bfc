"""Tokenizer alignment against plain sets over the libraries' own encodings; all texts are made up."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridlog.llm import alignment, tokenfiles
from gridlog.llm.bpe import byte_letters

ODD = ["", " ", "a  b", "x ", "\nfoo\n\n  bar", "a;\r\n b", "\x1c b!\x1c", "naïve 漢字 🙂", "<s> </s><|endoftext|> y", "a▁b", "\x85　z　 q", "don't  STOP\t\tx", "1 000", "a" * 3000]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def ends(tokens):
    at, found = 0, []
    for t in tokens:
        found.append(at := at + len(t))
    return found


def encoded(text):
    """(ids, ends) of both sides, or None if the text has no tokens."""
    a, b = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    letters = {c: x for x, c in byte_letters().items()}
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(bytes_b) != (" " + text).encode():
        return None
    return dict(zip(ends(bytes_a), ids_a)), dict(zip(ends(bytes_b), ids_b))


def test_links_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(40)]
    texts = [*ODD, *(" ".join(rng.choices(words, k=60)) for _ in range(20))]
    texts += [texts[-1]]
    rows = [*enumerate(texts), (None, None)]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, TEXT string, other string, n_a int")
    found = {r["doc_id"]: r for r in alignment.linked(docs, *files()).collect()}
    assert len(found) == len(rows)
    links = {i: [(a[e], b[e]) for e in a if e in b] for i, t in rows if t and (ab := encoded(t)) for a, b in [ab]}
    counts = Counter(x for pairs in links.values() for x in pairs)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for i, t in rows:
        pairs, r = links.get(i, []), found[i]
        assert r["other"] == "kept"
        want = (len(pairs), len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs))
        assert (r["n_groups"], r["n_links"], r["n_best"], r["count_sum"]) == want, t
        a, b = encoded(t) if pairs else ({}, {})
        assert (r["n_a"], r["n_b"]) == (len(a), len(b))
        cut, groups = 0, []
        for e in sorted(a.keys() & b.keys()):
            groups.append("|".join(",".join(str(side[x]) for x in side if cut < x <= e) for side in (a, b)))
            cut = e
        assert r["groups"] == ";".join(groups)


def test_no_rows(spark):
    assert alignment.linked(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_common_ends(seed):
    rng = random.Random(seed)
    a, b = (sorted(rng.sample(range(200), rng.choice([1, 3, 40, 150]))) for _ in range(2))
    ranks = alignment.common_ends(a, b)
    assert [[side[r - 1] for r in rank] for side, rank in zip((a, b), ranks)] == [sorted({*a} & {*b})] * 2


def test_very_long_white_space():
    """A run of spaces that the faster encoder gives up on is encoded as the library does."""
    with open(files()[0]) as file:
        encode, _ = tokenfiles.byte_encoder(file.read())
    text = "x" + " " * 2_000_000 + "y"
    assert encode(text).tolist() == Tokenizer.from_file(files()[0]).encode(text, add_special_tokens=False).ids
