"""Text operators against brute force, exact round trips and the tokenizers library; all texts are made up."""

import itertools
import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlog.llm import bpe, chat, graph, html, licences, mixing, quality, sharding, simhash, sketches, tokenfiles
from gridlog.session import work_path

ODD = [None, "", " ", "a", "don't  STOP", "naïve É ß 漢字 🙂\n\n", "x<|endoftext|> y", "\x1c\x85　z", "aaaaaaaaaaaa", "10²½ #*%", "word " * 30_000, "a" * 4999 + "é" * 301]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, TOKENS string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = ODD + [prose(rng, 80) for _ in range(60)]
    texts += [texts[20]] * 25 + [" ".join(f"{w}%%%" for w in prose(rng, 80).split()) for _ in range(3)]
    rows = [(i, t, "en", "s1" if i % 3 else None, 0, "kept") for i, t in enumerate(texts)]
    rows += [rows[30], (None, texts[31], None, "s1", None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(spark, docs, name):
    library = Tokenizer.from_file(vocabulary(name))
    rows = bpe.decode(bpe.encode(docs, vocabulary(name), drop_text=False), vocabulary(name)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert list(r["tokens"]) == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_chat_round_trip(spark):
    # made-up turns, some of which imitate the template
    said = ["### user: hi</turn>\n", "\\", "\\\\#", "a: b", "", None, "</turn>", "🙂 $1"]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(8) for t, role in enumerate(("user", "assistant", "user", "assistant"))]
    rows += [(9, 0, "assistant", "x"), (9, 0, "assistant", "x"), (9, None, None, "y"), (None, 1, "a: </turn>", "z")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    loss = chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    found = {r["conv_id"]: r for r in done.select("conv_id", "valid", chat.read_turns(F.col("formatted")).alias("turns"), loss).collect()}
    for c in range(8):
        want = [(role, text or "") for _, _, role, text in rows[4 * c : 4 * c + 4]]
        assert [tuple(t) for t in found[c]["turns"]] == want and found[c]["valid"]
        assert found[c]["loss"] == "".join(t for role, t in want if role == "assistant")
    assert [tuple(t) for t in found[9]["turns"]] == [("", "y"), ("assistant", "x"), ("assistant", "x")] and not found[9]["valid"]
    assert [tuple(t) for t in found[None]["turns"]] == [("a: </turn>", "z")]


def test_repeated_words():
    rng = random.Random(2)
    for _ in range(200):
        words = rng.choices("abc", k=rng.randint(0, 14))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        want = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(want)


def test_quality_keeps_prose_and_rejects_symbols(docs):
    found = quality.judge(docs).collect()
    assert len(found) == docs.count()
    kept = {r["doc_id"]: r["kept"] for r in found}
    clean = range(len(ODD), len(ODD) + 85)
    assert all(kept[i] for i in clean) and not any(kept[i] for i in range(len(ODD) + 85, len(ODD) + 88))
    assert not any(kept[i] for i in range(len(ODD)))
    assert quality.good_documents(docs).columns == docs.columns


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, i if i > 60 else i % 3) for i in range(203)] + [(5, 2), (None, None)]
    placed = sharding.assign(spark.createDataFrame(rows, "id long, hub long").fillna(-1, ["hub"])).collect()
    sizes = [sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(8)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1 and len(placed) == len(rows)
    for hub in range(3):  # each group is close to a whole shard
        assert len({r["shard"] for r in placed if r["id"] is not None and r["id"] <= 60 and r["id"] % 3 == hub}) <= 2


def test_page_text():
    weights = html.tag_weights(["<nav><a>x</a></nav><article><h1>t</h1><p>one two</p></article><footer>f</footer>"])
    page = """<html><head><title>No</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="ad">Buy</div>
    <article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree<script>var x="</p>";</script></p><form>Your name</form>
    <p>Four&nbsp; five</article><div id="comments"><p>Great page, thanks</p></div><footer>(c)</footer></body></html>"""
    assert html.main_text(page, weights) == "A & B\n\nOne two three\n\nFour five"
    assert [html.main_text(t, weights) for t in (None, "", "<p>", "<nav>a</nav>", "a < b")] == ["", "", "", "", "a < b"]


def test_page_text_keeps_links_and_lists():
    menu = "".join(f"<li><a href='/{i}'>x</a></li>" for i in range(9))
    weights = html.tag_weights([f"<nav><ul>{menu}</ul></nav><article><h1>t</h1><p>{'one two ' * 40}</p></article><footer>f</footer>"] * 50)
    links = "".join(f"<li><a href='/{i}'>Part {i}</a></li>" for i in range(5))
    inner = f"<h1>Title</h1><p><a href='/'>First</a> word</p><ul>{links}</ul><p>{'some text ' * 30}</p><ul>{links}</ul><p>{'more text ' * 20}</p><ol>{links}</ol><p>See <a href='/'>there</a></p>"
    parts = [f"Part {i}" for i in range(5)]
    want = ["Title", "First word", *parts, ("some text " * 30).strip(), *parts, ("more text " * 20).strip(), *parts, "See there"]
    for name in ("article", "div"):
        page = f"<body><nav><ul>{menu}</ul></nav><{name}>{inner}</{name}><footer>f</footer></body>"
        assert html.main_text(page, weights).split("\n\n") == want
    # without an element of its own, the text still ends with a whole block
    assert html.main_text(f"<body><nav>{menu}</nav><p>{'some text ' * 9} <a>here</a></p><footer>f</footer>", weights).endswith("text here")


def test_page_text_in_marked_elements():
    body = "<h1 class='article-header'>Title</h1><div class='share-price'>Up 3 percent</div><p data-id='ad'>Body text here</p>"
    want = "Title\n\nUp 3 percent\n\nBody text here"
    comments = "<div id='comments'><article class='comment'>Great page, thanks for all of this</article></div>"
    for wrapper in ("class='page has-sidebar'", "id='content-with-comments'", "class='page sidebar'", "role=search"):
        for name in ("article", "main"):
            page = f"<div {wrapper}><div class='ad'>Buy</div><{name}>{body}</{name}></div>{comments}"
            assert html.main_text(page, {"div ad": -6.0, "/div": -1.0}) == want
    assert html.main_text("<h2 class='header'>A short title</h2><p>Text of the page</p><div class='box share'>Tell all your friends</div>", {}) == "A short title\n\nText of the page"


def test_page_text_with_omitted_end_tags():
    pages = {
        "<p class=notice>Sign up<p>Body of the text<p>More": "Body of the text|More",
        "<p class=notice>Sign <b>up<h2>Title of it</h2>Body of the text": "Title of it|Body of the text",
        "<ul><li class=ad>Buy<li>One item<li>Two<ul><li class=ad>Buy<li>Deep</ul></ul>The end": "One item|Two|Deep|The end",
        "<dl><dt class=ad>Buy<dd>One thing<dt>Two things</dl>The end": "One thing|Two things|The end",
        "<table><tr class=ad><td>Buy<tr><td class=ad>Buy<td>One cell<th>Two cells</table>The end": "One cell Two cells|The end",
        "<table><tr><td class=ad><table><tr><td>Buy<tr><td>Buy</table>Buy<td>One cell</table>The end": "One cell|The end",
        "<ul><li class=ad>Buy<ol><li>Buy<li>Buy</ol>Buy<li>One item</ul>The end": "One item|The end",
    }
    for page, want in pages.items():
        assert html.main_text(f"<article>{page}</article>", {}) == want.replace("|", "\n\n")


def test_licences_on_held_out_notices():
    model, rng = licences.train([]), random.Random(99)
    notices = [(f, licences.variant(t, rng)) for f, ts in licences.TEMPLATES.items() for t in ts for _ in range(20)]
    right = sum((found := model.classify(n)) is not None and found[0] == f for f, n in notices)
    assert right / len(notices) > 0.8
    assert not any(model.classify(prose(rng, 12)) for _ in range(200)) and not any(map(model.classify, licences.ORDINARY))
    assert model.classify("Licensed under the Example Public License, version 9.")[0] == "unknown"


def test_wrapped_licence_notices_are_found_once():
    model, rng = licences.train([]), random.Random(8)
    whole = dict(zip(("Apache-2.0", "MIT", "GPL", "LGPL", "MPL-2.0"), (licences.WHOLE_NOTICES[i] for i in (0, 1, 3, 4, 6))))
    for (family, notice), width, mark in itertools.product(whole.items(), (70, 80), ("", "# ", " * ")):
        lines = [mark + line for line in textwrap.wrap(" ".join(notice.split()), width)]
        text = "\n".join([prose(rng, 9), *lines, prose(rng, 9)])
        assert [(first, end, found[0]) for first, end, found in model.notices(text)] == [(1, 1 + len(lines), family)]
    # worded unlike the known notices after the first line, and notices of one line beside each other
    said = "Licensed under the GNU LGPL version 2.1 or later, which\nlets the library be linked with software under any other license."
    assert [found[0] for _, _, found in model.notices(said)] == ["LGPL"]
    lines = ["Released under the MIT License", "Released under the MIT License.", "Licensed under CC BY 4.0.", prose(rng, 9), "Licensed under the Example Public License, version 9."]
    assert [(first, found[0]) for first, _, found in model.notices("\n".join(lines))] == [(0, "MIT"), (1, "MIT"), (2, "CC-BY"), (4, "unknown")]


def test_sketch_differences_equal_sets(spark):
    rng = random.Random(3)
    lines = [prose(rng, 3) for _ in range(400)]
    cases = [([], []), (lines[:5], lines[:5]), (lines[:5], []), (lines[:9], lines[3:12]), (lines[:200], lines[150:]), (lines[:3] * 2, lines[:2])]
    rows = [(i, "\n".join(a), "\n \n".join(b) or None) for i, (a, b) in enumerate(cases)]
    df = spark.createDataFrame(rows, "pair int, a string, b string")
    version = lambda c: F.struct(sketches.paragraph_digests(F.col(c)).alias("digests"), sketches.sketch(sketches.paragraph_digests(F.col(c))).alias("sketch"))
    found = {r["pair"]: r for r in sketches.differences(df.select("pair", version("a").alias("a"), version("b").alias("b"))).collect()}
    for i, (a, b) in enumerate(cases):
        a, b = set(a), set(b)
        assert (len(found[i]["only_a"]), len(found[i]["only_b"])) == (len(a - b), len(b - a))
        assert found[i]["likeness"] == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)


def test_near_fingerprints_are_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # crowded values are compared block by block
    rng = np.random.default_rng(4)
    centres = rng.integers(-(2**63), 2**63 - 1, 12)
    values = [int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 6), replace=False)) for c in centres for _ in range(30)]
    values = np.unique(np.array([v - (1 << 64) if v >= 1 << 63 else v for v in values], np.int64))
    near = {(a, b) for a, b in itertools.combinations(values.tolist(), 2) if bin((a ^ b) & (2**64 - 1)).count("1") <= 4}
    want = {v: v for v in values.tolist()}
    for _ in values:
        for a, b in near:
            want[a] = want[b] = min(want[a], want[b])
    found = {r["node"]: r["root"] for r in graph.components(simhash.links(spark.createDataFrame([(int(v),) for v in values], "simhash long"))).collect()}
    assert {v: found.get(v, v) for v in want} == want


def test_thresholds_find_every_near_pair():
    rng = np.random.default_rng(5)
    bits = simhash.bit_matrix(rng.integers(-(2**63), 2**63 - 1, 3000)).astype(float)
    for total in (10, 10**5, 10**8, 3 * 10**10):
        partitions = simhash.plan(total, bits.T @ bits * total / 3000, 4)
        for _ in range(500):
            apart = set(rng.choice(64, 4, replace=False).tolist())
            assert any(len(apart & set(part)) <= t for part, t in partitions)


def test_near_duplicates_keep_one(docs):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert all(found[i] == 20 for i in range(len(ODD) + 60, len(ODD) + 85))
    ids = sorted(r["doc_id"] for r in simhash.first_of_each(docs).where("doc_id is not null").collect())
    assert len(ids) == len(set(ids)) and 20 in ids and not set(range(len(ODD) + 60, len(ODD) + 85)) & set(ids)


def test_near_duplicates_keep_texts_without_own_id(spark):
    rng = random.Random(7)
    texts = [prose(rng, 80) for _ in range(12)]
    rows = [(None, t) for t in texts[:6]] + [(None, texts[0]), (None, texts[8])]  # no id; a copy of one, and of a document with an id
    rows += [(5, t) for t in texts[6:10]] + [(5, texts[6]), (7, texts[7]), (8, texts[10]), (9, texts[10])]  # an id for four texts
    kept = simhash.first_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, t) for t in texts[:6]] + [(5, t) for t in texts[6:10]] + [(8, texts[10])]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


def test_wavelet_matrix():
    rng = np.random.default_rng(6)
    for size in (1, 9, 3000):
        ids = rng.integers(0, 200, size).astype(np.uint32)
        matrix = tokenfiles.WaveletMatrix.build(ids, 8)
        assert (matrix.ids() == ids).all()
        for at in map(int, rng.integers(0, size, 50)):
            token, before = int(ids[at]), int((ids[:at] == ids[at]).sum())
            assert (matrix.access(at), matrix.rank(token, at), matrix.select(token, before)) == (token, before, at)


def test_token_files_round_trip(spark, docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    path = work_path(spark, "test-token-files")
    tokenfiles.write_shards(docs, path, vocabulary("byte_bpe_50k.json"), shard_tokens=500)
    rows = sorted(tokenfiles.read_documents(spark, path).collect(), key=lambda r: r["start"])
    given = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for r, (doc_id, text) in zip(rows, given, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r["doc_id"], r["start"], r["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix(docs).collect()
    sizes = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        part = sizes.setdefault((r["source_size"], r["target"]), [0, 0])
        part[0] += r["size"]
        part[1] += r["taken"]
    assert sum(t for _, t in sizes) == pytest.approx(1.5 * sum(s for s, _ in sizes))
    assert all(size == s and abs(taken - t) <= 1 for (s, t), (size, taken) in sizes.items())
    assert sorted(map(str, mixing.mix(docs.repartition(5)).collect())) == sorted(map(str, rows))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_empty_tables(spark, docs):
    none = docs.where("false")
    word = vocabulary("word_bpe_49k.json")
    for step in (quality.good_documents, simhash.first_of_each, mixing.mixed_documents, lambda d: bpe.encode(d, word)):
        assert step(none).count() == 0
    assert sharding.assign(none.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hub"))).count() == 0


def test_whole_pipeline(spark, docs, tmp_path):
    import corpus_pipeline

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "lang", "source", "tokens", "n_tokens"} <= set(found.columns)
    assert 0 < found.count() <= 2 * docs.count()
