"""Pipeline stages leave a caller's own columns alone, whatever they are called; all texts are made up."""

import random

import corpus_pipeline

NAMES = ["_id", "_key", "_times", "_row", "key", "key_", "row", "ROW_KEY", "times", "place", "range", "simhash", "root", "component_id", "kept", "size", "taken"]


def test_stages_keep_all_columns(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=80)), "en", "ab"[i % 2], *(f"{n} {i}" for n in NAMES)) for i in range(60)]
    schema = ", ".join(["doc_id long, text string, lang string, source string", *(f"`{n}` string" for n in NAMES)])
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", *NAMES]
        found = docs.collect()
        assert found and all(r[n] == f"{n} {r['doc_id']}" for r in found for n in NAMES)
