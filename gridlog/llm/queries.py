"""The text operators applied to the tables of a data folder, as functions of (spark, data_dir).

Vocabulary files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlog.llm import alignment, bpe, html, licences, mixing, personal, quality, sharding, simhash, tokenfiles
from gridlog.llm.common import read, stored
from gridlog.session import work_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every text's ids and of the text decoded from them."""
    file = vocabulary(WORD_VOCABULARY)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    encoded = bpe.encode(docs, file).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "tokens")
    decoded = bpe.decode(encoded, file, drop_tokens=True)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = quality.judge(read(spark, data_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept", "distance")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards whose document counts differ by one at most, with equal texts kept together."""
    docs = read(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("hub"))
    facts = stored(facts, "shard-documents")
    # the id carries what is reported of the document
    placed = sharding.assign(facts.select(F.struct("doc_id", "size", "text_crc32").alias("id"), "hub"))
    return placed.select("id.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' ids as wavelet-matrix shards and reads every document back."""
    path = work_path(spark, "token-files")
    tokenfiles.write_shards(read(spark, data_dir, "documents"), path, vocabulary(BYTE_VOCABULARY))
    return tokenfiles.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.mix(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    found = html.extract(pages, html.learn_weights(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.scan(read(spark, data_dir, "documents").select("doc_id", "text"), licences.train([]))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' ids line up in every text, and how usual the links between them are."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = alignment.linked(docs, vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_VOCABULARY))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text: counts and digest of what stands in plain sight, and all spans."""
    found = personal.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("personal", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal.KINDS),
        F.sha2(personal.as_text(plain), 256).alias("base_sha256"),
        personal.as_text(F.col("personal")).alias("spans"),
    )
