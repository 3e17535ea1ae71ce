"""The operators of this package applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import gru, html_text, packing, pieces, repeated_spans, repetition, resampling, secrets, sharding, simhash, storage, token_files, tokens

SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 24
SHINGLE_WORDS, MAX_BITS = 3, 3


def _unsigned_crc(ids: str):
    return F.crc32(ids).cast("long").alias("ids_crc32")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens: one row per piece with its place."""
    cut = packing.token_pieces(storage.documents(spark, tables_dir), SEQUENCE_TOKENS, end_id=END_ID)
    packed = packing.pack(cut.select("doc_id", "piece", "start", "length", _unsigned_crc("ids")), SEQUENCE_TOKENS)
    return packed.withColumn("length", F.col("length").cast("long"))


def pack_kept(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as training sequences of at most 1024 tokens: one row per sequence with its ids.

    The ids are written once, in two bytes each where the vocabulary allows, and only lengths
    are packed; then each piece's ids join its place.
    """
    cut = packing.token_pieces(docs, SEQUENCE_TOKENS, end_id=END_ID, max_words=80_000, short_ids=True, keep_words=False)
    pieces = storage.stored(cut.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    places = packing.pack(pieces.select("_piece", "length"), SEQUENCE_TOKENS).drop("length")
    return packing.sequences(pieces.join(places, "_piece"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, by a slot map rebalanced once."""
    docs = storage.documents(spark, tables_dir)
    text = F.coalesce("text", F.lit(""))
    records = storage.stored(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        sharding.slot_of("doc_id", "text").alias("virtual_slot")), "sharding")
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    first = sharding.first_map(spark, SHARDS)
    versions = storage.stored(first.unionByName(sharding.rebalanced(first, loads, SHARDS)), "slot_map")
    newest = versions.filter(F.col("version") == 1).select("virtual_slot", "shard")
    placed = sharding.assign(records, newest, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page, laid out."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return pages.select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a network trained on four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return gru.score_documents(storage.documents(spark, tables_dir), held_out)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its group of near copies."""
    found = simhash.near_duplicates(storage.documents(spark, tables_dir), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    measured = storage.documents(spark, tables_dir).select("doc_id", repetition.measures(F.col("text")).alias("m"))
    m = F.col("m")
    return measured.select("doc_id", *[f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                           repetition.fails_basics(m).alias("base_failed"), repetition.keeps(m).alias("kept"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; long random strings count unless many sources use them independently."""
    docs = storage.documents(spark, tables_dir).select("doc_id", "source", "text")
    found = secrets.find_secrets(docs, F.col("source"), keep_text=False)
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    fixed = secrets.spans_text(F.filter(spans, lambda s: s["kind"] < 3))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(fixed, 256).alias("base_sha256"), secrets.spans_text(spans).alias("spans"), "n_examples")


def piece_ids(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with proof that they decode to it."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(storage.documents(spark, tables_dir), model_file)


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as token files and list what the files hold."""
    found = token_files.token_file_index(storage.documents(spark, tables_dir), end_id=END_ID)
    return found.select("doc_id", "start", "n_tokens", _unsigned_crc("ids"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents with 20 words or more, drawn by their likeness to the benchmark's texts."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return resampling.resample(storage.documents(spark, tables_dir), benchmark, 10, min_words=20, seed=2024)


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier one has."""
    return repeated_spans.cut_repeats(storage.documents(spark, tables_dir), 50).drop("kept")


def _renamed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with neutral names for all columns but ``used``, so that working columns meet none of the table's."""
    return docs.toDF(*[c if c in used else f"_in_{i}" for i, c in enumerate(docs.columns)])


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without too much repetition; a NULL text has no words and so goes."""
    rows = _renamed(docs, "text")
    return rows.withColumn("m", repetition.measures(F.col("text"))).filter(repetition.keeps(F.col("m"))).select(rows.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the first in the table.

    Rows are told apart by their place, so repeated or missing ids lose none.
    """
    rows = storage.stored(_renamed(docs, "text").withColumn("place", F.monotonically_increasing_id()), "numbered")
    found = simhash.near_duplicates(rows.select(F.col("place").alias("doc_id"), "text"), SHINGLE_WORDS, MAX_BITS)
    kept = found.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("place"))
    return rows.join(kept, "place", "left_semi").drop("place").toDF(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets cut out and ``n_chars`` counted anew; a NULL text stays NULL."""
    rows = _renamed(docs, "text", "source", "n_chars")
    found = secrets.find_secrets(rows, F.col("source"))
    text = F.when(F.size("spans") > 0, secrets.redacted("text", "spans")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(rows.columns).toDF(*docs.columns)
