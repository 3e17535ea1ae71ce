"""Importance resampling: draw the documents that look most like a target text collection.

Runs of words are features and each feature falls into one of a fixed number
of buckets by its CRC-32.  A bucket that is more common in the target than in
the documents has a positive gain.  A document's weight is the sum of its
features' gains; Gumbel noise, which only the seed and the ``doc_id`` decide,
turns taking the highest scores into drawing without replacement in
proportion to exp(weight / 1000).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .crc_spans import crc32_spans
from .spans import blocks, find_words, joined
from .storage import stored

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def feature_hashes(data: np.ndarray, offsets: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of all runs of 1 to ``longest`` words of each text, with each run's text and the texts' words.

    Letters A-Z count as lower case; words are runs of ASCII letters, digits
    and other characters beyond ASCII; a run's words are joined by one space.
    """
    words = find_words(_LOWER[data], offsets, _IN_WORD)
    n_words = np.diff(words.first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    hashes, owner = [crc32_spans(words.data, words.start, words.end)], [text]
    if longest > 1 and len(text):
        length = words.end - words.start
        together, _ = joined(words)
        end = np.cumsum(length + 1) - 1
        for n in range(2, longest + 1):
            whole = np.flatnonzero(text[n - 1:] == text[:len(text) - n + 1])
            hashes.append(crc32_spans(together, (end - length)[whole], end[whole + n - 1]))
            owner.append(text[whole])
    return np.concatenate(hashes), np.concatenate(owner), n_words


def _bucketed(buckets: int, longest: int):
    kind = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                hashes, owner, n_words = feature_hashes(data, offsets, longest)
                found = (hashes % np.uint32(buckets)).astype(kind)[np.argsort(owner, kind="stable")]
                ends = np.cumsum(np.bincount(owner, minlength=b - a)) * kind.itemsize
                packed = pa.Array.from_buffers(pa.large_binary(), b - a, [
                    None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64).tobytes()), pa.py_buffer(found.tobytes())])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(n_words), packed.cast(pa.binary())],
                                                 ["doc_id", "n_words", "buckets"])

    return rows, kind


def text_buckets(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """Each text's number of words and the buckets of all its features, as packed little-endian integers."""
    rows, _ = _bucketed(buckets, longest)
    return texts.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, "doc_id bigint, n_words bigint, buckets binary")


def bucket_counts(packed: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; each task sends one row a bucket at most."""
    kind = _bucketed(buckets, 1)[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, _ in blocks(batch.column("buckets")):
                total += np.bincount(data.view(kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in packed.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weights(packed: DataFrame, gains: np.ndarray) -> DataFrame:
    kind = _bucketed(len(gains), 1)[1]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("buckets")):
                bounds = offsets // kind.itemsize
                total = np.concatenate([[0], np.cumsum(gains[data.view(kind)])])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(a, b - a), batch.column("n_words").slice(a, b - a), pa.array(np.diff(bounds)),
                    pa.array(total[bounds[1:]] - total[bounds[:-1]])], ["doc_id", "n_words", "n_features", "weight"])

    return packed.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel draw, rounded down; the seed and the id decide it."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int, *, min_words: int, seed: int, buckets: int = 10_000,
             longest: int = 1) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like ``target`` first.

    Returns every document's ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which is NULL where it was not drawn.  A NULL text
    has no words; ties in score go to the smaller ``doc_id``, a NULL one
    first; repeated ids stay rows of their own.  Only one count a bucket
    reaches the driver.
    """
    packed = stored(text_buckets(docs, buckets, longest), "resampling_buckets")
    target = text_buckets(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), buckets, longest)
    gains = bucket_gains(bucket_counts(packed, buckets), bucket_counts(target, buckets))
    scored = stored(_weights(packed, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "resampling_scores")
    eligible = F.col("n_words") >= min_words
    drawn = scored.filter(eligible).count() * percent // 100
    # Numbered by ranges of the wanted order: a row's rank is its place in its range after all rows of earlier ranges.
    order = [F.desc("_in"), F.desc("score"), F.asc_nulls_first("doc_id")]
    ranged = stored(scored.withColumn("_in", eligible).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "resampling_ranges")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).select(
        "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    # One row a range, however many documents there are.
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return ranged.withColumn("_part", part).join(F.broadcast(parts), "_part").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("_in") & (rank <= drawn), rank).alias("rank"))
