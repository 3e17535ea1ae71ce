"""Substring dedup: cut passages that an earlier document already has.

The documents form a de Bruijn graph whose edges are all runs of ``span``
words.  An edge is a copy if a document with a smaller ``doc_id`` has it too.
To find that without a row for every edge, the graph is compacted:

1. Consecutive edges that have the same smallest run of ``ANCHOR`` words
   form one path.  Equal edges always lie in paths with equal anchors.
2. A join per anchor tells which anchors several documents have.  If such an
   anchor's path reads alike wherever it occurs, it does not branch, and all
   of its edges have the same sources as the path.
3. Only paths that branch are taken apart into single edges, which are
   joined in turn.

Every path and edge keeps its first source's ``doc_id``; a document is cut
only where that source comes before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import NOT_SPACE, RunHashes, Words, blocks, find_words, joined, word_hashes
from .storage import stored

ANCHOR = 10
_STEP, _OTHER_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_LOW = np.uint64(0xFFFFFFFF)


class Edges:
    """All runs of ``span`` words in some texts, with the anchor of each.

    ``at`` holds the first word of each edge, ``text`` its text and
    ``anchor`` the hash of its anchor.
    """

    def __init__(self, words: Words, span: int):
        self.span, hashes = span, word_hashes(words)
        self.runs, self.hashes = RunHashes(hashes, _STEP), hashes
        short = min(ANCHOR, span)
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        n = max(len(hashes) - span + 1, 0)
        self.at = np.flatnonzero(text[:n] == text[len(text) - n:])
        self.text = text[self.at]
        anchors = self.runs.of(np.arange(max(len(hashes) - short + 1, 0)), short)
        # The last of the smallest anchors: only the edge's own words decide which one that is.
        least = anchors & ~_LOW | _LOW - np.arange(len(anchors), dtype=np.uint64)
        width, reach = span - short + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:len(least) - step], least[step:])
            reach += step
        self.place = (_LOW - (least[self.at] & _LOW)).astype(np.int64)
        self.anchor = anchors[self.place]

    def paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, anchor and hash of each path."""
        new = np.flatnonzero(np.concatenate([[True], self.place[1:] != self.place[:-1]])) if len(self.at) else np.zeros(0, np.int64)
        last = np.append(new[1:], len(self.at))[:len(new)] - 1
        whole = self.runs.of(self.at[new], self.at[last] - self.at[new] + self.span)
        return self.text[new], self.anchor[new], whole + (self.place - self.at)[new].astype(np.uint64)

    def keys(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the chosen edges."""
        other = RunHashes(self.hashes ^ np.uint64(_OTHER_STEP), _OTHER_STEP)
        return self.runs.of(self.at[which], self.span), other.of(self.at[which], self.span)

    def among(self, own: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
        """Which values ``own`` of the edges are in the list of the edge's text."""
        found, bounds = np.zeros(len(own), bool), np.searchsorted(self.text, np.arange(len(lists) + 1))
        for i, wanted in enumerate(lists):
            if len(wanted):
                found[bounds[i]:bounds[i + 1]] = np.isin(own[bounds[i]:bounds[i + 1]], wanted)
        return found


def _rows(doc_ids: pa.Array, text: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Distinct rows of a text's ``doc_id`` and some hashes."""
    order = np.lexsort((*columns[::-1], text))
    sorted_ = [c[order] for c in (text, *columns)]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in sorted_:
        new[1:] |= c[1:] != c[:-1]
    return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(sorted_[0][new])), *[pa.array(c[new].view(np.int64)) for c in sorted_[1:]]],
                                      ["doc_id", "a", "b"])


def _paths(span: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                yield _rows(batch.column("doc_id").slice(a, b - a), *Edges(find_words(data, offsets, NOT_SPACE), span).paths())

    return find


def _lists(column: pa.Array) -> list[np.ndarray]:
    return [np.array(x or [], np.int64).view(np.uint64) for x in column.to_pylist()]


def _open_edges(span: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                edges = Edges(find_words(data, offsets, NOT_SPACE), span)
                which = np.flatnonzero(edges.among(edges.anchor, _lists(batch.column("branching").slice(a, b - a))))
                yield _rows(batch.column("doc_id").slice(a, b - a), edges.text[which], *edges.keys(which))

    return find


def _cut(span: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                words = find_words(data, offsets, NOT_SPACE)
                copied = np.zeros(len(words.start) + 1, np.int64)
                paths, singles = (_lists(batch.column(c).slice(a, b - a)) for c in ("paths", "edges"))
                if any(map(len, paths)) or any(map(len, singles)):
                    edges = Edges(words, span)
                    found = edges.among(edges.anchor, paths)
                    if any(map(len, singles)):
                        found |= edges.among(edges.keys(np.arange(len(edges.at)))[0], singles)
                    copied[edges.at[found]] += 1
                    copied[edges.at[found] + span] -= 1
                removed = np.cumsum(copied)[:-1] > 0
                text, bounds = joined(words, ~removed)
                kept = [text[i:max(i, j - 1)].tobytes() for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                total = np.concatenate([[0], np.cumsum(removed)])[words.first]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(a, b - a), pa.array(np.diff(words.first)), pa.array(np.diff(total)),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return cut


def _from_earlier(rows: DataFrame, keys: list[str], more: list) -> DataFrame:
    """Add the first source of each key that several documents have; other rows are left out."""
    found = rows.groupBy(*keys).agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("_last"), *more)
    return rows.join(found.filter("source < _last").drop("_last"), keys)


def cut_repeats(docs: DataFrame, span: int) -> DataFrame:
    """Each document without the words of any run of ``span`` words that an earlier document has too.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and
    ``kept``, the words left, joined by single spaces.  Earlier means a
    smaller ``doc_id``; rows of the same one do not cut each other, and a
    document without one neither cuts nor is cut.  A NULL text has no words.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    rows = "doc_id bigint, a bigint, b bigint"
    paths = stored(docs.filter("doc_id is not null").mapInArrow(_paths(span), rows), "repeat_paths")
    shared = _from_earlier(paths, ["a"], [(F.min("b") != F.max("b")).alias("branches")]).filter("branches or source < doc_id")
    marks = stored(shared.groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("branches"), F.col("a"))).alias("paths"),
        F.collect_set(F.when(F.col("branches"), F.col("a"))).alias("branching")), "repeat_marks")
    open_ = docs.join(marks.filter(F.size("branching") > 0).select("doc_id", "branching"), "doc_id")
    edges = stored(open_.mapInArrow(_open_edges(span), rows), "repeat_edges")
    singles = _from_earlier(edges, ["a", "b"], []).filter("source < doc_id").groupBy("doc_id").agg(F.collect_set("a").alias("edges"))
    found = marks.select("doc_id", "paths").join(singles, "doc_id", "left")
    return docs.join(found, "doc_id", "left").select("doc_id", "text", "paths", "edges").mapInArrow(
        _cut(span), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")
