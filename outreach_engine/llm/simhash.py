"""SimHash near-duplicates by a binary trie self-join.

Documents get a 64-bit fingerprint from their word shingles.  Fingerprints
within ``max_bits`` differing bits are found by walking pairs of trie nodes
together: a pair carries the differing bits so far and is dropped once they
exceed the budget.

To spread the walk over tasks, the 64 bits are cut into ``max_bits`` + 1
blocks.  Two fingerprints within the budget agree on at least one block, so
each block's value names a trie that can be walked on its own.  A crowded
trie is cut once more in the same way by its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from .components import connected_components
from .storage import stored

SEED = 42
CROWDED = 20_000
_PAIRS_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    A bit is set if it is set in over half of the shingles' hashes.  A text
    shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle_words + 1, 1)
    starts, ends = starts[:n], ends[-n:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, 100_000):
        spans = zip(starts[at:at + 100_000].tolist(), ends[at:at + 100_000].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` as a signed 64-bit column."""
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same smallest root (in place)."""
    while len(a):
        ra, rb = root[a], root[b]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            higher = root[root]
            if np.array_equal(higher, root):
                break
            root[:] = higher
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def trie_links(group: np.ndarray, bits: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (i, j) that join all rows of a group within ``budget`` differing bits of each other.

    ``group`` and ``bits`` are sorted together.  A trie node is a range of
    rows with a common prefix.  Pairs of nodes descend a bit at a time; two
    single rows are compared at once, and pairs already joined are left out,
    so a dense cluster gives one link per row rather than all its pairs.
    """
    n = len(bits)
    root = np.arange(n)
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if n else np.zeros(0, np.int64)
    last = np.append(first[1:], n)[:len(first)]
    stack = [(0, first, last, first, last, np.zeros(len(first), np.int64))]
    while stack:
        depth, a0, a1, b0, b1, errors = stack.pop()
        if len(a0) > _PAIRS_AT_ONCE:
            half = len(a0) // 2
            stack += [(depth, a0[:half], a1[:half], b0[:half], b1[:half], errors[:half]),
                      (depth, a0[half:], a1[half:], b0[half:], b1[half:], errors[half:])]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        near = np.bitwise_count(bits[i] ^ bits[j]) <= budget
        _join_roots(root, i[near & (i != j)], j[near & (i != j)])
        keep = ~single
        if depth == 64:
            # Equal prefixes of 64 bits: all rows of both nodes are within the budget.
            for x0, x1, y0 in zip(a0[keep], a1[keep], b0[keep], strict=True):
                _join_roots(root, np.arange(x0, x1), np.full(x1 - x0, y0))
            continue
        a0, a1, b0, b1, errors = a0[keep], a1[keep], b0[keep], b1[keep], errors[keep]
        # A pair is done if all rows of both nodes have one root already.
        changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        apart = (changes[a1 - 1] != changes[a0]) | (changes[b1 - 1] != changes[b0]) | (root[a0] != root[b0])
        a0, a1, b0, b1, errors = a0[apart], a1[apart], b0[apart], b1[apart], errors[apart]
        if not len(a0):
            continue
        am, bm = _split(bits, a0, a1, depth), _split(bits, b0, b1, depth)
        same = a0 == b0
        children = [(a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1),
                    (am[~same], a1[~same], b0[~same], bm[~same], errors[~same] + 1)]
        a0, a1, b0, b1, errors = (np.concatenate(c) for c in zip(*children, strict=True))
        alive = (a1 > a0) & (b1 > b0) & (errors <= budget)
        stack.append((depth + 1, a0[alive], a1[alive], b0[alive], b1[alive], errors[alive]))
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _split(bits: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
    """Where each node's rows with the next bit set begin (binary search in all nodes at once)."""
    lo, hi, shift = lo.copy(), hi.copy(), np.uint64(63 - depth)
    while True:
        open_ = lo < hi
        if not open_.any():
            return lo
        mid = (lo + hi) // 2
        one = (bits[np.minimum(mid, len(bits) - 1)] >> shift & np.uint64(1)).astype(bool)
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)


def _walk(budget: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def walk(group: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            i, j = trie_links(group, bits, budget)
            return pa.RecordBatch.from_arrays([pa.array(bits[i].view(np.int64)), pa.array(bits[j].view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append((batch.column("_trie").to_numpy(), batch.column("_bits").to_numpy().view(np.uint64)))
            if sum(len(g) for g, _ in held) >= 200_000:
                group, bits = (np.concatenate(x) for x in zip(*held, strict=True))
                whole = int(np.searchsorted(group, group[-1]))  # the last group may go on
                if whole:
                    yield walk(group[:whole], bits[:whole])
                held = [(group[whole:], bits[whole:])]
        if held:
            yield walk(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return links


def _blocks(bits: Column, max_bits: int, mask: int = (1 << 64) - 1) -> list[tuple[int, Column]]:
    """The set bits of ``mask`` cut into ``max_bits`` + 1 blocks: each block's mask and value."""
    places = [i for i in range(64) if mask >> i & 1]
    out = []
    for k in range(max_bits + 1):
        own = sum(1 << i for i in places[k * len(places) // (max_bits + 1):(k + 1) * len(places) // (max_bits + 1)])
        out.append((own, bits.bitwiseAND(F.lit(own - (1 << 64) if own >> 63 else own))))
    return out


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all values of ``bits`` within ``max_bits`` of each other."""
    bits = F.col("_bits")
    rows = distinct.select(F.col("bits").alias("_bits"))
    first = _blocks(bits, max_bits)
    tries = rows.select(bits, F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), value.alias("value")) for i, (_, value) in enumerate(first)])).alias("t")).select(
            bits, "t.block", F.xxhash64("t.block", "t.value").alias("_trie"))
    crowded = tries.groupBy("_trie").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWDED).select(
        "_trie", F.lit(True).alias("crowded"))
    second = F.element_at(F.array(*[
        F.array(*[F.xxhash64("_trie", F.lit(k), value) for k, (_, value) in enumerate(_blocks(bits, max_bits, ~own & (1 << 64) - 1))])
        for own, _ in first]), F.col("block") + 1)
    spread = tries.join(crowded, "_trie", "left").select(
        bits, F.explode(F.when(F.col("crowded"), second).otherwise(F.array("_trie"))).alias("_trie"))
    walked = spread.repartition("_trie").sortWithinPartitions("_trie", F.shiftrightunsigned(bits, 1), bits)
    return walked.select("_trie", "_bits").mapInArrow(_walk(max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Each document's ``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` it is linked to.

    Links run through any number of fingerprints within ``max_bits`` of the
    next.  Equal fingerprints are joined first, so copies cost one row each.
    NULL and blank texts all have fingerprint 0 and are linked like others; a
    NULL ``doc_id`` is passed over when the smallest is chosen.
    """
    marked = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("bits")), "simhash")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct, max_bits))
    linked = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    components = linked.join(smallest, "root").select("bits", "component_id")
    return marked.join(components, "bits").select("doc_id", "bits", "component_id")
