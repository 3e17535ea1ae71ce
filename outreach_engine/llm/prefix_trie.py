"""What conversations have in common: the trie of their shared openings.

Every distinct sequence of first turns is a node.  Equal conversations are
counted first, so copies cost one sequence.  Sequences are dealt to tasks by
their opening; an opening that too many sequences share is dealt by longer
ones.  Each task packs its part of the trie into a double array over dense
turn ids and reads each node's counts off it.  The nodes above the dealt
openings stand in several parts; their counts are sums and are added up at the end.

Turns travel as hashes, never as text.  A node is known by two 64-bit hashes
of its turns, so different openings do not meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

_STEPS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
_NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, a bigint, b bigint, shared boolean")
_BLOCK_ROWS = 100_000


class DoubleArray:
    """A trie in two arrays: child ``code`` of state ``s`` is state ``base[s] + code`` if ``check`` of that is ``s``."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -2)  # state 0 is the root; -1 marks a free place
        self.low, self.end = 0, 1  # few places before ``low`` are free, all from ``end`` on

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])

    def _free(self) -> list[int]:
        """Some of the first free places, then the end, where everything fits."""
        while True:
            found = self.low + np.flatnonzero(self.check[self.low:self.low + 8192] == -1)[:16]
            if len(found) == 16 or self.low + 8192 >= self.end:
                return [*found.tolist(), self.end]
            self.low += 4096

    def add(self, state: np.ndarray, code: np.ndarray) -> None:
        """Give states without children the children ``code``; the pairs are distinct and sorted."""
        first = np.flatnonzero(np.concatenate([[True], state[1:] != state[:-1]]))
        count = np.diff(np.append(first, len(state)))
        for at, n in zip(first[count > 1].tolist(), count[count > 1].tolist(), strict=True):
            own, codes = state[at], code[at:at + n]
            for free in self._free():
                base = free - int(codes[0])
                self._reserve(base + int(codes[-1]) + 1)
                if (self.check[base + codes] == -1).all():
                    break
            self.end = max(self.end, base + int(codes[-1]) + 1)
            self.base[own] = base
            self.check[base + codes] = own
        # A single child fits into any free place.
        own, codes = state[first[count == 1]], code[first[count == 1]]
        free = np.flatnonzero(self.check == -1)[:len(own)]
        if len(free) < len(own):
            self._reserve(len(self.check) + len(own))
            free = np.flatnonzero(self.check == -1)[:len(own)]
        self.end = max(self.end, int(free.max(initial=0)) + 1)
        self.base[own] = free - codes
        self.check[free] = own

    def step(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The children ``code`` of the states; -1 where there is none."""
        child = self.base[state] + code
        known = (child >= 0) & (child < len(self.check))
        return np.where(known & (self.check[np.where(known, child, 0)] == state), child, -1)


def trie_nodes(conv_id, depth, turn, size, weight, a, b, first, top: int) -> dict[str, np.ndarray]:
    """The nodes of whole sequences, each given by its rows in order.

    ``first`` is -1 or, for a node that other tasks also have, its smallest
    conversation overall; the task that holds that conversation counts the
    node itself.  ``top`` is the smallest conversation of all.
    """
    # Turns are numbered as they come up under one parent after the other, so siblings lie close together.
    above = np.where(depth == 1, 0, np.roll(a, 1))
    order = np.lexsort((turn, above, depth))
    _, seen, code = np.unique(turn[order], return_index=True, return_inverse=True)
    code = np.argsort(np.argsort(seen))[code][np.argsort(order)]
    trie, state = DoubleArray(), np.zeros(len(depth), np.int64)
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    for rows in levels:
        parent = np.where(depth[rows] == 1, 0, state[rows - 1])
        order = np.lexsort((code[rows], parent))
        p, c = parent[order], code[rows][order]
        new = np.concatenate([[True], (p[1:] != p[:-1]) | (c[1:] != c[:-1])])
        trie.add(p[new], c[new])
        state[rows] = trie.step(parent, code[rows])
    n, parent = len(trie.check), trie.check
    smallest, members = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
    np.minimum.at(smallest, state, conv_id)
    np.add.at(members, state, weight)
    members[0] = weight[depth == 1].sum()
    row = np.full(n, -1)
    row[state] = np.arange(len(state))
    nodes = np.flatnonzero(row >= 0)
    shared, counted = np.zeros(n, bool), np.zeros(n, bool)
    shared[nodes] = first[row[nodes]] != -1
    shared[0] = True
    counted[nodes] = ~shared[nodes] | (smallest[nodes] == first[row[nodes]])
    smallest[nodes] = np.where(shared[nodes], first[row[nodes]], smallest[nodes])
    smallest[0] = top
    children = np.zeros(n, np.int64)
    np.add.at(children, parent[nodes], counted[nodes])
    leaves = np.zeros(n, np.int64)
    leaves[nodes] = ~shared[nodes] & (children[nodes] == 0)
    saved = np.zeros(n, np.int64)
    saved[nodes] = (members[nodes] - counted[nodes]) * size[row[nodes]]
    for rows in reversed(levels):  # sums over subtrees, from the deepest nodes up
        level = np.unique(state[rows])
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    nodes = np.concatenate([[0], nodes])
    inner = nodes[1:]
    return {"conv_id": smallest[nodes], "depth": np.concatenate([[0], depth[row[inner]]]),
            "parent_conv_id": np.concatenate([[-1], smallest[parent[inner]]]), "n_convs": members[nodes], "n_children": children[nodes],
            "n_leaves": leaves[nodes], "saved_tokens": saved[nodes], "a": np.concatenate([[0], a[row[inner]]]),
            "b": np.concatenate([[0], b[row[inner]]]), "shared": shared[nodes]}


def _in_blocks(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that never split a value of ``key``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= _BLOCK_ROWS:
            table = pa.Table.from_batches(held)
            values = table.column(key).to_numpy()
            whole = int(np.flatnonzero(values != values[-1])[-1]) + 1 if values[0] != values[-1] else 0
            if whole:
                yield table.slice(0, whole)
            held, size = table.slice(whole).to_batches(), len(table) - whole
    if size:
        yield pa.Table.from_batches(held)


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each conversation's turns and hash all its openings; only running values are kept."""
    last, depth, sums = None, 0, [np.uint64(0), np.uint64(0)]
    for batch in batches:
        if not len(batch):
            continue
        conv, turns = batch.column("conv_id").to_numpy(), [batch.column(c).to_numpy().view(np.uint64) for c in ("x", "y")]
        new = np.concatenate([[conv[0] != last], conv[1:] != conv[:-1]])
        start = np.flatnonzero(np.concatenate([[True], new[1:]]))
        length = np.diff(np.append(start, len(conv)))
        at = np.arange(len(conv)) - np.repeat(start, length)
        if not new[0]:
            at[:length[0]] += depth
        keys = []
        for i, (turn, step) in enumerate(zip(turns, _STEPS, strict=True)):
            powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(int(at.max()), step))])
            total = np.cumsum(turn * powers[at], dtype=np.uint64)
            before = np.concatenate([[np.uint64(0)], total])[start]
            if not new[0]:
                before[0] -= sums[i]
            keys.append(total - np.repeat(before, length))
            sums[i] = keys[-1][-1]
        last, depth = conv[-1], int(at[-1]) + 1
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(at + 1), batch.column("x"), batch.column("size"),
                                          *[pa.array(k.view(np.int64)) for k in keys]], ["conv_id", "depth", "turn", "size", "a", "b"])


def _id_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of the same ending as comma-joined texts."""
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in ("a", "b", "conv_id")]
        cut = np.flatnonzero((rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])) + 1 if len(batch) else []
        bounds = [0, *cut, len(batch)] if len(batch) else []
        out = [(int(rows[0][i]), int(rows[1][i]), int(rows[2][i]), ",".join(map(str, rows[2][i:j].tolist()))) for i, j in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "first", "ids"), r, strict=True)) for r in out], schema=pa.schema(
            [("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the texts of each ending in order, one text in memory at a time."""
    key, digest = None, None
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for a, b, ids in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "ids")], strict=True):
            if key == (a, b):
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d, strict=True)) for d in done], schema=schema)
    if key:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, digest.hexdigest()), strict=True))], schema=schema)


def _parts(top: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _in_blocks(batches, "shard"):
            columns = [table.column(c).to_numpy() for c in ("conv_id", "depth", "turn", "size", "weight", "a", "b", "first")]
            yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in trie_nodes(*columns, top).items()})

    return build


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, crowded: int | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, a NULL one first; equal ones follow
    by their content.  A NULL role or text is empty.  Rows without a
    ``conv_id`` belong to no conversation.  ``conversations`` (conv_id) may
    name more conversations, which have no turns.  An opening that more than
    ``crowded`` different conversations share is dealt to several tasks (by
    default a task's fair share).

    Returns ``conv_id`` (the smallest with this opening), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that storing shared turns once saves in the
    subtree) and ``ends_sha256`` of the ids of conversations that end there.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"),
        F.length(text).cast("bigint").alias("size"))
    rows = stored(hashed.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "x", "y").mapInArrow(
        _openings, "conv_id bigint, depth bigint, turn bigint, size bigint, a bigint, b bigint"), "openings")
    ends = rows.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("_end")).select("conv_id", "_end.*")
    if conversations is not None:
        without = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(without.select("conv_id", F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")))
    ends = stored(ends, "openings_ends")
    equal = stored(ends.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")), "openings_equal")
    count = equal.agg(F.min("conv_id").alias("top"), F.count(F.lit(1)).alias("n"), F.sum("weight").alias("all")).first()
    if count["n"] == 0:
        return spark.createDataFrame([], "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
                                         "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
    crowded = crowded or max(100, count["n"] // int(spark.conf.get("spark.sql.shuffle.partitions")))
    sequences = stored(rows.join(equal.select("conv_id", "weight"), "conv_id"), "openings_distinct")
    busy = sequences.groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n"), F.min("conv_id").alias("first")).filter(F.col("_n") > crowded)
    marked = sequences.join(busy.drop("_n"), ["a", "b"], "left")
    dealt = marked.groupBy("conv_id").agg(
        F.min_by(F.xxhash64("a", "b"), F.when(F.col("first").isNull(), F.col("depth"))).alias("_free"),
        F.max_by(F.xxhash64("a", "b"), "depth").alias("_last")).select("conv_id", F.coalesce("_free", "_last").alias("shard"))
    parts = marked.withColumn("first", F.coalesce("first", F.lit(-1))).join(dealt, "conv_id").repartition("shard").sortWithinPartitions(
        "shard", "conv_id", "depth").mapInArrow(_parts(count["top"]), _NODE)
    nodes = stored(parts, "openings_nodes")
    root = spark.createDataFrame([(count["top"], 0, -1, 0, 0, 0, 0, 0, 0, True)], _NODE)
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    keys = ["conv_id", "depth", "parent_conv_id", "a", "b"]
    merged = nodes.filter("shared").unionByName(root).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    inner = F.col("depth") > 0
    merged = merged.withColumn("n_convs", F.when(inner, F.col("n_convs")).otherwise(F.lit(count["all"]))).withColumn(
        "n_leaves", F.when(inner, F.col("n_leaves")).otherwise(F.greatest("n_leaves", F.lit(1))))
    listed = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _id_texts, "a bigint, b bigint, first bigint, ids string")
    digests = listed.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_digests, "a bigint, b bigint, ends_sha256 string")
    found = merged.unionByName(nodes.filter("not shared").select(*keys, *sums)).join(digests, ["a", "b"], "left")
    return found.select("conv_id", "depth", F.when(inner, F.col("parent_conv_id")).alias("parent_conv_id"), *sums,
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
