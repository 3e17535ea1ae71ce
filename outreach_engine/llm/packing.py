"""Best-fit packing: as few fixed-length training sequences as possible.

Pieces of at most ``capacity`` tokens are packed by bin completion.  Only the
number of pieces of each length matters for that, so the search runs on a
table of at most ``capacity`` counts however many pieces there are, and its
result is a short list of fillings with how often each is used.  Pieces are
then numbered within their length and take their places by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .tokens import MAX_WORDS, encoder, give_memory_back, return_large_arrays, shared_tokenizer

PIECE = "doc_id bigint, piece int, start bigint, length int, id_bytes int, ids binary"


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """Sequences needed at least: by total size, and with pieces over half that cannot share."""
    best = -(-sum(s * n for s, n in counts.items()) // capacity)
    for small in {0, *(s for s in counts if s <= capacity // 2)}:
        # Pieces over capacity - small stand alone; the rest down to small share their room.
        alone = sum(n for s, n in counts.items() if s > capacity - small)
        half = sum(n for s, n in counts.items() if capacity // 2 < s <= capacity - small)
        room = half * capacity - sum(s * n for s, n in counts.items() if capacity // 2 < s <= capacity - small)
        rest = sum(s * n for s, n in counts.items() if small <= s <= capacity // 2)
        best = max(best, alone + half + max(0, -(-(rest - room) // capacity)))
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing on counts: each filling takes the largest piece that still fits."""
    left, out = Counter(counts), []
    while left:
        filling, room, used = [], capacity, Counter()
        for size in sorted(left, reverse=True):
            n = min(room // size, left[size])
            if n:
                used[size] = n
                filling += [size] * n
                room -= size * n
        times = min(left[s] // n for s, n in used.items())
        out.append((times, tuple(filling)))
        for s, n in used.items():
            left[s] -= n * times
        left = +left
    return out


def _fullest(room: int, left: Counter) -> tuple[int, ...]:
    """A filling with the least waste, from the largest sizes on (subset sums as bit strings)."""
    sizes = sorted(s for s in left if left[s] and s <= room)
    reach, mask = [1], (1 << room + 1) - 1
    for s in sizes:
        sums, n, step = reach[-1], min(left[s], room // s), 1
        while n:
            step = min(step, n)
            sums |= (sums << s * step) & mask
            n, step = n - step, step * 2
        reach.append(sums)
    total, out = reach[-1].bit_length() - 1, []
    for i in range(len(sizes) - 1, -1, -1):
        s = sizes[i]
        for n in range(min(left[s], total // s), -1, -1):
            if reach[i] >> total - n * s & 1:
                out += [s] * n
                total -= n * s
                break
    return tuple(out)


def fillings(room: int, left: Counter, pairs: int = 3) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room``, least waste first.

    One piece that fits exactly dominates every other filling.  Otherwise
    come exact pairs, those with the largest piece first, then the fullest
    filling of any number of pieces, then the largest piece that fits with
    the fullest rest.
    """
    if room == 0 or left[room]:
        yield (room,) if room else ()
        return
    seen = set()
    for a in range(room - 1, (room - 1) // 2, -1):
        b = room - a
        if left[a] and left[b] > (a == b):
            seen.add((a, b))
            yield a, b
            if len(seen) == pairs:
                break
    full = _fullest(room, left)
    if full not in seen:
        yield full
    largest = next((s for s in range(room, 0, -1) if left[s]), 0)
    if largest and largest not in full:
        rest = left.copy()
        rest[largest] -= 1
        yield largest, *_fullest(room - largest, rest)


def complete_bins(counts: dict[int, int], capacity: int, max_nodes: int = 5_000) -> list[tuple[int, tuple[int, ...]]]:
    """Fillings and how often to use each, found by branch and bound.

    A node completes the sequence of the largest piece left with one of its
    undominated fillings, as often as the counts allow.  The waste of all
    sequences is known for every number of sequences, so a branch ends when
    it has wasted more than one sequence fewer than the incumbent would
    allow.  The first incumbent is the best-fit solution; the search stops
    at the lower bound or after ``max_nodes`` nodes and then returns the
    best solution found.
    """
    counts = {s: n for s, n in counts.items() if n}
    incumbent = best_fit(counts, capacity)
    used = sum(t for t, _ in incumbent)
    total, least, nodes = sum(s * n for s, n in counts.items()), lower_bound(counts, capacity), 0
    while used > least and nodes < max_nodes:
        found, allowed = None, (used - 1) * capacity - total
        # Each level: fillings still to try, what was left before, waste so far, the choice made.
        left, waste, path = Counter(counts), 0, []
        stack = [(fillings(capacity - max(left), _without(left, max(left))), left, waste)]
        while stack and nodes < max_nodes:
            choices, left, waste = stack[-1]
            largest = max(left)
            choice = next(choices, None)
            if choice is None:
                stack.pop()
                if path:
                    path.pop()
                continue
            nodes += 1
            need = Counter((largest, *choice))
            gap = capacity - largest - sum(choice)
            times = min(left[s] // n for s, n in need.items())
            if gap:
                times = min(times, (allowed - waste) // gap)
            if times < 1:
                continue
            after = +Counter({s: n - times * need[s] for s, n in left.items()})
            path.append((times, (largest, *choice)))
            if not after:
                found = list(path)
                break
            stack.append((fillings(capacity - max(after), _without(after, max(after))), after, waste + gap * times))
        if found is None:
            break
        incumbent, used = found, sum(t for t, _ in found)
    return incumbent


def _without(left: Counter, size: int) -> Counter:
    rest = left.copy()
    rest[size] -= 1
    return rest


def _pieces(tokenizer, end_id: int | None, capacity: int, max_words: int, short_ids: bool, keep_words: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not keep_words:
            return_large_arrays()
            give_memory_back(keep_words)  # what earlier stages left in this process
        words = encoder(tokenizer.value, max_words)
        kind = np.dtype("<u2" if short_ids and max(words.vocab_size, (end_id or 0) + 1) <= 1 << 16 else "<u4")
        end = np.array([] if end_id is None else [end_id], kind)
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["doc_id", "piece", "start", "length", "id_bytes", "ids"])

        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text")), strict=True):
                ids = np.concatenate([ids.astype(kind), end])
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)] if len(ids) else [0, 0]
                rows += [(doc_id, i, a, b - a, kind.itemsize, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                if len(rows) > 2_000:
                    yield table(rows)
                    rows = []
            yield table(rows)
        del words
        give_memory_back(keep_words)

    return cut


def token_pieces(docs: DataFrame, capacity: int, tokenizer_path: str | None = None, end_id: int | None = None,
                 max_words: int = MAX_WORDS, short_ids: bool = False, keep_words: bool = True) -> DataFrame:
    """Each document's ids; those longer than ``capacity`` are cut, the first piece taking the remainder.

    A NULL text counts as empty.  ``ids`` holds little-endian unsigned integers of ``id_bytes``
    bytes: four, or with ``short_ids`` two where the vocabulary allows.
    Each worker remembers the ids of up to ``max_words`` words: fewer need less memory and more time.
    Without ``keep_words`` it forgets them after each task, so that stages of other kinds have the memory.
    """
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_path)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _pieces(tokenizer, end_id, capacity, max_words, short_ids, keep_words), PIECE)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 0 to ``capacity``.

    Sequences are filled without gaps from offset 0.  Pieces are numbered
    within (length, writing task), and each such group then gets its place
    among the pieces of its length, so a very common length is spread over
    as many tasks as wrote it.
    """
    rows = stored(pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()),
                  "packing")
    groups = rows.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    # At most ``capacity`` + 1 rows reach the driver.
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan, sequence = [], 0
    if counts.get(0):
        plan.append((0, 0, counts.pop(0), 0, 0, 0))
    taken: Counter = Counter()
    for times, filling in complete_bins(counts, capacity) if counts else []:
        offset = 0
        for size in filling:
            plan.append((size, taken[size], taken[size] + times, sequence, offset, 1))
            taken[size] += times
            offset += size
        sequence += times
    plan = rows.sparkSession.createDataFrame(
        plan, "length int, _from bigint, _to bigint, _sequence bigint, offset bigint, _step int")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = (rows.withColumn("_rank", F.row_number().over(own) - 1).join(firsts, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_first")))
    # The plan's size depends on the capacity alone, not on the number of pieces.
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("_rank") >= F.col("_from"))
                         & (F.col("_rank") < F.col("_to"))).drop(plan["length"])
    sequence_id = F.col("_sequence") + F.col("_step") * (F.col("_rank") - F.col("_from"))
    return placed.select(*pieces.columns, sequence_id.alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed ids themselves: one row per sequence, with ``pieces`` saying what stands where."""
    place = ["offset", "doc_id", "piece", "start", "length"]
    parts = F.array_sort(F.collect_list(F.struct(*place, "ids")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("_parts"), F.max("id_bytes").alias("id_bytes"))
    ids = F.aggregate(F.col("_parts.ids"), F.lit(b""), lambda a, b: F.concat(a, b))
    return joined.select("sequence_id", "id_bytes", ids.alias("ids"),
                         F.transform("_parts", lambda p: F.struct(*[p[c].alias(c) for c in place])).alias("pieces"))
