"""Language-model scores from a gated recurrent network.

The network reads words one by one and predicts the class of the next; the
probability of the word within its class completes the output softmax.
Frequent words are classes of their own, all others share a class with words
of the same ending, and each class keeps room for words never seen.  The
word factor is a softmax over one bias per word, fitted in closed form from
counts over the whole training corpus.

Training covers every training document once, in rounds: each task runs
truncated backpropagation over its documents, and the weights are averaged
after a round.  Scoring carries the hidden state through a document of any
length.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

SINGLE, ENDINGS = 47, 48
CLASSES = SINGLE + ENDINGS + 1
START = CLASSES - 1
HIDDEN = 16
KNOWN_WORDS = 100_000
ROUNDS = 3
LANES, WINDOW, RATE = 256, 16, 0.02
END = b""


# -- words ---------------------------------------------------------------

def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words, then the end token, which is the empty word."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def ending_class(word: bytes) -> int:
    """The class a word shares with others that end alike, punctuation aside."""
    return SINGLE + zlib.crc32(word.rstrip(b".,;:!?|*$%&#")[-2:]) % ENDINGS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([ending_class(w) for w in words], pa.int32()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "ending", "n"])

    for batch in batches:
        for text in batch.column("text"):
            counts.update(words_of(text.as_py()))
            if len(counts) >= 300_000:
                yield flush()
                counts.clear()
    if counts:
        yield flush()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, c) over all ``text`` rows, counted in the tasks before the shuffle."""
    counted = texts.select("text").mapInArrow(_count_words, "word binary, ending int, n bigint")
    return counted.groupBy("word", "ending").agg(F.sum("n").alias("c"))


def frequent_words(counts: DataFrame, most: int = KNOWN_WORDS) -> list:
    """Up to ``most`` of the most frequent words, most frequent first.

    A short table of how many words have about which count gives the lowest
    count to take, so that only the words taken reach the driver.
    """
    steps = counts.groupBy(F.floor(F.log2("c") * 8).alias("step")).agg(F.count(F.lit(1)).alias("n"), F.min("c").alias("c"))
    least, size = None, 0
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        size += row["n"]
        if size > most:
            break
        least = row["c"]
    taken = counts.filter(F.col("c") >= F.lit(least)).collect()
    return sorted(taken, key=lambda r: (-r["c"], bytes(r["word"])))


def _encode(known, base_unseen: float):
    """Documents as class ids; words outside the broadcast table count as never seen until a join corrects that."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, unseen = known.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.slice(at, 500), []
                for text in part.column("text"):
                    words = words_of(text.as_py())
                    found = list(map(table.get, words))
                    rare = [w for w, f in zip(words, found, strict=True) if f is None]
                    endings = [ending_class(w) for w in rare]
                    others = iter(endings)
                    classes = bytes([next(others) if f is None else f[0] for f in found])
                    hits = [f for f in found if f is not None]
                    rows.append((classes, len(words), len(hits), sum([f[1] for f in hits]) + base_unseen * len(rare),
                                 sum([f[2] for f in hits]) + sum([unseen[k] for k in endings]), rare))
                columns = zip(*rows, strict=True)
                kinds = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    ["doc_id", "held_out", "classes", "n_tokens", "n_known", "base", "within", "rare"])

    return encode


# -- the network ---------------------------------------------------------

SHAPES = {"input": (CLASSES, 3 * HIDDEN), "gates": (HIDDEN, 2 * HIDDEN), "candidate": (HIDDEN, HIDDEN),
          "output": (HIDDEN, CLASSES), "bias": (CLASSES,)}
SIZE = sum(math.prod(s) for s in SHAPES.values())


def unpack(weights: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = math.prod(shape)
        out[name] = weights[at:at + size].reshape(shape)
        at += size
    return out


def first_weights(class_counts: np.ndarray) -> np.ndarray:
    """Small random weights; the output bias starts at the classes' frequencies."""
    weights = np.random.default_rng(7).normal(0, 0.1, SIZE).astype(np.float32)
    share = (class_counts + 0.5) / (class_counts + 0.5).sum()
    unpack(weights)["bias"][:] = np.log(share)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(w: dict[str, np.ndarray], x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One gated step for all lanes: new state, update gate, reset gate, candidate."""
    inputs = w["input"][x]
    gates = _sigmoid(inputs[:, :2 * HIDDEN] + h @ w["gates"])
    z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
    c = np.tanh(inputs[:, 2 * HIDDEN:] + (r * h) @ w["candidate"])
    return h + z * (c - h), z, r, c


def window_gradient(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradient of the mean loss over one window (steps x lanes), the last state and the loss.

    The state is reset where a document starts; backpropagation stops there
    and at the window's beginning.
    """
    steps, lanes = x.shape
    before, kept, states = [], [], []
    for t in range(steps):
        h = np.where((x[t] == START)[:, None], np.float32(0), h)
        before.append(h)
        h, *gates = step(w, x[t], h)
        kept.append(gates)
        states.append(h)
    flat = np.concatenate(states)
    # Logits are sums of a few bounded terms, so their exponentials stay in range.
    d = flat @ w["output"]
    d += w["bias"]
    at = np.arange(len(flat)), y.ravel()
    picked = d[at]
    np.exp(d, out=d)
    total = d.sum(axis=1)
    loss = float((np.log(total) - picked).mean())
    d *= (1 / (len(flat) * total))[:, None]
    d[at] -= np.float32(1 / len(flat))
    grad = np.zeros(SIZE, np.float32)
    g = unpack(grad)
    g["output"][:], g["bias"][:] = flat.T @ d, d.sum(axis=0)
    dflat = (d @ w["output"].T).reshape(steps, lanes, HIDDEN)
    dh, dinputs = np.zeros_like(h), np.empty((steps, lanes, 3 * HIDDEN), np.float32)
    for t in range(steps - 1, -1, -1):
        old, (z, r, c) = before[t], kept[t]
        dh = dh + dflat[t]
        dc = dh * z * (1 - c * c)
        dz = dh * (c - old) * z * (1 - z)
        dreset = dc @ w["candidate"].T
        dr = dreset * old * r * (1 - r)
        dgates = np.concatenate([dz, dr], axis=1)
        g["gates"][:] += old.T @ dgates
        g["candidate"][:] += (r * old).T @ dc
        dinputs[t] = np.concatenate([dgates, dc], axis=1)
        dh = dh * (1 - z) + dreset * r + dgates @ w["gates"].T
        dh[x[t] == START] = 0
    order = np.argsort(x.ravel(), kind="stable")
    read = x.ravel()[order]
    starts = np.flatnonzero(np.concatenate([[True], read[1:] != read[:-1]]))
    g["input"][read[starts]] = np.add.reduceat(dinputs.reshape(-1, 3 * HIDDEN)[order], starts, axis=0)
    return grad, h, loss


def train(weights: np.ndarray, documents: Iterator[bytes], tokens_at_once: int = 1_000_000) -> tuple[np.ndarray, int]:
    """One pass of truncated backpropagation (Adam steps) over documents of class ids."""
    weights = weights.copy()
    mean, square, steps, seen = np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32), 0, 0

    def learn(held: list[bytes]) -> None:
        nonlocal steps, seen
        y = np.frombuffer(b"".join(held), np.uint8)
        x = np.frombuffer(b"".join(bytes([START]) + d[:-1] for d in held), np.uint8)
        lanes = max(1, min(LANES, len(y) // WINDOW))
        length = len(y) // lanes
        # Lanes are long slices of the documents end to end; the few tokens left over join the first lane's end.
        xs, ys = (a[:lanes * length].reshape(lanes, length).T for a in (x, y))
        spans = [(xs[i:i + WINDOW], ys[i:i + WINDOW]) for i in range(0, length, WINDOW)]
        if lanes * length < len(y):
            spans.append((x[lanes * length:, None], y[lanes * length:, None]))
        h = np.zeros((lanes, HIDDEN), np.float32)
        for wx, wy in spans:
            h = h if wx.shape[1] == lanes else h[-1:]
            grad, h, _ = window_gradient(unpack(weights), wx, wy, h)
            steps += 1
            mean[:] += 0.1 * (grad - mean)
            square[:] += 0.01 * (grad * grad - square)
            size = RATE * math.sqrt(1 - 0.99 ** steps) / (1 - 0.9 ** steps) / math.sqrt(1 + steps / 200)
            weights[:] -= size * mean / (np.sqrt(square) + 1e-8)
        seen += len(y)

    held, size = [], 0
    for doc in documents:
        held.append(doc)
        size += len(doc)
        if size >= tokens_at_once:
            learn(held)
            held, size = [], 0
    if held:
        learn(held)
    return weights, seen


def log_likelihoods(weights: np.ndarray, documents: list[bytes]) -> np.ndarray:
    """Natural-log probability of each document's classes; every document runs from its own first word to its last.

    Documents advance together, longest first, so that the ones still
    running are always the first lanes.
    """
    w = unpack(weights)
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    lengths = np.array([len(documents[i]) for i in order], np.int64)
    flat = np.frombuffer(b"".join(documents[i] for i in order), np.uint8)
    first = np.cumsum(lengths) - lengths
    running = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    h, x = np.zeros((len(order), HIDDEN), np.float32), np.full(len(order), START, np.uint8)
    total = np.zeros(len(order))
    for t, n in enumerate(running.tolist()):
        h, *_ = step(w, x[:n], h[:n])
        logits = h @ w["output"]
        logits += w["bias"]
        x = flat[first[:n] + t]
        picked = logits[np.arange(n), x]
        total[:n] += picked - np.log(np.exp(logits, out=logits).sum(axis=1))
    out = np.empty(len(order))
    out[order] = total
    return out


# -- Spark jobs ----------------------------------------------------------

def _train_task(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (d.as_py() for batch in batches for d in batch.column("classes"))
        trained, seen = train(weights.value, documents)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([trained.astype(np.float64) * seen], pa.list_(pa.float64())),
                                              pa.array([seen], pa.int64())], ["weighted", "seen"])

    return run


def trained_weights(encoded: DataFrame, class_counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Train on every row of ``classes`` once; each round takes its share of the rows.

    A task sends back one set of weights, and Spark averages them, weighted
    by tokens; the driver receives ``SIZE`` numbers per round.
    """
    spark, weights = encoded.sparkSession, first_weights(class_counts)
    for k in range(rounds):
        share = encoded.filter(F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(rounds)) == k).select("classes")
        results = share.mapInArrow(_train_task(spark.sparkContext.broadcast(weights)), "weighted array<double>, seen bigint")
        # Partial sums per position are made in the tasks that trained.
        mean = results.select("seen", F.posexplode("weighted").alias("at", "value")).groupBy("at").agg(
            (F.sum("value") / F.sum("seen")).alias("value")).collect()
        for row in mean:
            weights[row["at"]] = row["value"]
    return weights


def _score_task(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = log_likelihoods(weights.value, batch.column("classes").to_pylist()) / math.log(10)
            at = batch.schema.get_field_index("classes")
            yield batch.set_column(at, "log_classes", pa.array(scores, pa.float64()))

    return run


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score whole documents with a network trained on those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score``, both log10 probabilities.  A NULL text is an empty one and has
    only its end token.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(word_counts(rows.filter(~F.col("held_out"))), "word_counts")
    totals = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    n, v = totals["n"], totals["v"]
    # A fixed number of the most frequent words is held by every task; the rest are joined.
    top = frequent_words(counts)
    single = {bytes(r["word"]): i for i, r in enumerate(top[:SINGLE])}
    rest = counts.join(F.broadcast(spark.createDataFrame([(bytearray(w),) for w in single], "word binary")), "word", "left_anti")
    shared = {r["ending"]: r for r in rest.groupBy("ending").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("v"), F.sum((F.col("c") == 1).cast("long")).alias("once"),
        F.sum((F.col("c") == 2).cast("long")).alias("twice")).collect()}
    # Absolute discounting: what each seen word gives up is the share of words never seen.
    discount, unseen, size = {}, {}, {}
    for k in range(SINGLE, SINGLE + ENDINGS):
        r = shared.get(k)
        size[k] = r["c"] if r else 1
        discount[k] = (r["once"] + 0.5) / (r["once"] + 2 * r["twice"] + 1) if r else 0.0
        unseen[k] = math.log10(discount[k] * r["v"] / r["c"]) if r else 0.0
    base = lambda c: math.log10((c + 0.5) / (n + 0.5 * (v + 1)))
    table = {}
    for r in top:
        word, k = bytes(r["word"]), r["ending"]
        table[word] = (single[word], base(r["c"]), 0.0) if word in single else (
            k, base(r["c"]), math.log10((r["c"] - discount[k]) / size[k]))
    class_counts = np.zeros(CLASSES)
    class_counts[:len(single)] = [r["c"] for r in top[:SINGLE]]
    for k, r in shared.items():
        class_counts[k] = r["c"]

    encode = _encode(spark.sparkContext.broadcast((table, unseen)), base(0))
    encoded = stored(rows.mapInArrow(encode, "doc_id bigint, held_out boolean, classes binary, n_tokens bigint, "
                                     "n_known bigint, base double, within double, rare array<binary>")
                     .withColumn("_row", F.monotonically_increasing_id()), "encoded")
    weights = trained_weights(encoded.filter(~F.col("held_out")), class_counts)
    scored = encoded.drop("rare").mapInArrow(
        _score_task(spark.sparkContext.broadcast(weights)), "doc_id bigint, held_out boolean, log_classes double, "
        "n_tokens bigint, n_known bigint, base double, within double, _row bigint")

    # What the other words seen in training add; repeats within a document are counted before the join.
    shared_rows = [(k, float(discount[k]), float(size[k]), float(unseen[k])) for k in size]
    ending = spark.createDataFrame(shared_rows, "ending int, discount double, size double, unseen double")
    rare = encoded.select("_row", F.explode("rare").alias("word")).groupBy("_row", "word").agg(F.count(F.lit(1)).alias("times"))
    within = F.log10((F.col("c") - F.col("discount")) / F.col("size")) - F.col("unseen")
    found = rare.join(counts, "word").join(F.broadcast(ending), "ending").groupBy("_row").agg(
        F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10((F.col("c") + 0.5) / 0.5)).alias("rare_base"),
        F.sum(F.col("times") * within).alias("rare_within"))
    add = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.join(found, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", add("n_known", "rare_known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        add("base", "rare_base").alias("base_score"), (F.col("log_classes") + add("within", "rare_within")).alias("score"))
