"""How alike texts are by the anchors they share."""

import random

import pytest
from pyspark.sql import functions as F

from outreach_engine.llm import syncmers


def likeness(spark, *pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    links = [syncmers.fingerprint(F.col(c))["links"].alias(c) for c in "ab"]
    return [r[0] for r in rows.select("i", *links).orderBy("i").select(syncmers.likeness(F.col("a"), F.col("b"))).collect()]


def test_every_part_of_long_texts_counts(spark):
    draw = random.Random(1)
    words = [f"w{draw.randrange(10**9)}" for _ in range(41_000)]
    one, other, passage = words[:20_000], words[20_000:40_000], words[40_000:]
    edited = [*one[:9_000], "changed", *one[9_001:]]
    same, small, shared, none = likeness(spark, *[(" ".join(a), " ".join(b)) for a, b in [
        (one, one), (one, edited), (one[:5_000] + passage + one[5_000:], other + passage), (one, other)]])
    assert same == 1 and 0.999 < small < 1 and none < 0.001
    assert abs(shared - 1_000 / 41_000) < 0.005


def test_matches_need_one_offset(spark):
    draw = random.Random(2)
    runs = [" ".join(f"w{draw.randrange(10**9)}" for _ in range(3)) for _ in range(1_000)]
    mixed = draw.sample(runs, len(runs))
    assert likeness(spark, (" ".join(runs), " ".join(mixed)))[0] < 0.1


def test_short_texts(spark):
    assert likeness(spark, ("", None), ("a", ""), ("a b", "a b"), ("a b", "a c")) == [1, 0, 1, 0]


@pytest.mark.parametrize("k,s", [(3, 1), (5, 2), (2, 2)])
def test_anchors_have_their_least_inner_run_first_or_last(spark, k, s):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abcdefgh", k=n)) for n in [k, k + 1, 40, 300]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("h", syncmers.word_hashes(F.col("text")))
    runs = lambda n: F.transform(F.sequence(F.lit(1), F.size("h") - n + 1), lambda i: F.xxhash64(F.slice("h", i, n)))
    for r in docs.select(syncmers.anchors(F.col("text"), k, s).alias("found"), runs(k).alias("runs"), runs(s).alias("inner"),
                         F.xxhash64("h").alias("whole")).collect():
        inner = [r.inner[i:i + k - s + 1] for i in range(len(r.runs))]
        closed = [(r.runs[i], i + 1) for i, m in enumerate(inner) if min(m) in (m[0], m[-1])]
        assert [tuple(a) for a in r.found] == (closed or [(r.whole, 1)])
