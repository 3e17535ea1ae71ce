"""The as-of join against a brute-force scan, for several numbers of ranges (rows made up)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from outreach_engine.operators.asof import asof_latest

from .compare import bag, diff


def brute(left, right):
    out = []
    for k, t, tag in left:
        if k is None or t is None:
            out.append((k, t, tag, None))
            continue
        c = [(rt, v) for rk, rt, v in right if rk == k and rt is not None and rt <= t]
        out.append((k, t, tag, max(c)[1] if c else None))
    return out


@pytest.mark.parametrize("ranges", [None, 1, 7])
@pytest.mark.parametrize("seed", [1, 2])
def test_asof_matches_brute_force(spark, ranges, seed):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    keys = ["hot"] * 8 + ["a", "b", "c", None]

    def ts():
        return None if rnd.random() < 0.03 else t0 + dt.timedelta(minutes=rnd.randrange(0, 600))

    # Made-up rows: a hot key, NULL keys and times, repeated times and values.
    right = [(rnd.choice(keys), ts(), rnd.randrange(1, 20)) for _ in range(300)]
    left = [(rnd.choice(keys), ts(), i) for i in range(300)]
    ldf = spark.createDataFrame(left, "k string, t timestamp_ntz, tag int")
    rdf = spark.createDataFrame(right, "k string, t timestamp_ntz, v long")
    got = [tuple(r) for r in asof_latest(ldf, rdf, "k", "t", "t", "v", "v", ranges).collect()]
    want = brute(left, right)
    assert bag(got) == bag(want), diff(got, want)


def test_one_moment_of_one_contact_spreads_over_tasks(spark):
    rows = spark.range(6000).select(F.lit("hot").alias("k"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("t"), "id")
    found = asof_latest(rows, rows, "k", "t", "t", "id", "v", 8)
    assert found.groupBy("v").count().collect() == [(5999, 6000)]
    cut = rows.repartitionByRange(8, "k", "t", F.xxhash64("id")).groupBy(F.spark_partition_id()).count()
    assert cut.count() == 8 and cut.agg(F.max("count")).first()[0] < 1500
