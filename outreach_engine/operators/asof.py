"""As-of join: tag each left row with the latest right row at or before it.

Spark has no as-of join, and a single ordered window per key puts a hot key
(one contact holding a large share of the rows) into one task.  Here the rows
of both sides are cut into ranges of similar size by key and time, wherever
the cuts fall:

1. Inside each range one ordered pass carries the best right value seen so far
   to the left rows (right rows sort before left rows at equal times).
2. Each range's best right value per key goes to the key's later ranges: a
   window over one row per key and range.
3. The answer is the greater of the two.

"Best" is the maximum of ``struct(time, value)``: the latest time, ties
broken by the largest value.  No pairs of rows are formed, and even rows of
one key at one moment spread over several ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                value: str, out: str, ranges: int | None = None, out_time: str | None = None) -> DataFrame:
    """``left`` plus column ``out``: ``value`` of the latest ``right`` row with the same
    ``key`` and ``right_ts <= left_ts`` (largest ``value`` among ties), else NULL.

    With ``out_time`` the matched row's time is added too.  Left rows with a
    NULL key or time get NULL.  ``right`` rows with a NULL key or time are
    ignored.  ``ranges`` defaults to the session's shuffle partitions.
    """
    cols = left.columns
    no_match = F.lit(None).cast(f"struct<t: {right.schema[right_ts].dataType.simpleString()}, v: {right.schema[value].dataType.simpleString()}>")
    own = F.struct(*[F.col(f"`{c}`") for c in cols])
    lrows = left.select(F.col(key).alias("_key"), F.col(left_ts).alias("_t"), F.lit(1).alias("_kind"), own.alias("_row"), no_match.alias("_cand"))
    usable = right.filter(F.col(key).isNotNull() & F.col(right_ts).isNotNull())
    rrows = usable.select(F.col(key).alias("_key"), F.col(right_ts).alias("_t"), F.lit(0).alias("_kind"),
                          F.lit(None).cast(lrows.schema["_row"].dataType).alias("_row"),
                          F.struct(F.col(right_ts).alias("t"), F.col(value).alias("v")).alias("_cand"))
    order = ["_key", "_t", "_kind", "_mix"]
    rows = lrows.unionByName(rrows).withColumn("_mix", F.xxhash64("_row", "_cand"))
    # Written once, as the same cuts must serve both steps.
    cut = (rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)).withColumn(
        "_range", F.spark_partition_id()).drop("_mix").checkpoint()
    inside = Window.partitionBy("_key", "_range").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut.groupBy("_key", "_range").agg(F.max("_cand").alias("_best")).select("_key", "_range", F.max("_best").over(before).alias("_carry"))
    seen = cut.withColumn("_in", F.max("_cand").over(inside)).filter("_kind = 1")
    match = F.when(F.col("_t").isNotNull(), F.greatest("_in", "_carry"))
    extra = [match["t"].alias(out_time)] if out_time else []
    return seen.join(carried, ["_key", "_range"], "left").select(
        *[F.col("_row")[c].alias(c) for c in cols], match["v"].alias(out), *extra)
