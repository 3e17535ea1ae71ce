"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots, thousands more than there are
shards.  A small versioned map says which shard holds each slot; rebalancing
edits the map and moves only the slots it names.  Version 0 deals the slots
out evenly; every later version comes from the bytes found in each slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 16_384


def slot_of(*columns: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: a hash of its key, the same for ever."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def first_map(spark, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0 of the slot map: slots dealt out evenly."""
    return spark.range(slots).select(F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The next version of the map, with near equal bytes per shard.

    A shard keeps its slots, largest first, up to the mean load.  The slots
    beyond that are given, again largest first, to the shard with the least
    bytes.  Both tables have one row per slot, so one task does this for any
    number of records.  Slots without records stay where they are.
    """
    sized = slot_map.join(slot_bytes, "virtual_slot", "left").select(
        "version", "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    kept_bytes = F.sum("bytes").over(largest_first.rowsBetween(Window.unboundedPreceding, 0))
    mean = F.sum("bytes").over(Window.partitionBy("version")) / F.lit(shards)
    marked = sized.withColumns({"moves": (F.col("bytes") > 0) & (kept_bytes > mean)})
    # Loads after removing the moving slots, then one fold over those slots.
    entry = F.struct("bytes", "virtual_slot", "shard")
    gathered = marked.groupBy("version").agg(
        F.sort_array(F.collect_list(F.when(F.col("moves"), entry)), asc=False).alias("moving"),
        F.collect_list(F.when(~F.col("moves"), entry)).alias("staying"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        "staying", F.lit(0).cast("bigint"), lambda total, x: total + F.when(x["shard"] == s, x["bytes"]).otherwise(0)))

    def give(state: Column, slot: Column) -> Column:
        target = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, i: load + F.when(i == target, slot["bytes"]).otherwise(0)).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), target.alias("shard")))).alias("placed"))

    start = F.struct(F.col("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))
    placed = gathered.withColumn("loads", loads).select(
        "version", F.aggregate("moving", start, give)["placed"].alias("placed"), "staying")
    slots = F.concat("placed", F.transform("staying", lambda x: F.struct(x["virtual_slot"].alias("virtual_slot"),
                                                                       x["shard"].alias("shard"))))
    return placed.select((F.col("version") + 1).alias("version"), F.inline(slots))


def assign(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard (0, 1, 2 ...), from one map version.

    ``records`` has a ``virtual_slot``.  Places are counted within virtual
    slots and moved on by what the shard's earlier slots hold, so no task
    sees a whole shard.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    # One row per virtual slot, a number fixed for good.
    return (records.withColumn("_place", within).join(F.broadcast(firsts), "virtual_slot")
            .withColumn("slot", F.col("_first") + F.col("_place")).drop("_first", "_place"))
