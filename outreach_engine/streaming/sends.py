"""Delivery receipts as a stream: weekly counts and draft states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import week_start
from ..operators import workflow as W
from ..schemas import SEND_LOG
from ..sources.tables import exists
from .common import parquet_stream, run_until_caught_up


DELIVERIES = "draft_id bigint, sent_at timestamp_ntz, batch_id bigint, week int"


def count_deliveries(spark: SparkSession, receipts: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store a batch's deliveries that no earlier batch has stored, and count them by week.

    Repeats are looked up in the stored deliveries of the weeks that the batch
    touches, so the stream itself keeps no state and a receipt may come at any
    time.  A replayed batch replaces its own output.
    """
    pairs = receipts.filter("delivery_status = 'delivered' AND sent_at IS NOT NULL").select(
        "draft_id", "sent_at", F.unix_date(F.to_date(week_start(F.col("sent_at")))).alias("week")).distinct().checkpoint()
    weeks = [r["week"] for r in pairs.select("week").distinct().collect()]  # a few of the calendar's weeks
    path = f"{out_dir}/deliveries"
    if exists(spark, path):
        known = spark.read.schema(DELIVERIES).parquet(path).filter(F.col("week").isin(weeks) & (F.col("batch_id") < batch_id))
        pairs = pairs.join(known, [pairs["week"] == known["week"], pairs["sent_at"] == known["sent_at"],
                                   pairs["draft_id"].eqNullSafe(known["draft_id"])], "left_anti").checkpoint()
    pairs.write.mode("overwrite").partitionBy("week").parquet(f"{path}/batch_id={batch_id}")
    pairs.groupBy("week").agg(F.count(F.lit(1)).alias("sends")).write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")


def weekly_sends_within(receipts: DataFrame, max_lateness: str) -> DataFrame:
    """Like ``weekly_sends_stream`` but with state bounded by a watermark.

    Receipts more than ``max_lateness`` (e.g. "30 days") behind the newest
    one seen are dropped, and repeats are only recognised within that
    horizon; in exchange the state holds only the open weeks and recent
    pairs.  Weeks are Monday-aligned seven-day windows.
    """
    event = F.col("sent_at").cast("timestamp")
    pairs = (receipts.filter((F.col("delivery_status") == "delivered") & F.col("sent_at").isNotNull())
             .select("draft_id", "sent_at", event.alias("_event"))
             .withWatermark("_event", max_lateness)
             .dropDuplicatesWithinWatermark(["draft_id", "sent_at"]))
    weeks = pairs.groupBy(F.window("_event", "7 days", "7 days", "4 days").alias("_w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sends"))
    return weeks.select(F.col("_w.start").cast("timestamp_ntz").alias("week_start"), "sends")


def run_weekly_sends(spark: SparkSession, send_log_path: str, out_dir: str,
                     max_lateness: str | None = None) -> DataFrame:
    """Keep the weekly counts of all receipts seen published under ``out_dir``.

    Without ``max_lateness`` every receipt counts however late it arrives
    (``count_deliveries``).  With it, late ones are dropped and nothing is
    looked up (``weekly_sends_within``); each batch's updated weeks are merged
    into the published counts.
    """
    stream = parquet_stream(spark, send_log_path, SEND_LOG)
    if max_lateness is None:
        def count(batch: DataFrame, batch_id: int) -> None:
            count_deliveries(spark, batch, batch_id, out_dir)

        run_until_caught_up(stream.writeStream.foreachBatch(count), f"{out_dir}/checkpoint")
        if not exists(spark, f"{out_dir}/counts"):
            return spark.createDataFrame([], "week_start timestamp_ntz, sends bigint")
        weeks = spark.read.parquet(f"{out_dir}/counts").groupBy("week").agg(F.sum("sends").alias("sends"))
        return weeks.select(F.date_from_unix_date("week").cast("timestamp_ntz").alias("week_start"), "sends")

    def merge(batch: DataFrame, batch_id: int) -> None:
        prior = _latest_version(spark, out_dir, batch_id)
        merged = batch if prior is None else prior.join(batch.select("week_start"), "week_start",
                                                        "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{out_dir}/weekly_versions/batch_id={batch_id}")

    writer = weekly_sends_within(stream, max_lateness).writeStream.outputMode("update").foreachBatch(merge)
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    latest = _latest_version(spark, out_dir, 2**62)
    return latest if latest is not None else spark.createDataFrame([], "week_start timestamp_ntz, sends bigint")


def _latest_version(spark: SparkSession, out_dir: str, before: int) -> DataFrame | None:
    path = f"{out_dir}/weekly_versions"
    if not exists(spark, path):
        return None
    versions = spark.read.parquet(path)
    row = versions.filter(F.col("batch_id") < before).agg(F.max("batch_id").alias("b")).first()
    if row is None or row["b"] is None:
        return None
    return versions.filter(F.col("batch_id") == row["b"]).select("week_start", "sends")


def log_receipts_stream(receipts: DataFrame, out_dir: str):
    """Writer that appends each distinct receipt to ``out_dir/send_log`` once."""
    distinct = receipts.dropDuplicates(W.RECEIPT_KEY)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/send_log/batch_id={batch_id}")

    return distinct.writeStream.foreachBatch(append)


def drafts_state(spark: SparkSession, drafts: DataFrame, out_dir: str) -> DataFrame:
    """Drafts with every logged delivered receipt applied."""
    path = f"{out_dir}/send_log"
    log = (spark.read.parquet(path).select(*SEND_LOG.fieldNames()) if exists(spark, path)
           else spark.createDataFrame([], SEND_LOG))
    return W.record_sends(drafts, log)


def run_receipts(spark: SparkSession, send_log_path: str, drafts: DataFrame, out_dir: str) -> DataFrame:
    """Log receipts available now, then write and return the next drafts state."""
    stream = parquet_stream(spark, send_log_path, SEND_LOG)
    run_until_caught_up(log_receipts_stream(stream, out_dir), f"{out_dir}/checkpoint")
    state = drafts_state(spark, drafts, out_dir)
    state.write.mode("overwrite").parquet(f"{out_dir}/email_drafts")
    return spark.read.parquet(f"{out_dir}/email_drafts")
