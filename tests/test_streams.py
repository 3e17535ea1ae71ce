"""Streams end in the batch job's state, across restarts and repeated input."""

import datetime as dt

from pyspark.sql import functions as F

from outreach_engine.operators import reports as R
from outreach_engine.operators import workflow as W
from outreach_engine.sources.tables import read_table
from outreach_engine.streaming import replies, sends

from .compare import bag, diff

AS_OF = dt.datetime(2024, 6, 20, 12, 0)


def rows(df):
    return [tuple(r) for r in df.collect()]


def split_into(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, one write per part, in order."""
    ordered = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_weekly_sends_stream_matches_batch_across_restart(spark, sf_dir, tmp_path):
    log = read_table(spark, sf_dir, "send_log")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    split_into(log, src, 2)
    sends.run_weekly_sends(spark, src, out)
    # Repeats and late receipts arrive after a restart.
    log.limit(50).coalesce(1).write.mode("append").parquet(src)
    got = sends.run_weekly_sends(spark, src, out)
    want = R.weekly_sends(log).select("week_start", F.col("delivered").alias("sends")).filter("sends > 0")
    assert bag(rows(got)) == bag(rows(want)), diff(rows(got), rows(want))


def test_reply_stream_matches_batch(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "replies_log")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    split_into(raw, src, 3)
    replies.run_reply_log(spark, src, out)
    raw.coalesce(1).write.mode("append").parquet(src)
    got = replies.run_reply_log(spark, src, out)
    want, _ = W.log_replies(raw)
    assert bag(rows(got)) == bag(rows(want)), diff(rows(got), rows(want))
    assert spark.read.parquet(f"{out}/quarantine").count() > 0


def test_receipt_stream_matches_batch(spark, sf_dir, tmp_path):
    log = read_table(spark, sf_dir, "send_log")
    drafts = read_table(spark, sf_dir, "email_drafts")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    split_into(log, src, 2)
    sends.run_receipts(spark, src, drafts, out)
    log.coalesce(1).write.mode("append").parquet(src)
    got = sends.run_receipts(spark, src, drafts, out).select("id", "status", "sent_at")
    want = W.record_sends(drafts, log).select("id", "status", "sent_at")
    assert bag(rows(got)) == bag(rows(want)), diff(rows(got), rows(want))
    logged = spark.read.parquet(f"{out}/send_log").select(*W.RECEIPT_KEY)
    assert logged.count() == logged.distinct().count() == log.select(*W.RECEIPT_KEY).distinct().count()


def test_bounded_weekly_sends_match_when_lateness_is_generous(spark, sf_dir, tmp_path):
    log = read_table(spark, sf_dir, "send_log")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    split_into(log, src, 2)
    sends.run_weekly_sends(spark, src, out, max_lateness="400 days")
    log.limit(50).coalesce(1).write.mode("append").parquet(src)
    got = sends.run_weekly_sends(spark, src, out, max_lateness="400 days")
    want = R.weekly_sends(log).select("week_start", F.col("delivered").alias("sends")).filter("sends > 0")
    assert bag(rows(got)) == bag(rows(want)), diff(rows(got), rows(want))
