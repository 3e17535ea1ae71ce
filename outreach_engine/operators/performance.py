"""Outcome of drafts by intent, using replies tied to the drafts they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reports import ANSWER_TYPES, delivered, normalised_reply_type
from .asof import asof_latest
from .workflow import REPLY_COLUMNS, reply_attribution


def intent_performance(drafts: DataFrame, sends: DataFrame, replies: DataFrame,
                       default_intent: str = "networking") -> DataFrame:
    """Per intent: drafts written, delivered, answered, answered positively.

    Per-draft outcomes are aggregated by draft id before they meet the
    drafts table, so the join is one row per draft on each side.
    """
    got = delivered(sends).select("draft_id").distinct().withColumn("_delivered", F.lit(True))
    t = normalised_reply_type(F.col("reply_type"))
    answers = (reply_attribution(replies, sends).filter(F.col("draft_id").isNotNull())
               .groupBy("draft_id").agg(
                   F.max(t.isin(ANSWER_TYPES).cast("int")).alias("_replied"),
                   F.max((t == "positive").cast("int")).alias("_positive")))
    outcome = got.join(answers, "draft_id", "full_outer")
    j = drafts.select("id", F.coalesce("intent", F.lit(default_intent)).alias("intent")).join(
        outcome, F.col("id") == F.col("draft_id"), "left")
    return j.groupBy("intent").agg(
        F.count(F.lit(1)).cast("bigint").alias("drafts"),
        F.count_if(F.coalesce("_delivered", F.lit(False))).cast("bigint").alias("delivered"),
        F.count_if(F.coalesce(F.col("_replied") == 1, F.lit(False))).cast("bigint").alias("replied"),
        F.count_if(F.coalesce(F.col("_positive") == 1, F.lit(False))).cast("bigint").alias("positive"))


def reply_latency(drafts: DataFrame, sends: DataFrame, replies: DataFrame,
                  default_intent: str = "networking") -> DataFrame:
    """Per intent: answers and the hours from the delivery they answer to the answer.

    Each distinct positive, neutral or decline reply is tied to the latest
    delivery to its contact at or before it (as in ``reply_attribution``);
    the hours are the time between the two.  Averages and maxima are exact
    and need no per-group buffers.
    """
    t = normalised_reply_type(F.col("reply_type"))
    answers = replies.distinct().select(*REPLY_COLUMNS).filter(t.isin(ANSWER_TYPES))
    got = delivered(sends).select("contact_email", "draft_id", "sent_at").distinct()
    tied = asof_latest(answers, got, "contact_email", "timestamp", "sent_at", "draft_id", "draft_id",
                       out_time="_sent_at").filter(F.col("draft_id").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("_sent_at"), F.col("timestamp")) / F.lit(3_600_000_000)
    per_reply = tied.select("draft_id", hours.alias("_hours"))
    intents = drafts.select(F.col("id").alias("draft_id"),
                            F.coalesce("intent", F.lit(default_intent)).alias("intent"))
    return per_reply.join(intents, "draft_id").groupBy("intent").agg(
        F.count(F.lit(1)).cast("bigint").alias("answers"),
        F.avg("_hours").alias("avg_hours"),
        F.max("_hours").alias("max_hours"))
