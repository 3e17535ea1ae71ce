"""What was said with each contact so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from .reports import normalised_reply_type
from .workflow import REPLY_COLUMNS, first_deliveries


def conversation_history(drafts: DataFrame, sends: DataFrame, replies: DataFrame) -> DataFrame:
    """Per contact all delivered emails and real replies in order, and how many emails came after the last reply.

    An email counts once however often its delivery was logged, at the
    draft's own send time or else its first delivery; a reply counts once per
    distinct row.  Messages without a time or an address are left out.  At
    equal times emails come before replies, then texts in binary order.
    """
    first = first_deliveries(sends)
    sent = drafts.join(first, drafts["id"] == first["draft_id"]).select(
        "contact_email", F.coalesce("sent_at", "_first").alias("at"), F.lit(0).alias("side"), F.col("draft_content").alias("text"))
    received = replies.select(*REPLY_COLUMNS).distinct().filter(
        normalised_reply_type(F.col("reply_type")).isin("positive", "neutral", "decline")).select(
        "contact_email", F.col("timestamp").alias("at"), F.lit(1).alias("side"), F.col("reply_text").alias("text"))
    said = sent.unionByName(received).filter(F.col("at").isNotNull() & ~is_blank(F.col("contact_email")))
    per_contact = said.groupBy("contact_email").agg(
        F.sort_array(F.collect_list(F.struct("at", "side", "text"))).alias("_said"),
        F.max(F.when(F.col("side") == 1, F.col("at"))).alias("_answered"))
    message = lambda m: F.struct(m["at"].alias("at"), F.when(m["side"] == 0, "us").otherwise("contact").alias("sender"), m["text"].alias("text"))
    later = F.filter("_said", lambda m: (m["side"] == 0) & (F.col("_answered").isNull() | (m["at"] > F.col("_answered"))))
    return per_contact.select("contact_email", F.transform("_said", message).alias("messages"), F.size(later).cast("bigint").alias("unanswered"))
