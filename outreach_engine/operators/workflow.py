"""Review, outbox, delivery receipts and replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip_ws
from ..functions.time import ntz
from ..schemas import EMAIL_DRAFTS
from .asof import asof_latest
from .reports import REPLY_TYPES, delivered

RECEIPT_KEY = ["draft_id", "sent_at", "delivery_status"]


def review_queue(drafts: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    """Drafts in the given review states (exact, case-sensitive)."""
    return drafts.filter(F.col("status").isin(list(statuses)))


def due_drafts(drafts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Approved drafts whose send date has arrived or is not set: the outbox."""
    return drafts.filter((F.col("status") == "approved")
                         & (F.col("send_date").isNull() | (F.col("send_date") <= ntz(as_of))))


def apply_reviews(drafts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply edits, approvals and send dates; drafts already sent are frozen.

    Per draft and field, the decision with the highest id among those that
    set the field wins.  Decisions are reduced per draft before the join.
    """
    def latest(col: str):
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("decision_id")))

    per_draft = decisions.groupBy("draft_id").agg(
        latest("new_content").alias("_content"), latest("approve").alias("_approve"),
        latest("send_date").alias("_send_date"))
    j = drafts.join(per_draft, drafts["id"] == per_draft["draft_id"], "left")
    live = F.coalesce(F.col("status") != "sent", F.lit(True)) & F.col("draft_id").isNotNull()
    status = F.when(F.col("_approve"), F.lit("approved")).when(~F.col("_approve"), F.lit("pending_review"))
    out = j.select(
        *[F.col(c) for c in EMAIL_DRAFTS.fieldNames() if c not in ("draft_content", "status", "send_date")],
        F.when(live, F.coalesce("_content", "draft_content")).otherwise(F.col("draft_content")).alias("draft_content"),
        F.when(live, F.coalesce(status, F.col("status"))).otherwise(F.col("status")).alias("status"),
        F.when(live, F.coalesce("_send_date", "send_date")).otherwise(F.col("send_date")).alias("send_date"))
    return out.select(*EMAIL_DRAFTS.fieldNames())


def unseen_receipts(receipts: DataFrame, log: DataFrame | None) -> DataFrame:
    """Distinct receipts not yet in the send log (NULLs compare equal)."""
    r = receipts.dropDuplicates(RECEIPT_KEY)
    if log is None:
        return r
    seen = log.select(*RECEIPT_KEY).distinct()
    cond = [r[c].eqNullSafe(seen[c]) for c in RECEIPT_KEY]
    return r.join(seen, cond, "left_anti")


def first_deliveries(log: DataFrame) -> DataFrame:
    """Per draft id: the earliest delivered receipt time."""
    return delivered(log).groupBy("draft_id").agg(F.min("sent_at").alias("_first"))


def record_sends(drafts: DataFrame, log: DataFrame) -> DataFrame:
    """Drafts with a delivered receipt become sent, keeping a stored send time."""
    first = first_deliveries(log)
    j = drafts.join(first, drafts["id"] == first["draft_id"], "left")
    hit = F.col("draft_id").isNotNull()
    return j.select(*[F.col(c) for c in EMAIL_DRAFTS.fieldNames() if c not in ("status", "sent_at")],
                    F.when(hit, F.lit("sent")).otherwise(F.col("status")).alias("status"),
                    F.when(hit, F.coalesce("sent_at", "_first")).otherwise(F.col("sent_at")).alias("sent_at")
                    ).select(*EMAIL_DRAFTS.fieldNames())


def outbox(drafts: DataFrame, as_of: dt.datetime | str) -> tuple[DataFrame, DataFrame]:
    """``(to send, without an address)``: the due drafts of a table with reviews and receipts applied."""
    due = due_drafts(drafts, as_of).select("id", "company", "contact_name", "contact_email", "draft_content", "send_date")
    return due.filter(~is_blank(F.col("contact_email"))), due.filter(is_blank(F.col("contact_email")))


def normalise_replies(replies: DataFrame) -> DataFrame:
    """Add the stripped, lower-cased type and the reason a row is refused."""
    t = F.lower(strip_ws(F.col("reply_type")))
    return (replies.withColumn("_type", t)
            .withColumn("reject_reason", F.when(t.isNull(), F.lit("missing_reply_type"))
                        .when(~t.isin(REPLY_TYPES), F.lit("unknown_reply_type"))))


REPLY_COLUMNS = ["contact_email", "company", "reply_type", "reply_text", "timestamp"]


def log_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` replies.

    Accepted rows carry the normalised type and are distinct; rejected rows
    keep the type as given plus ``reject_reason``.
    """
    n = normalise_replies(replies)
    accepted = (n.filter(F.col("reject_reason").isNull())
                .withColumn("reply_type", F.col("_type")).select(*REPLY_COLUMNS).distinct())
    rejected = n.filter(F.col("reject_reason").isNotNull()).select(*REPLY_COLUMNS, "reject_reason")
    return accepted, rejected


def reply_attribution(replies: DataFrame, sends: DataFrame) -> DataFrame:
    """Each distinct reply with the draft last delivered to its contact at or before it.

    Delivered receipts are distinct; among receipts at the same time the
    largest draft id wins.  Replies without a contact or time get NULL.
    """
    r = replies.distinct().select(*REPLY_COLUMNS)
    s = delivered(sends).select("contact_email", "draft_id", "sent_at").distinct()
    return asof_latest(r, s, "contact_email", "timestamp", "sent_at", "draft_id", "draft_id")


def review_backlog(drafts: DataFrame, default_intent: str = "networking") -> DataFrame:
    """Reviewer workload: drafts per stored status and intent, with the oldest and newest."""
    return (drafts.withColumn("intent", F.coalesce("intent", F.lit(default_intent)))
            .groupBy("status", "intent")
            .agg(F.count(F.lit(1)).cast("bigint").alias("drafts"),
                 F.min("created_at").alias("oldest_created_at"),
                 F.max("created_at").alias("newest_created_at")))


def stuck_outbox(drafts: DataFrame, sends: DataFrame, as_of: dt.datetime | str, grace_days: int = 2) -> DataFrame:
    """Due drafts with no delivered receipt whose send date is more than ``grace_days`` ago.

    A draft without a send date is due at once, so it is stuck after
    ``grace_days`` from its creation.
    """
    cutoff = ntz(as_of) - F.make_dt_interval(F.lit(grace_days))
    got = delivered(sends).select("draft_id").distinct()
    due = drafts.filter((F.col("status") == "approved")
                        & (F.coalesce("send_date", "created_at") < cutoff))
    return (due.join(got, due["id"] == got["draft_id"], "left_anti")
            .select("id", "company", "contact_email", "send_date", "created_at"))


def follow_up_candidates(drafts: DataFrame, sends: DataFrame, replies: DataFrame,
                         as_of: dt.datetime | str, wait_days: int = 7) -> DataFrame:
    """Contacts whose last delivered email got no answer and who have no newer draft.

    The last delivery must be at least ``wait_days`` before ``as_of``; an
    answer is a positive, neutral or decline reply at or after it.  Every
    input is reduced to one row per contact before the joins.
    """
    from .reports import answered_replies
    last = (delivered(sends).filter(F.col("contact_email").isNotNull() & F.col("sent_at").isNotNull())
            .groupBy("contact_email")
            .agg(F.max("sent_at").alias("last_sent_at"),
                 F.max_by("draft_id", F.struct("sent_at", "draft_id")).alias("last_draft_id")))
    answered = answered_replies(replies).groupBy("contact_email").agg(F.max("timestamp").alias("_answered"))
    drafted = drafts.groupBy("contact_email").agg(F.max("created_at").alias("_drafted"))
    cutoff = ntz(as_of) - F.make_dt_interval(F.lit(wait_days))
    j = last.join(answered, "contact_email", "left").join(drafted, "contact_email", "left")
    return (j.filter((F.col("last_sent_at") <= cutoff)
                     & (F.col("_answered").isNull() | (F.col("_answered") < F.col("last_sent_at")))
                     & (F.col("_drafted").isNull() | (F.col("_drafted") <= F.col("last_sent_at"))))
            .select("contact_email", "last_sent_at", F.col("last_draft_id").cast("bigint")))


def _changed_only(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``after`` whose ``columns`` differ (NULL-safely) from ``before`` by id."""
    old = before.select("id", *[F.col(c).alias(f"_old_{c}") for c in columns])
    differs = None
    for c in columns:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        differs = d if differs is None else differs | d
    return after.join(old, "id").filter(differs).select(*after.columns)


def review_changes(drafts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Only the drafts whose content, status or send date a review changes.

    For tables that support row-level MERGE: the drafts table is first cut
    to the ids that have decisions (a semi-join on the small decision side),
    so the full table is scanned once and never shuffled whole.
    """
    touched = drafts.join(decisions.select(F.col("draft_id").alias("id")).distinct(), "id", "left_semi")
    return _changed_only(touched, apply_reviews(touched, decisions), ["draft_content", "status", "send_date"])


def receipt_changes(drafts: DataFrame, log: DataFrame) -> DataFrame:
    """Only the drafts whose status or send time delivery receipts change."""
    ids = first_deliveries(log).select(F.col("draft_id").alias("id"))
    touched = drafts.join(ids, "id", "left_semi")
    return _changed_only(touched, record_sends(touched, log), ["status", "sent_at"])
