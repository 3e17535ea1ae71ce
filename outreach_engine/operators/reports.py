"""Reports over the outreach tables: lists, tags, coverage, sends, replies.

Every report aggregates before it joins, so a company or contact holding a
large share of the rows is reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import is_array, raw_items
from ..functions.text import is_blank, split_items, strip_ws
from ..functions.time import ntz, week_start
from ..schemas import LIST_COLUMNS

REPLY_TYPES = ["positive", "neutral", "decline", "no_response"]
ANSWER_TYPES = ["positive", "neutral", "decline"]


def _as_datetime(as_of: dt.datetime | str) -> dt.datetime:
    return as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))


def list_items(c: Column) -> Column:
    """Items of a list cell in any of its stored forms, distinct, in order.

    A value that is a JSON array gives its non-null items (strings as they
    are, other values as compact JSON); any other value is split on commas,
    semicolons and line breaks.  Items are stripped and blanks dropped.
    """
    t = strip_ws(c)
    arr = F.when(is_array(t), raw_items(t))
    raw = F.coalesce(F.filter(arr, lambda x: x.isNotNull()), split_items(c))
    cleaned = F.filter(F.transform(raw, strip_ws), lambda x: x != "")
    return F.array_distinct(cleaned)


def explode_lists(companies: DataFrame, columns: list[str] | None = None,
                  key: str = "company") -> DataFrame:
    """One row per distinct (company, list column, item).

    Companies are unique in their table, so per-row distinct items are
    already distinct overall and the job needs no shuffle.
    """
    columns = columns or LIST_COLUMNS
    per_col = F.array(*[F.struct(F.lit(c).alias("list_column"), list_items(F.col(c)).alias("items"))
                        for c in columns])
    return (companies.select(key, F.inline(per_col))
            .select(key, "list_column", F.explode("items").alias("item")))


def company_tags(companies: DataFrame) -> DataFrame:
    """(industry, tag) once per company, for companies with an industry."""
    tags = F.array_distinct(split_items(F.col("tags")))
    return (companies.filter(~is_blank(F.col("industry")))
            .select("industry", F.explode(tags).alias("tag")))


def top_tags_by_industry(companies: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common tags per industry, counting companies.

    Ties break by tag in binary order.  The rank filter lets Spark cut each
    industry to ``k`` rows before the window's shuffle.
    """
    counts = company_tags(companies).groupBy("industry", "tag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("industry").orderBy(F.col("n").desc(), F.col("tag").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("industry", "tag", F.col("n").cast("bigint"), F.col("rank").cast("int")))


def enrichment_coverage(companies: DataFrame) -> DataFrame:
    """Enriched companies (processed flag true) against all companies."""
    return companies.agg(
        F.count_if(F.coalesce(F.col("company_processed"), F.lit(False))).cast("bigint").alias("enriched"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    ).select("enriched", "total",
             F.try_divide(F.col("enriched").cast("double"), F.col("total").cast("double")).alias("ratio"))


def delivered(sends: DataFrame) -> DataFrame:
    return sends.filter(F.col("delivery_status") == "delivered")


def sent_this_week(sends: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Distinct delivered (draft, time) pairs from Monday 00:00 through ``as_of``."""
    t = _as_datetime(as_of)
    monday = dt.datetime.combine(t.date() - dt.timedelta(days=t.weekday()), dt.time())
    pairs = (delivered(sends)
             .filter(F.col("sent_at").between(ntz(monday), ntz(t)))
             .select("draft_id", "sent_at").distinct())
    return pairs.agg(F.count(F.lit(1)).cast("bigint").alias("sends")).select(
        ntz(monday).alias("week_start"), "sends")


def weekly_sends(sends: DataFrame) -> DataFrame:
    """Delivered and failed distinct sends per Monday-based week."""
    s = (sends.filter(F.col("sent_at").isNotNull()
                      & F.col("delivery_status").isin("delivered", "failed"))
         .select("draft_id", "sent_at", "delivery_status").distinct())
    return (s.groupBy(week_start(F.col("sent_at")).alias("week_start"))
            .agg(F.count_if(F.col("delivery_status") == "delivered").cast("bigint").alias("delivered"),
                 F.count_if(F.col("delivery_status") == "failed").cast("bigint").alias("failed")))


def normalised_reply_type(c: Column) -> Column:
    return F.lower(strip_ws(c))


def answered_replies(replies: DataFrame) -> DataFrame:
    """Replies that are a real answer: positive, neutral or decline."""
    return replies.filter(normalised_reply_type(F.col("reply_type")).isin(ANSWER_TYPES))


def response_rate(sends: DataFrame, replies: DataFrame) -> DataFrame:
    """Contacted people (delivered sends) and the share who answered."""
    contacted = (delivered(sends).filter(F.col("contact_email").isNotNull())
                 .select("contact_email").distinct())
    repliers = (answered_replies(replies).select("contact_email").distinct()
                .withColumn("_answered", F.lit(True)))
    joined = contacted.join(repliers, "contact_email", "left")
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("contacted"),
        F.count_if(F.col("_answered").isNotNull()).cast("bigint").alias("replied"),
    ).select("contacted", "replied",
             F.try_divide(F.col("replied").cast("double"), F.col("contacted").cast("double")).alias("rate"))


def outreach_dashboard(companies: DataFrame, sends: DataFrame, replies: DataFrame,
                       as_of: dt.datetime | str) -> DataFrame:
    """Coverage, sends this week and response rate in one row.

    Each part is a one-row aggregate; the three rows are stacked and folded
    into one, so no join is needed.
    """
    cols = ["enriched", "total_companies", "coverage", "sent_this_week", "contacted", "replied",
            "response_rate"]
    cov = enrichment_coverage(companies).select(
        "enriched", F.col("total").alias("total_companies"), F.col("ratio").alias("coverage"))
    week = sent_this_week(sends, as_of).select(F.col("sends").alias("sent_this_week"))
    rate = response_rate(sends, replies).select(
        "contacted", "replied", F.col("rate").alias("response_rate"))
    stacked = cov.unionByName(week, allowMissingColumns=True).unionByName(rate, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def reply_breakdown(replies: DataFrame) -> DataFrame:
    """Replies and distinct repliers per normalised type; unknown types are 'invalid'."""
    t = normalised_reply_type(F.col("reply_type"))
    typed = replies.distinct().withColumn(
        "reply_type", F.when(t.isin(REPLY_TYPES), t).otherwise(F.lit("invalid")))
    return typed.groupBy("reply_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("replies"),
        F.count_distinct("contact_email").cast("bigint").alias("contacts"))


def email_activity(drafts: DataFrame, sends: DataFrame, replies: DataFrame) -> DataFrame:
    """Drafting, sending and replying events of every contact in one timeline."""
    drafted = drafts.select("contact_email", "company", F.lit("drafted").alias("activity"),
                            F.col("created_at").alias("at"), F.col("intent").alias("detail"))
    sent = (delivered(sends).distinct()
            .select("contact_email", "company", F.lit("sent").alias("activity"),
                    F.col("sent_at").alias("at"), F.col("draft_id").cast("string").alias("detail")))
    replied = (replies.distinct()
               .select("contact_email", "company", F.lit("replied").alias("activity"),
                       F.col("timestamp").alias("at"), F.col("reply_type").alias("detail")))
    return drafted.unionByName(sent).unionByName(replied).filter(F.col("at").isNotNull())


def contact_activity(drafts: DataFrame, sends: DataFrame, replies: DataFrame) -> DataFrame:
    """Per contact email: drafts, delivered sends, replies and the last activity time."""
    d = drafts.groupBy("contact_email").agg(
        F.count(F.lit(1)).alias("drafts"), F.max("created_at").alias("_d_last"))
    s = (delivered(sends).select("contact_email", "draft_id", "sent_at").distinct()
         .groupBy("contact_email").agg(F.count(F.lit(1)).alias("delivered"),
                                       F.max("sent_at").alias("_s_last")))
    r = replies.distinct().groupBy("contact_email").agg(
        F.count(F.lit(1)).alias("replies"), F.max("timestamp").alias("_r_last"))
    return (d.join(s, "contact_email", "full_outer").join(r, "contact_email", "full_outer")
            .filter(F.col("contact_email").isNotNull()))


GRAPH_COLUMNS = ["company", "industry", "company_processed", "contact_email", "contact_name",
                 "title", "has_profile", "drafts", "delivered", "replies", "last_activity"]


def outreach_graph(companies: DataFrame, contacts: DataFrame, profiles: DataFrame,
                   drafts: DataFrame, sends: DataFrame, replies: DataFrame) -> DataFrame:
    """Company and contact grain with profile and activity; keeps companies without contacts."""
    comp = companies.select("company", "industry", "company_processed")
    known = contacts.select("company", "contact_email", "contact_name", "title").join(
        comp, "company", "inner")
    has_profile = profiles.select("contact_email").distinct().withColumn("has_profile", F.lit(True))
    act = contact_activity(drafts, sends, replies)
    with_contacts = (known.join(has_profile, "contact_email", "left")
                     .join(act, "contact_email", "left")
                     .select("company", "industry", "company_processed", "contact_email",
                             "contact_name", "title",
                             F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
                             F.coalesce("drafts", F.lit(0)).cast("bigint").alias("drafts"),
                             F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
                             F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"),
                             F.greatest("_d_last", "_s_last", "_r_last").alias("last_activity")))
    lonely = (comp.join(contacts.select("company").distinct(), "company", "left_anti")
              .select("company", "industry", "company_processed",
                      F.lit(None).cast("string").alias("contact_email"),
                      F.lit(None).cast("string").alias("contact_name"),
                      F.lit(None).cast("string").alias("title"),
                      F.lit(False).alias("has_profile"),
                      F.lit(0).cast("bigint").alias("drafts"),
                      F.lit(0).cast("bigint").alias("delivered"),
                      F.lit(0).cast("bigint").alias("replies"),
                      F.lit(None).cast("timestamp_ntz").alias("last_activity")))
    return with_contacts.unionByName(lonely).select(*GRAPH_COLUMNS)


def company_funnel(companies: DataFrame, contacts: DataFrame, drafts: DataFrame,
                   sends: DataFrame, replies: DataFrame) -> DataFrame:
    """Per company: contacts found, drafted, delivered to and answered."""
    drafted = drafts.select("contact_email").distinct().withColumn("_drafted", F.lit(1))
    reached = delivered(sends).select("contact_email").distinct().withColumn("_reached", F.lit(1))
    answered = answered_replies(replies).select("contact_email").distinct().withColumn("_answered", F.lit(1))
    flagged = (contacts.select("company", "contact_email")
               .join(drafted, "contact_email", "left")
               .join(reached, "contact_email", "left")
               .join(answered, "contact_email", "left"))
    per_company = flagged.groupBy("company").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count("_drafted").alias("drafted_contacts"),
        F.count("_reached").alias("delivered_contacts"),
        F.count("_answered").alias("replied_contacts"))
    out = companies.select("company").join(per_company, "company", "left")
    return out.select("company", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                   ["contacts", "drafted_contacts", "delivered_contacts", "replied_contacts"]])
