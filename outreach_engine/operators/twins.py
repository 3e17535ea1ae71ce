"""Merging contacts stored under several spellings of one email address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip_ws
from ..functions.time import newest_first
from ..schemas import COMPANY_CONTACTS, CONTACT_PROFILES, EMAIL_DRAFTS
from .drafts import number_new_drafts


def _newest(time: str) -> list[Column]:
    """Sort keys that put the latest time first, rows without one last and ties by stored address."""
    return [F.col(time).isNull(), newest_first(F.col(time)), F.col("contact_email")]


def merged_addresses(contacts: DataFrame) -> DataFrame:
    """``contact_email`` and the address it is ``merged_into``, for each stored spelling that has a twin.

    Spellings are twins if only outer white space and case tell them apart.
    """
    spellings = contacts.select("contact_email").distinct().withColumn("merged_into", F.lower(strip_ws(F.col("contact_email"))))
    twins = spellings.filter("merged_into != ''").groupBy("merged_into").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return spellings.join(twins.select("merged_into"), "merged_into", "left_semi").select("contact_email", "merged_into")


def merge_contacts(contacts: DataFrame, merged: DataFrame) -> DataFrame:
    """One row per group of twins; all other contacts stay as they are.

    Each field comes from the latest added twin that has it, and the merged
    contact counts as added when its first twin was.
    """
    rows = contacts.dropDuplicates(["contact_email"])
    fields = [c for c in COMPANY_CONTACTS.fieldNames() if c not in ("contact_email", "added_at")]
    order = F.struct(*_newest("added_at"))
    one = rows.join(merged, "contact_email").groupBy("merged_into").agg(
        *[F.min_by(c, F.when(~is_blank(F.col(c)), order)).alias(c) for c in fields], F.min("added_at").alias("added_at"))
    rest = rows.join(merged, "contact_email", "left_anti")
    columns = COMPANY_CONTACTS.fieldNames()
    return rest.select(*columns).unionByName(one.withColumnRenamed("merged_into", "contact_email").select(*columns))


def _affected(merged: DataFrame) -> DataFrame:
    """``merged``, and the new addresses themselves: rows may name one that no contact was stored under."""
    return merged.unionByName(merged.select(F.col("merged_into").alias("contact_email"), "merged_into")).distinct()


def carry_address(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each merged ``contact_email`` replaced by its new address."""
    return rows.join(merged, "contact_email", "left").withColumn(
        "contact_email", F.coalesce("merged_into", "contact_email")).select(*rows.columns)


def merge_profiles(profiles: DataFrame, merged: DataFrame) -> DataFrame:
    """The newest profile of each merged contact, and all other profiles."""
    affected, columns = _affected(merged), CONTACT_PROFILES.fieldNames()
    values = F.struct(*[c for c in columns if c != "contact_email"])
    newest = profiles.join(affected, "contact_email").groupBy("merged_into").agg(
        F.min_by(values, F.struct(*_newest("enriched_at"))).alias("_p"))
    rest = profiles.join(affected, "contact_email", "left_anti")
    return rest.select(*columns).unionByName(newest.select(F.col("merged_into").alias("contact_email"), "_p.*").select(*columns))


def merge_drafts(drafts: DataFrame, merged: DataFrame) -> DataFrame:
    """All drafts; those of merged contacts get versions 1, 2, ... by creation time (none: last), then id."""
    affected, columns = _affected(merged), EMAIL_DRAFTS.fieldNames()
    moved = drafts.join(affected, "contact_email").withColumn("contact_email", F.col("merged_into")).drop("merged_into")
    order = F.struct(F.col("created_at").isNull(), "created_at", "id")
    # The pass gives ids too, which stored drafts have already.
    numbered = number_new_drafts(drafts.limit(0), moved.withColumn("_seq", order).withColumnRenamed("id", "_id"))
    rest = drafts.join(affected, "contact_email", "left_anti")
    return rest.select(*columns).unionByName(numbered.withColumn("id", F.col("_id")).select(*columns))
