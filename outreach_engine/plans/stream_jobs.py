"""Streaming jobs over a folder of tables (run until caught up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import COMPANY_SPEC
from ..session import job_dir
from ..sources.tables import read_table, table_path
from ..streaming import replies, sends
from ..streaming import sync as stream_sync_mod
from .params import AS_OF


def stream_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply company sheet exports as they arrive; returns processed_companies."""
    initial = read_table(spark, tables_dir, "processed_companies")
    out_dir = job_dir(spark, "stream_sync")
    stream_sync_mod.announce(spark, f"{out_dir}/manifests", table_path(tables_dir, "company_sheet"), AS_OF)
    return stream_sync_mod.run_manifest_sync_stream(spark, f"{out_dir}/manifests", initial, out_dir, AS_OF, COMPANY_SPEC)


def stream_weekly_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly delivered counts kept current as receipts stream in."""
    return sends.run_weekly_sends(spark, table_path(tables_dir, "send_log"), job_dir(spark, "stream_weekly_sends"))


def stream_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts applied to drafts as they stream in; returns id, status, sent_at."""
    drafts = read_table(spark, tables_dir, "email_drafts")
    state = sends.run_receipts(spark, table_path(tables_dir, "send_log"), drafts,
                               job_dir(spark, "stream_receipts"))
    return state.select("id", "status", "sent_at")


def stream_reply_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies validated as they stream in; returns the accepted log."""
    return replies.run_reply_log(spark, table_path(tables_dir, "replies_log"), job_dir(spark, "stream_reply_log"))
