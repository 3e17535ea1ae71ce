"""Appending to logs exactly once, so reruns after a failure add nothing twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import workflow as W
from ..schemas import REPLIES_LOG, SEND_LOG
from ..sources import sinks
from ..sources.run_log import RunLog


def record_sends(spark: SparkSession, drafts: DataFrame, receipts: DataFrame, log_path: str,
                 state_path: str, run: str | None = None) -> DataFrame:
    """Append unseen receipts to the send log, then write drafts derived from the log.

    The log is appended first and the draft state is computed from it, so a
    rerun after a failure between the two steps repairs the state without
    logging a receipt twice.  Returns the written draft state.
    """
    log = RunLog(spark, log_path, SEND_LOG)
    log.append(W.unseen_receipts(receipts, log.read(other_than=run)).checkpoint(), run)
    return sinks.write_state(W.record_sends(drafts, log.read()), state_path, "email_drafts", mode="overwrite")


def log_replies(spark: SparkSession, replies: DataFrame, log_path: str, quarantine_path: str,
                run: str | None = None) -> DataFrame:
    """Append accepted replies the log lacks; write refused rows to the quarantine.

    Returns the accepted log.
    """
    accepted, rejected = W.log_replies(replies)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    log = RunLog(spark, log_path, REPLIES_LOG)
    log.append(accepted, run)
    return log.read().select(*W.REPLY_COLUMNS)
