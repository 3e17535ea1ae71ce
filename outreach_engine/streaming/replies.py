"""Reply validation as a stream, with the same accepted log as the batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import workflow as W
from ..schemas import REPLIES_LOG
from .common import parquet_stream, run_until_caught_up


def reply_log_stream(replies: DataFrame, out_dir: str):
    """Writer: accepted replies (distinct after normalising) and a quarantine."""
    n = W.normalise_replies(replies)
    key = ["contact_email", "company", "_type", "reply_text", "timestamp"]
    distinct = n.dropDuplicates(key)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.filter(F.col("reject_reason").isNull()).withColumn("reply_type", F.col("_type"))
         .select(*W.REPLY_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/replies_log/batch_id={batch_id}"))
        (batch.filter(F.col("reject_reason").isNotNull()).select(*W.REPLY_COLUMNS, "reject_reason")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        batch.unpersist()

    return distinct.writeStream.foreachBatch(write)


def run_reply_log(spark: SparkSession, replies_path: str, out_dir: str) -> DataFrame:
    stream = parquet_stream(spark, replies_path, REPLIES_LOG)
    run_until_caught_up(reply_log_stream(stream, out_dir), f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/replies_log").select(*W.REPLY_COLUMNS)
