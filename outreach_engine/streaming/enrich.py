"""Enrich companies as they arrive in a stream, and those that got no answer again later.

Each micro-batch writes its companies with their new state.  Those still
pending afterwards are carried into the next micro-batch, or into one more
pass when a run has caught up.  What waits is read from the batches already
written, so it survives a restart and grows only with the companies that wait.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import pipelines
from ..schemas import PROCESSED_COMPANIES
from ..sources.tables import exists, read_table, table_path
from .common import parquet_stream, run_until_caught_up

COLUMNS = PROCESSED_COMPANIES.fieldNames()


def _batches(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The companies of all batches with their ``batch_id``."""
    path = f"{out_dir}/companies"
    return spark.read.parquet(path).select(*COLUMNS, F.col("batch_id").cast("bigint")) if exists(spark, path) else None


def enriched_companies(spark: SparkSession, out_dir: str, before: int = 2**62) -> DataFrame:
    """Each company that has arrived, as the last batch (before ``before``) left it."""
    rows = _batches(spark, out_dir)
    if rows is None:
        return spark.createDataFrame([], PROCESSED_COMPANIES)
    row = F.max_by(F.struct(*COLUMNS), "batch_id").alias("_row")
    return rows.filter(F.col("batch_id") < before).groupBy("company").agg(row).select("_row.*")


def waiting_companies(spark: SparkSession, out_dir: str, before: int = 2**62) -> DataFrame:
    """Companies that have arrived and are still without enrichment."""
    return enriched_companies(spark, out_dir, before).filter("company_processed = false")


def enrich_batch(spark: SparkSession, batch: DataFrame, batch_id: int, stored_log: DataFrame | None, out_dir: str,
                 client_factory: Callable, as_of: dt.datetime | str) -> None:
    """Enrich a batch together with the companies that wait; a replayed batch replaces its own output."""
    arrived = batch.select(*COLUMNS)
    waiting = waiting_companies(spark, out_dir, batch_id).join(arrived.select("company"), "company", "left_anti")
    state = pipelines.enrich_pending_companies(
        spark, arrived.unionByName(waiting.select(*COLUMNS)).checkpoint(), stored_log, f"{out_dir}/batches/batch_id={batch_id}",
        client_factory, as_of, log_path=f"{out_dir}/responses", mode="overwrite")
    state.write.mode("overwrite").parquet(f"{out_dir}/companies/batch_id={batch_id}")


def run_enrichment_stream(spark: SparkSession, tables_dir: str, out_dir: str, client_factory: Callable,
                          as_of: dt.datetime | str) -> DataFrame:
    """Stream the stored companies through enrichment; returns every company that has arrived.

    All batches share one response log, so an answered request is never sent
    again.  After catching up, companies that still wait get one more try.
    """
    stream = parquet_stream(spark, table_path(tables_dir, "processed_companies"), PROCESSED_COMPANIES)
    stored_log = read_table(spark, tables_dir, "model_responses")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        enrich_batch(spark, batch, batch_id, stored_log, out_dir, client_factory, as_of)

    run_until_caught_up(stream.writeStream.foreachBatch(enrich), f"{out_dir}/checkpoint")
    if not waiting_companies(spark, out_dir).isEmpty():
        # Takes the number of the stream's next batch, which then starts from the same answers.
        last = _batches(spark, out_dir).agg(F.max("batch_id")).first()[0]
        enrich_batch(spark, spark.createDataFrame([], PROCESSED_COMPANIES), last + 1, stored_log, out_dir, client_factory, as_of)
    return enriched_companies(spark, out_dir)
