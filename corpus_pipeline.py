"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach_engine.llm import jobs
from outreach_engine.llm.storage import documents, stored

STAGES = [
    ("quality rules", jobs.keep_quality),
    ("near duplicates", jobs.drop_near_copies),
    ("secret scans", jobs.redact_secrets),
    ("packing", jobs.pack_kept),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table and return the last one's rows."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
