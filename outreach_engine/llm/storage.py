"""Reading the input tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return it as read back.

    What follows reads files instead of repeating the work, on every attempt.
    """
    spark = df.sparkSession
    path = f"{job_dir(spark, name)}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
