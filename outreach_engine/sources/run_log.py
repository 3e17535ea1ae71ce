"""Append-only logs that a job may write again without repeating a row.

Each run of a job has a name and its own folder in the log.  A run logs only
what no other run has logged, and replaces its own folder as a whole.  So a
run that stopped halfway is simply started again under the same name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import job_dir, scratch_root

#: Names the run whose logs a job continues; without it each run has logs of its own.
RUN_SETTING = "spark.outreach.run"


class RunLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/run=none")  # so that there is a log to read

    def _runs(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("run", T.StringType())])).parquet(self.path)

    def read(self, other_than: str | None = None) -> DataFrame:
        """The rows of all runs, or of all but one."""
        return (self._runs().filter(F.col("run") != other_than) if other_than else self._runs()).drop("run")

    def append(self, rows: DataFrame, run: str | None = None) -> None:
        """Log the rows that no other run has logged; equal rows count as often as they occur."""
        run = run or uuid.uuid4().hex
        rows.select(*self.schema.fieldNames()).exceptAll(self.read(other_than=run)).write.mode("overwrite").parquet(f"{self.path}/run={run}")


def log_place(spark: SparkSession, job: str) -> tuple[str, str | None]:
    """Folder and run name for a job's logs: shared by all named runs, else a fresh folder."""
    run = spark.conf.get(RUN_SETTING, None)
    return (f"{scratch_root(spark)}/logs/{job}", run) if run else (job_dir(spark, job), None)
