"""A keyed table that changes in place, a few files at a time.

Rows are kept in folders by a hash of their key.  A change rewrites only the
folders that hold changed keys (dynamic partition overwrite), so replacing one
row of a large table costs one folder and leaves all other files as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keyed import delete_keys, upsert

_BUCKET, _LIVE = "key_bucket", "is_live"


class KeyedStore:
    """The table at ``path``, one row per ``key``; ``buckets`` must stay as the table was created."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, touched: DataFrame, mode: str) -> None:
        # Each touched folder gets one row that is not live, so that deleting its last key replaces it too.
        marks = touched.select(_BUCKET).distinct().withColumn(_LIVE, F.lit(False))
        out = rows.withColumn(_BUCKET, self._bucket()).withColumn(_LIVE, F.lit(True)).unionByName(marks, allowMissingColumns=True)
        (out.repartition(_BUCKET).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(_BUCKET).parquet(self.path))

    def create(self, rows: DataFrame) -> None:
        """Write the first state; fails if there is a table already."""
        every = self.spark.range(self.buckets).select(F.col("id").cast("int").alias(_BUCKET))
        self._write(rows, every, "errorifexists")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).filter(_LIVE).drop(_LIVE, _BUCKET)

    def _change(self, keys: DataFrame, change) -> None:
        touched = keys.select(self._bucket().alias(_BUCKET)).distinct()
        stored = self.spark.read.parquet(self.path).join(touched, _BUCKET, "left_semi").filter(_LIVE).drop(_LIVE, _BUCKET)
        # The next state is on disk before the folders it was read from are replaced.
        self._write(change(stored).checkpoint(), touched, "overwrite")

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows, one per key.  Repeating a change that was cut short completes it."""
        rows = rows.checkpoint()
        self._change(rows, lambda stored: upsert(stored, rows, self.key))

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with these keys; unknown keys change nothing."""
        keys = keys.select(self.key).checkpoint()
        self._change(keys, lambda stored: delete_keys(stored, keys, self.key))
