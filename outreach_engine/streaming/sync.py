"""Apply sheet exports as they arrive.

An export may have any number of part files, so a stream of its files cannot
tell when it is complete.  The exporter therefore ends by writing a manifest
row that names the finished export (``announce``), and the stream reads
manifests.

A micro-batch may bring several snapshots; only the newest is applied, so a
company is never deleted because its row belongs to a snapshot still being
written.  Each applied batch writes ``states/<batch id>`` and then
``commits/<batch id>``; the base of a batch is the last committed state
before it, so a replayed batch produces the same state again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sync
from ..schemas import COMPANY_SPEC, TableSpec
from ..sources.tables import exists, read_path
from .common import run_until_caught_up


def _last_commit_before(spark: SparkSession, out_dir: str, batch_id: int) -> int | None:
    commits = f"{out_dir}/commits"
    if not exists(spark, commits):
        return None
    row = (spark.read.parquet(commits).filter(F.col("batch_id") < batch_id)
           .agg(F.max("batch_id").alias("b")).first())
    return None if row is None or row["b"] is None else int(row["b"])


def current_state(spark: SparkSession, out_dir: str, initial: DataFrame, spec: TableSpec,
                  before: int | None = None) -> DataFrame:
    """The last committed state (before batch ``before``), or ``initial``."""
    b = _last_commit_before(spark, out_dir, before if before is not None else 2**62)
    if b is None:
        return initial
    return read_path(spark, f"{out_dir}/states/{b}/state", spec.table)


def _apply_snapshot(spark: SparkSession, snap: DataFrame, name: str, batch_id: int, initial: DataFrame,
                    out_dir: str, as_of: dt.datetime | str, spec: TableSpec) -> None:
    base = current_state(spark, out_dir, initial, spec, before=batch_id)
    sync.sync_table(spark, snap, base, spec, as_of, f"{out_dir}/states/{batch_id}", mode="overwrite")
    (spark.createDataFrame([(batch_id, name)], "batch_id long, snapshot string")
     .write.mode("overwrite").parquet(f"{out_dir}/commits/batch={batch_id}"))


MANIFEST = "snapshot_path string, written_at timestamp_ntz, format string"


def announce(spark: SparkSession, manifest_dir: str, snapshot_path: str, written_at: dt.datetime,
             fmt: str = "parquet") -> None:
    """Tell the stream that the export at ``snapshot_path`` is complete."""
    row = spark.createDataFrame([(snapshot_path, written_at, fmt)], MANIFEST)
    row.coalesce(1).write.mode("append").json(manifest_dir)


def apply_manifests(spark: SparkSession, manifests: DataFrame, initial: DataFrame, out_dir: str,
                    as_of: dt.datetime | str, spec: TableSpec = COMPANY_SPEC):
    """Stream writer that syncs the newest snapshot named by each batch of manifests."""
    from ..sources.sheets import scan_sheet

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max_by(F.struct("snapshot_path", "format"),
                                    F.struct("written_at", "snapshot_path")).alias("m")).first()["m"]
        if newest is not None:
            snap = scan_sheet(spark, newest["snapshot_path"], spec, newest["format"] or "parquet")
            _apply_snapshot(spark, snap, newest["snapshot_path"], batch_id, initial, out_dir, as_of, spec)

    return manifests.writeStream.foreachBatch(apply)


def run_manifest_sync_stream(spark: SparkSession, manifest_dir: str, initial: DataFrame, out_dir: str,
                             as_of: dt.datetime | str, spec: TableSpec = COMPANY_SPEC) -> DataFrame:
    """Apply the snapshots listed by manifests available now; returns the state."""
    manifests = spark.readStream.schema(MANIFEST).json(manifest_dir)
    run_until_caught_up(apply_manifests(spark, manifests, initial, out_dir, as_of, spec),
                        f"{out_dir}/checkpoint")
    return current_state(spark, out_dir, initial, spec)

