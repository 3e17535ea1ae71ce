"""Sheet sync jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import enrich, reports, sync
from ..schemas import COMPANY_SPEC, RESEARCH_SPEC
from ..session import job_dir
from ..sources import sinks
from ..sources.sheets import scan_sheet
from ..sources.tables import read_table, table_path
from .params import AS_OF


def _sheet(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    return scan_sheet(spark, table_path(tables_dir, spec.sheet), spec)


def _inputs(spark: SparkSession, tables_dir: str, spec):
    return _sheet(spark, tables_dir, spec), read_table(spark, tables_dir, spec.table)


def latest_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company export with the row furthest down winning per company."""
    return sync.latest_rows(_sheet(spark, tables_dir, COMPANY_SPEC), COMPANY_SPEC)


def sheet_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company sheet rows a sync would refuse, with the reason."""
    return sync.quarantine(_sheet(spark, tables_dir, COMPANY_SPEC), COMPANY_SPEC)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the company sync: one change type per company."""
    sheet, stored = _inputs(spark, tables_dir, COMPANY_SPEC)
    return sync.snapshot_diff(sheet, stored, COMPANY_SPEC, AS_OF)


def research_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the research sync: one change type per research key."""
    sheet, stored = _inputs(spark, tables_dir, RESEARCH_SPEC)
    return sync.snapshot_diff(sheet, stored, RESEARCH_SPEC, AS_OF)


def delta_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many companies the next company sync inserts, updates, deletes, keeps or rejects."""
    sheet, stored = _inputs(spark, tables_dir, COMPANY_SPEC)
    return sync.delta_counts(sync.labelled_delta(sheet, stored, COMPANY_SPEC, AS_OF))


def _sync_one(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    sheet, stored = _inputs(spark, tables_dir, spec)
    out_dir = job_dir(spark, f"sync_{spec.table}")
    result = sync.sync_table(spark, sheet, stored, spec, AS_OF, out_dir)
    result.counts.write.parquet(f"{out_dir}/counts")
    return spark.read.parquet(result.state_path)


def sync_processed_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make processed_companies mirror the company export; returns the written state."""
    return _sync_one(spark, tables_dir, COMPANY_SPEC)


def refresh(spark: SparkSession, sheet: DataFrame, stored: DataFrame, responses: DataFrame, as_of, out_dir: str) -> DataFrame:
    """Apply the newest company sheet, then enrich pending companies from logged answers.

    Companies already enriched keep what was paid for and take only
    ``email_generated`` from the sheet.  No model is called.  Below
    ``out_dir`` stand the sync's state, quarantine and counts, an
    ``api_errors_log`` of pending companies without a usable answer, and the
    next ``processed_companies``, which is returned.
    """
    synced = sync.sync_table(spark, sheet, stored, COMPANY_SPEC, as_of, f"{out_dir}/sync", stored_wins=sync.PAID_ENRICHMENT)
    synced.counts.write.parquet(f"{out_dir}/counts")
    companies = spark.read.parquet(synced.state_path)
    synthesis = responses.filter("stage = 'synthesis'")
    parsed = enrich.parse_enrichment(enrich.for_entities(synthesis, enrich.pending_companies(companies))).checkpoint()
    sinks.append_rows(enrich.enrichment_errors(companies, parsed, as_of), f"{out_dir}/api_errors_log")
    return sinks.write_state(enrich.apply_enrichment(companies, parsed, as_of), f"{out_dir}/processed_companies", "processed_companies")


def refresh_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regular company run: the newest sheet without losing enrichment, then logged answers."""
    sheet, stored = _inputs(spark, tables_dir, COMPANY_SPEC)
    return refresh(spark, sheet, stored, read_table(spark, tables_dir, "model_responses"), AS_OF, job_dir(spark, "refresh_companies"))


def sync_company_research(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make company_research mirror the research export; returns the written state."""
    return _sync_one(spark, tables_dir, RESEARCH_SPEC)


def sync_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync both exports; returns keys per table and change type.

    Both next states are written even if one table fails; failures are
    raised together after the other table finished.
    """
    inputs = {}
    for spec in (COMPANY_SPEC, RESEARCH_SPEC):
        try:
            inputs[spec.table] = _inputs(spark, tables_dir, spec)
        except Exception as exc:  # a missing input fails only its own table
            inputs[spec.table] = exc
    results = sync.sync_all(spark, {k: v for k, v in inputs.items() if not isinstance(v, Exception)},
                            AS_OF, job_dir(spark, "sync_all"))
    failed = [f"{r.table}: {r.error}" for r in results if r.error] + \
        [f"{k}: {v}" for k, v in inputs.items() if isinstance(v, Exception)]
    if failed:
        raise RuntimeError("sync failed for " + "; ".join(failed))
    out = results[0].counts
    for r in results[1:]:
        out = out.unionByName(r.counts)
    return out


def latest_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three tags per industry after applying the latest company export."""
    sheet, stored = _inputs(spark, tables_dir, COMPANY_SPEC)
    return reports.top_tags_by_industry(sync.next_values(sheet, stored, COMPANY_SPEC, ["industry", "tags"]), 3)


def top_tags_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three tags per industry among stored companies."""
    return reports.top_tags_by_industry(read_table(spark, tables_dir, "processed_companies"), 3)


def explode_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct item of each list-valued company column."""
    return reports.explode_lists(read_table(spark, tables_dir, "processed_companies"))


def delta_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company export rows the next sync inserts."""
    sheet, stored = _inputs(spark, tables_dir, COMPANY_SPEC)
    return sync.delta_new(sheet, stored, COMPANY_SPEC)


def delta_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored companies the next sync replaces, with the columns that changed."""
    sheet, stored = _inputs(spark, tables_dir, COMPANY_SPEC)
    return sync.delta_changed(sheet, stored, COMPANY_SPEC)


def delta_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored companies the next sync deletes."""
    sheet, stored = _inputs(spark, tables_dir, COMPANY_SPEC)
    return sync.delta_deleted(sheet, stored, COMPANY_SPEC)
