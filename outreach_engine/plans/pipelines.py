"""Jobs that call the language model: enrichment, contact discovery, drafting.

Each pipeline reads the stored tables and the response log, calls the model
only for requests the log cannot answer, appends every attempt to the log,
and writes the next table state to a new folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import contacts as C
from ..operators import drafts as D
from ..operators import enrich as E
from ..operators import responses as RS
from ..sources import sinks
from .calls import DEFAULT_MODEL, read_log, run_stage, with_request_ids

RESEARCH_TEMPERATURE = 0.3
SYNTHESIS_TEMPERATURE = 0.7
CONTACTS_TEMPERATURE = 0.3
DRAFT_TEMPERATURE = 0.6
CALL_TIMEOUT = 30.0
SYNTHESIS_SYSTEM = "Turn research notes into one accurate company record."
DRAFT_SYSTEM = "You write short, plain-text outreach emails."


def _full_log(spark: SparkSession, stored_log: DataFrame | None, log_path: str) -> DataFrame:
    new = read_log(spark, log_path)
    return new if stored_log is None else stored_log.unionByName(new)


def answer_questions(spark, companies, stored_log, log_path, client_factory, partitions=None):
    """Ask every unanswered research question once; returns this run's attempts."""
    qs = E.unanswered_questions(companies, _full_log(spark, stored_log, log_path))
    reqs = with_request_ids(qs.select(F.col("company").alias("entity_key"), "slot",
                                      F.col("question").alias("prompt")),
                            "research", DEFAULT_MODEL, RESEARCH_TEMPERATURE)
    return run_stage(spark, reqs, None, log_path, client_factory, temperature=RESEARCH_TEMPERATURE,
                     timeout=CALL_TIMEOUT, strip=True, partitions=partitions)


def synthesize_enrichment(spark, companies, stored_log, log_path, client_factory, partitions=None):
    """One synthesis call per pending company not yet answered; returns this run's attempts."""
    log = _full_log(spark, stored_log, log_path)
    prompts = E.enrichment_prompts(companies, log)
    reqs = with_request_ids(prompts.select(F.col("company").alias("entity_key"),
                                           F.lit(0).alias("slot"), "prompt"),
                            "synthesis", DEFAULT_MODEL, SYNTHESIS_TEMPERATURE, SYNTHESIS_SYSTEM)
    return run_stage(spark, reqs, log, log_path, client_factory, temperature=SYNTHESIS_TEMPERATURE,
                     timeout=CALL_TIMEOUT, system=SYNTHESIS_SYSTEM, partitions=partitions)


def enrich_pending_companies(spark: SparkSession, companies: DataFrame, stored_log: DataFrame | None,
                             out_dir: str, client_factory: Callable, as_of: dt.datetime | str,
                             on_error: str = "retry", partitions: int | None = None,
                             log_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Research, synthesise and store every pending company; returns the next state.

    Attempts go to ``log_path`` (default ``out_dir/responses``); failures to
    ``out_dir/api_errors_log``.  A rerun over the returned state and the same
    log makes no calls.
    """
    log_path = log_path or f"{out_dir}/responses"
    answers = answer_questions(spark, companies, stored_log, log_path, client_factory, partitions)
    records = synthesize_enrichment(spark, companies, stored_log, log_path, client_factory, partitions)
    log = _full_log(spark, stored_log, log_path)
    synthesis = log.filter(F.col("stage") == "synthesis")
    parsed = E.parse_enrichment(E.for_entities(synthesis, E.pending_companies(companies))).checkpoint()
    RS.error_log(answers.unionByName(records)).write.mode(mode).parquet(f"{out_dir}/api_errors_log")
    state = E.apply_enrichment(companies, parsed, as_of, on_error)
    return sinks.write_state(state, f"{out_dir}/processed_companies", "processed_companies", mode)


def discover_contacts(spark: SparkSession, companies: DataFrame, contacts: DataFrame,
                      stored_log: DataFrame | None, out_dir: str, client_factory: Callable,
                      as_of: dt.datetime | str, partitions: int | None = None) -> DataFrame:
    """Ask for people in each processed company's ideal roles and store them by email."""
    log_path = f"{out_dir}/responses"
    log = _full_log(spark, stored_log, log_path)
    prompts = C.contact_prompts(companies)
    reqs = with_request_ids(prompts.select(F.col("company").alias("entity_key"), F.lit(0).alias("slot"),
                                           "prompt"), "contacts", DEFAULT_MODEL, CONTACTS_TEMPERATURE)
    run_stage(spark, reqs, log, log_path, client_factory, temperature=CONTACTS_TEMPERATURE,
              timeout=CALL_TIMEOUT, partitions=partitions)
    state, rejected = C.store_discovered_contacts(contacts, _full_log(spark, stored_log, log_path), as_of)
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return sinks.write_state(state, f"{out_dir}/company_contacts", "company_contacts")


def generate_drafts(spark: SparkSession, contacts: DataFrame, companies: DataFrame, profiles: DataFrame,
                    drafts: DataFrame, requests: DataFrame, catalog: DataFrame, out_dir: str, client_factory: Callable,
                    as_of: dt.datetime | str, sender: dict, values: dict[str, str], served: DataFrame | None = None,
                    log_path: str | None = None, partitions: int | None = None) -> DataFrame:
    """Write one email draft per candidate and per open draft request, each a new pending version.

    Below ``out_dir``, ``email_drafts`` gets the new rows, which are returned,
    and ``served_requests`` the ledger of which draft serves which request;
    a next run takes it as ``served``, so a request never gets a second
    draft.  A request without a usable answer stays open.
    """
    log_path = log_path or f"{out_dir}/responses"
    wanted = D.wanted_prompts(D.wanted_drafts(contacts, companies, drafts, requests, served), contacts, companies, profiles,
                              catalog, sender, values).checkpoint()
    reqs = with_request_ids(wanted.select("entity_key", F.lit(0).alias("slot"), "prompt"), "draft", DEFAULT_MODEL,
                            DRAFT_TEMPERATURE, DRAFT_SYSTEM)
    run_stage(spark, reqs, read_log(spark, log_path), log_path, client_factory,
              temperature=DRAFT_TEMPERATURE, timeout=CALL_TIMEOUT, system=DRAFT_SYSTEM,
              strip=True, partitions=partitions)
    answers = RS.latest_answer(read_log(spark, log_path), "draft").filter("trim(response) != ''").select(
        "entity_key", F.col("response").alias("draft_content"))
    new = wanted.join(answers, "entity_key").withColumn("_seq", F.coalesce("request_no", F.lit(-1)))
    numbered = D.number_new_drafts(drafts, new).checkpoint()
    (numbered.filter("request_no IS NOT NULL").select("request_no", "contact_email", F.col("id").alias("draft_id"))
     .write.parquet(f"{out_dir}/served_requests"))
    return sinks.write_state(D.pending_drafts(numbered, as_of), f"{out_dir}/email_drafts", "email_drafts")
