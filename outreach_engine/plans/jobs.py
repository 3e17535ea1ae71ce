"""Batch jobs over a folder of tables, one per report or table change.

Every function takes ``(spark, tables_dir)``.  Jobs that change a table
write the next state (and any log or quarantine rows) to a fresh folder
below ``spark.checkpoint.dir`` and return the written rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import contacts as C
from ..operators import drafts as D
from ..operators import enrich as E
from ..operators import performance as P
from ..operators import quality as Q
from ..operators import reports as R
from ..operators import responses as RS
from ..operators import twins
from ..operators import workflow as W
from ..operators.history import conversation_history as history
from ..schemas import API_ERRORS_LOG, ENRICHMENT_FIELDS, TABLE_KEYS
from ..session import job_dir
from ..sources import export, sinks
from ..sources.keyed_store import KeyedStore
from ..sources.run_log import RunLog, log_place
from ..sources.tables import Tables
from . import logs, params


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# -- enrichment ---------------------------------------------------------------

def pending_companies(spark, tables_dir):
    """Companies still waiting for enrichment."""
    return E.pending_companies(_t(spark, tables_dir).processed_companies).select("company")


def question_fanout(spark, tables_dir):
    """The six research questions of every pending company."""
    return E.question_fanout(_t(spark, tables_dir).processed_companies)


def unanswered_questions(spark, tables_dir):
    """Research questions that still need a model call."""
    t = _t(spark, tables_dir)
    return E.unanswered_questions(t.processed_companies, t.model_responses)


def answered_requests(spark, tables_dir):
    """The response later stages use, per logged request."""
    return RS.answered_requests(_t(spark, tables_dir).model_responses)


def retry_candidates(spark, tables_dir):
    """Logged requests without a usable response."""
    return RS.retry_candidates(_t(spark, tables_dir).model_responses)


def answers_pivot(spark, tables_dir):
    """Research answers q1..q6 per company."""
    return E.answers_pivot(_t(spark, tables_dir).model_responses)


def enrichment_prompts(spark, tables_dir):
    """One synthesis request per pending company."""
    t = _t(spark, tables_dir)
    return E.enrichment_prompts(t.processed_companies, t.model_responses)


def parse_enrichment(spark, tables_dir):
    """Each company's logged synthesis response as a 15-field record."""
    return E.parse_enrichment(_t(spark, tables_dir).model_responses).select(
        "company", "status", *ENRICHMENT_FIELDS)


def _apply_enrichment(spark, tables_dir, on_error: str, job: str):
    t = _t(spark, tables_dir)
    companies = t.processed_companies
    synthesis = t.model_responses.filter(F.col("stage") == "synthesis")
    parsed = E.parse_enrichment(E.for_entities(synthesis, E.pending_companies(companies))).checkpoint()
    out = job_dir(spark, job)
    sinks.append_rows(E.enrichment_errors(companies, parsed, params.AS_OF, on_error), f"{out}/api_errors_log")
    state = E.apply_enrichment(companies, parsed, params.AS_OF, on_error)
    return sinks.write_state(state, f"{out}/processed_companies", "processed_companies")


def apply_logged_enrichment(spark, tables_dir):
    """Store parsed results of pending companies; failures stay pending and are logged."""
    return _apply_enrichment(spark, tables_dir, "retry", "apply_logged_enrichment")


def enrichment_blank_on_failure(spark, tables_dir):
    """Store parsed results; failed companies are blanked and marked processed."""
    return _apply_enrichment(spark, tables_dir, "blank", "enrichment_blank_on_failure")


def error_log(spark, tables_dir):
    """Failed and unparseable model calls as API error log rows, appended to the log."""
    path, run = log_place(spark, "error_log")
    log = RunLog(spark, f"{path}/api_errors_log", API_ERRORS_LOG)
    log.append(RS.error_log(_t(spark, tables_dir).model_responses), run)
    return log.read()


def call_failure_rates(spark, tables_dir):
    """Failed calls and unanswered requests per stage."""
    return RS.call_failure_rates(_t(spark, tables_dir).model_responses)


# -- contacts and profiles ------------------------------------------------------

def contact_prompts(spark, tables_dir):
    """One contact-discovery request per processed company."""
    return C.contact_prompts(_t(spark, tables_dir).processed_companies)


def parse_contacts(spark, tables_dir):
    """People in each company's latest contact-discovery answer."""
    return C.parse_contacts(_t(spark, tables_dir).model_responses)


def store_discovered_contacts(spark, tables_dir):
    """Upsert found people into company_contacts; people without email are quarantined."""
    t = _t(spark, tables_dir)
    state, rejected = C.store_discovered_contacts(t.company_contacts, t.model_responses, params.AS_OF)
    out = job_dir(spark, "store_discovered_contacts")
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return sinks.write_state(state, f"{out}/company_contacts", "company_contacts")


def profiles_to_fetch(spark, tables_dir):
    """Contacts with a profile URL and no cached profile."""
    t = _t(spark, tables_dir)
    return C.profiles_to_fetch(t.company_contacts, t.contact_profiles)


def cache_profiles(spark, tables_dir):
    """Store fetched profiles that are newer than the cached ones, rewriting only what changes."""
    t = _t(spark, tables_dir)
    store = KeyedStore(spark, f"{job_dir(spark, 'cache_profiles')}/contact_profiles", "contact_email", buckets=16)
    store.create(t.contact_profiles)
    store.upsert(C.profile_changes(store.read(), t.fetched_profiles))
    return store.read()


def twin_contacts(spark, tables_dir):
    """Contacts stored under several spellings of one address, with their drafts and deliveries."""
    t = _t(spark, tables_dir)
    return C.twin_contacts(t.company_contacts, t.email_drafts, t.send_log)


def merge_twin_contacts(spark, tables_dir):
    """Merge contacts stored under several spellings of one address, in every table that names them."""
    t, out = _t(spark, tables_dir), job_dir(spark, "merge_twin_contacts")
    merged = sinks.write_state(twins.merged_addresses(t.company_contacts), f"{out}/merged_addresses")
    sinks.write_state(twins.merge_profiles(t.contact_profiles, merged), f"{out}/contact_profiles")
    sinks.write_state(twins.merge_drafts(t.email_drafts, merged), f"{out}/email_drafts")
    for name in ("send_log", "replies_log", "draft_requests"):
        sinks.write_state(twins.carry_address(t[name], merged), f"{out}/{name}")
    return sinks.write_state(twins.merge_contacts(t.company_contacts, merged), f"{out}/company_contacts", "company_contacts")


def profile_links(spark, tables_dir):
    """Company page and people-search links of processed companies."""
    return C.profile_links(_t(spark, tables_dir).processed_companies, params.PROFILE_BASE)


# -- drafts -----------------------------------------------------------------------

def email_generated_flag(spark, tables_dir):
    """Recomputed email_generated flag of every company."""
    t = _t(spark, tables_dir)
    return D.email_generated_flag(t.processed_companies, t.email_drafts)


def draft_candidates(spark, tables_dir):
    """Contacts of processed companies without a draft."""
    t = _t(spark, tables_dir)
    return D.draft_candidates(t.company_contacts, t.processed_companies, t.email_drafts).select(
        "contact_email", "company", "contact_name")


def draft_context(spark, tables_dir):
    """Contact, company enrichment and profile per contact."""
    t = _t(spark, tables_dir)
    return D.draft_context(t.company_contacts, t.processed_companies, t.contact_profiles)


def attach_sender(spark, tables_dir):
    """The sender's profile fields on every draft-context row."""
    t = _t(spark, tables_dir)
    ctx = t.company_contacts.join(t.processed_companies.select("company"), "company", "left_semi")
    return D.attach_sender(ctx.select("contact_email"), params.SENDER_PROFILE)


def draft_prompts(spark, tables_dir):
    """One drafting request per draft candidate."""
    t = _t(spark, tables_dir)
    return D.draft_prompts(t.company_contacts, t.processed_companies, t.contact_profiles, t.email_drafts)


def intent_prompts(spark, tables_dir):
    """Each draft's intent template filled in, with unknown placeholders listed."""
    t = _t(spark, tables_dir)
    return D.intent_prompts(t.email_drafts, t.intent_catalog, t.processed_companies, params.TEMPLATE_VALUES)


def next_draft_version(spark, tables_dir):
    """Version the next draft of each contact takes."""
    t = _t(spark, tables_dir)
    return D.next_draft_version(t.company_contacts, t.email_drafts)


def backfill_intent(spark, tables_dir):
    """Drafts without an intent get the default intent."""
    return D.backfill_intent(_t(spark, tables_dir).email_drafts, params.DEFAULT_INTENT).select("id", "intent")


def drafts_by_intent(spark, tables_dir):
    """Drafts with the default intent, counting drafts without one."""
    return D.drafts_by_intent(_t(spark, tables_dir).email_drafts, params.DEFAULT_INTENT,
                              params.DEFAULT_INTENT).select(
        "id", "contact_email", "draft_version", "intent", "status")


def version_violations(spark, tables_dir):
    """Contacts with two drafts of the same version."""
    return Q.version_violations(_t(spark, tables_dir).email_drafts)


# -- review, sending, replies ---------------------------------------------------------

def review_queue(spark, tables_dir):
    """Drafts waiting for review or approved."""
    return W.review_queue(_t(spark, tables_dir).email_drafts, params.REVIEW_STATUSES).select(
        "id", "company", "contact_email", "draft_version", "status", "created_at")


def apply_reviews(spark, tables_dir):
    """Apply reviewer decisions; writes the next email_drafts state."""
    t = _t(spark, tables_dir)
    state = W.apply_reviews(t.email_drafts, t.review_decisions)
    written = sinks.write_state(state, f"{job_dir(spark, 'apply_reviews')}/email_drafts", "email_drafts")
    return written.select("id", "draft_content", "status", "send_date")


def due_drafts(spark, tables_dir):
    """The outbox: approved drafts whose send date has come."""
    return W.due_drafts(_t(spark, tables_dir).email_drafts, params.AS_OF).select(
        "id", "contact_email", "send_date")


def record_sends(spark, tables_dir):
    """Log each distinct receipt once, then derive and write the next draft states."""
    t = _t(spark, tables_dir)
    path, run = log_place(spark, "record_sends")
    written = logs.record_sends(spark, t.email_drafts, t.send_log, f"{path}/send_log",
                                f"{job_dir(spark, 'record_sends')}/email_drafts", run)
    return written.select("id", "status", "sent_at")


def prepare_outbox(spark, tables_dir):
    """What to send now, after all reviews and receipts; due drafts without an address are reported apart."""
    t = _t(spark, tables_dir)
    out = job_dir(spark, "prepare_outbox")
    drafts = sinks.write_state(W.record_sends(W.apply_reviews(t.email_drafts, t.review_decisions), t.send_log),
                               f"{out}/email_drafts", "email_drafts")
    to_send, without_address = W.outbox(drafts, params.AS_OF)
    without_address.write.parquet(f"{out}/without_address")
    return to_send


def log_replies(spark, tables_dir):
    """Accepted, normalised, distinct replies; refused rows are quarantined."""
    path, run = log_place(spark, "log_replies")
    return logs.log_replies(spark, _t(spark, tables_dir).replies_log, f"{path}/replies_log",
                            f"{job_dir(spark, 'log_replies')}/quarantine", run)


def conversation_history(spark, tables_dir):
    """Everything said with each contact so far, in order."""
    t = _t(spark, tables_dir)
    return history(t.email_drafts, t.send_log, t.replies_log)


def reply_attribution(spark, tables_dir):
    """Each reply with the draft last delivered to the contact before it."""
    t = _t(spark, tables_dir)
    return W.reply_attribution(t.replies_log, t.send_log)


# -- reports -----------------------------------------------------------------------

def enrichment_coverage(spark, tables_dir):
    """Enriched companies out of all companies."""
    return R.enrichment_coverage(_t(spark, tables_dir).processed_companies)


def sent_this_week(spark, tables_dir):
    """Emails delivered this week so far."""
    return R.sent_this_week(_t(spark, tables_dir).send_log, params.AS_OF)


def weekly_sends(spark, tables_dir):
    """Delivered and failed sends per week."""
    return R.weekly_sends(_t(spark, tables_dir).send_log)


def response_rate(spark, tables_dir):
    """Share of contacted people who answered."""
    t = _t(spark, tables_dir)
    return R.response_rate(t.send_log, t.replies_log)


def outreach_dashboard(spark, tables_dir):
    """Coverage, sends this week and response rate in one row."""
    t = _t(spark, tables_dir)
    return R.outreach_dashboard(t.processed_companies, t.send_log, t.replies_log, params.AS_OF)


def reply_breakdown(spark, tables_dir):
    """Replies and repliers per reply type."""
    return R.reply_breakdown(_t(spark, tables_dir).replies_log)


def intent_performance(spark, tables_dir):
    """Drafts, deliveries and answers per intent."""
    t = _t(spark, tables_dir)
    return P.intent_performance(t.email_drafts, t.send_log, t.replies_log, params.DEFAULT_INTENT)


def company_funnel(spark, tables_dir):
    """Contacts found, drafted, reached and answered per company."""
    t = _t(spark, tables_dir)
    return R.company_funnel(t.processed_companies, t.company_contacts, t.email_drafts, t.send_log,
                            t.replies_log)


def email_activity(spark, tables_dir):
    """Drafting, sending and replying events in one timeline."""
    t = _t(spark, tables_dir)
    return R.email_activity(t.email_drafts, t.send_log, t.replies_log)


def _graph(t: Tables) -> DataFrame:
    return R.outreach_graph(t.processed_companies, t.company_contacts, t.contact_profiles,
                            t.email_drafts, t.send_log, t.replies_log)


def outreach_graph(spark, tables_dir):
    """Company and contact view with profile and activity."""
    return _graph(_t(spark, tables_dir))


def outreach_export(spark, tables_dir):
    """Write the outreach view as CSV and HTML; returns the rows read back from the CSV."""
    graph = _graph(_t(spark, tables_dir)).checkpoint()
    out = job_dir(spark, "outreach_export")
    export.write_csv(graph, f"{out}/csv")
    export.write_html(graph, f"{out}/html")
    return export.read_csv(spark, f"{out}/csv", graph.schema)


def key_violations(spark, tables_dir):
    """NULL or repeated keys in keyed tables and sheet exports."""
    t = _t(spark, tables_dir)
    tables = {name: (t[name], key) for name, key in TABLE_KEYS.items()}
    tables["company_sheet"] = (t.company_sheet, "company")
    tables["research_sheet"] = (t.research_sheet, "company")
    return Q.key_violations(tables)


def orphan_rows(spark, tables_dir):
    """Child rows whose parent row is missing, per documented relationship."""
    t = _t(spark, tables_dir)
    rel = [
        ("company_contacts.company", t.company_contacts, "company", t.processed_companies, "company"),
        ("contact_profiles.contact_email", t.contact_profiles, "contact_email", t.company_contacts, "contact_email"),
        ("email_drafts.contact_email", t.email_drafts, "contact_email", t.company_contacts, "contact_email"),
        ("replies_log.contact_email", t.replies_log, "contact_email", t.company_contacts, "contact_email"),
        ("email_drafts.company", t.email_drafts, "company", t.processed_companies, "company"),
        ("send_log.draft_id", t.send_log, "draft_id", t.email_drafts, "id"),
        ("review_decisions.draft_id", t.review_decisions, "draft_id", t.email_drafts, "id"),
    ]
    return Q.orphan_rows(rel)


def init_tables(spark, tables_dir):
    """Make sure the eight outreach tables exist; missing ones are created empty."""
    return sinks.init_tables(spark, tables_dir, job_dir(spark, "init_tables"))



def review_backlog(spark, tables_dir):
    """Drafts per status and intent with their oldest and newest creation time."""
    return W.review_backlog(_t(spark, tables_dir).email_drafts, params.DEFAULT_INTENT)


def stuck_outbox(spark, tables_dir):
    """Approved drafts overdue by more than two days without a delivered receipt."""
    t = _t(spark, tables_dir)
    return W.stuck_outbox(t.email_drafts, t.send_log, params.AS_OF, 2)


def research_gaps(spark, tables_dir):
    """Processed companies whose research notes are missing or blank."""
    t = _t(spark, tables_dir)
    return E.research_gaps(t.processed_companies, t.company_research)



def follow_up_candidates(spark, tables_dir):
    """Contacts due a follow-up: last delivery a week old, unanswered, no newer draft."""
    t = _t(spark, tables_dir)
    return W.follow_up_candidates(t.email_drafts, t.send_log, t.replies_log, params.AS_OF, 7)


def reply_latency(spark, tables_dir):
    """Answers per intent and the hours from the answered delivery to the answer."""
    t = _t(spark, tables_dir)
    return P.reply_latency(t.email_drafts, t.send_log, t.replies_log, params.DEFAULT_INTENT)


def intent_usage(spark, tables_dir):
    """Intents with and without templates, and how many drafts use each."""
    t = _t(spark, tables_dir)
    return D.intent_usage(t.email_drafts, t.intent_catalog, params.DEFAULT_INTENT)
