"""Runs that stop halfway, fail or start again: nothing is lost, logged or written twice."""

import pytest
from pyspark.sql import functions as F

from outreach_engine.plans import jobs, params, pipelines
from outreach_engine.schemas import COMPANY_CONTACTS, CONTACT_PROFILES, EMAIL_DRAFTS, INTENT_CATALOG, MODEL_RESPONSES, PROCESSED_COMPANIES
from outreach_engine.sources.run_log import RUN_SETTING, RunLog
from outreach_engine.streaming.enrich import run_enrichment_stream

RECORD = '{"summary": "s", "tags": ["a"]}'


def client(down_for=()):
    """A made-up model that fails for some companies."""
    class Client:
        def complete(self, prompt, **_):
            if any(name in prompt for name in down_for):
                raise TimeoutError("no answer")
            return RECORD if "JSON object" in prompt else prompt

    return Client


def company(name, processed):
    return tuple(name if f == "company" else processed if f == "company_processed" else None for f in PROCESSED_COMPANIES.fieldNames())


def test_a_run_started_again_logs_every_row_once(spark, tmp_path):
    def log(rows, run):
        RunLog(spark, str(tmp_path), schema).append(spark.createDataFrame(rows, schema), run)
        return sorted(tuple(r) for r in RunLog(spark, str(tmp_path), schema).read().collect())

    schema = spark.createDataFrame([], "a string, n int").schema
    assert log([("x", 1), ("x", 1)], "monday") == [("x", 1), ("x", 1)]
    assert log([("x", 1), ("x", 1), ("y", None)], "monday") == [("x", 1), ("x", 1), ("y", None)]
    for _ in range(2):
        assert log([("x", 1), ("x", 1), ("y", None), ("z", 3)], "tuesday") == [("x", 1), ("x", 1), ("y", None), ("z", 3)]


def test_named_runs_share_a_log(spark, sf_dir):
    whole = jobs.error_log(spark, sf_dir).count()
    try:
        for run in ("one", "one", "two"):
            spark.conf.set(RUN_SETTING, run)
            assert jobs.error_log(spark, sf_dir).count() == whole
    finally:
        spark.conf.unset(RUN_SETTING)


def test_stream_enriches_failed_companies_later(spark, tmp_path):
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    path = str(tables / "processed_companies.parquet")
    spark.createDataFrame([], MODEL_RESPONSES).write.parquet(str(tables / "model_responses.parquet"))

    def run(down_for=()):
        rows = run_enrichment_stream(spark, str(tables), out, client(down_for), params.AS_OF).collect()
        assert len(rows) == len({r["company"] for r in rows})
        return {r["company"]: r["company_processed"] for r in rows}

    spark.createDataFrame([company("Acme", False), company("Beta", False), company("Done", True)], PROCESSED_COMPANIES).coalesce(1).write.parquet(path)
    assert run(["Acme"]) == {"Acme": False, "Beta": True, "Done": True}
    spark.createDataFrame([company("Late", False)], PROCESSED_COMPANIES).coalesce(1).write.mode("append").parquet(path)
    assert run(["Acme", "Late"]) == {"Acme": False, "Beta": True, "Done": True, "Late": False}
    assert run() == {"Acme": True, "Beta": True, "Done": True, "Late": True}  # nothing new has arrived
    asked = spark.read.parquet(f"{out}/responses").filter("stage = 'synthesis' and entity_key = 'Beta'")
    assert asked.count() == 1


def test_each_request_gets_one_draft_with_sender_and_intent(spark, tmp_path):
    contact = lambda email, company: (company, email.title(), email, None, None, None, None)
    contacts = spark.createDataFrame([contact("a", "Acme"), contact("b", "Acme"), contact("c", "Pending")], COMPANY_CONTACTS)
    companies = spark.createDataFrame([company("Acme", True), company("Pending", False)], PROCESSED_COMPANIES)
    drafts = spark.createDataFrame([(7, "Acme", "B", "b", 3, *[None] * 7)], EMAIL_DRAFTS)
    requests = spark.createDataFrame([(1, "a", "meet", "the fair", None), (2, "b", None, None, None), (3, "b", "odd", None, None),
                                      (4, "c", "meet", None, None), (5, "unknown", "meet", None, None)],
                                     "request_no long, contact_email string, intent string, event string, topic string")
    catalog = spark.createDataFrame([("meet", "", "See {contact_name} at {event} about {topic}"), ("networking", "", "Say hi")], INTENT_CATALOG)

    def run(name, stored, served, down_for=()):
        rows = pipelines.generate_drafts(spark, contacts, companies, spark.createDataFrame([], CONTACT_PROFILES), stored, requests, catalog,
                                         str(tmp_path / name), client(down_for), params.AS_OF, params.SENDER_PROFILE, {"topic": "jobs"}, served,
                                         str(tmp_path / "responses"))
        return rows, spark.read.parquet(str(tmp_path / name / "served_requests"))

    new, served = run("1", drafts, None, ["Intent: odd"])
    got = {(r["contact_email"], r["draft_version"]): r for r in new.collect()}
    assert {k: (r["id"], r["intent"]) for k, r in got.items()} == {
        ("a", 1): (8, "networking"), ("a", 2): (9, "meet"), ("b", 4): (10, "networking")}
    text = got["a", 2]["draft_content"]
    assert "Request: See A at the fair about jobs" in text and f"From: {params.SENDER_PROFILE['name']}" in text
    assert sorted(map(tuple, served.collect())) == [(1, "a", 9), (2, "b", 10)]
    more, late = run("2", drafts.unionByName(new), served)
    assert [(r["contact_email"], r["draft_version"], r["intent"]) for r in more.collect()] == [("b", 5, "odd")]
    last, _ = run("3", drafts.unionByName(new).unionByName(more), served.unionByName(late))
    assert last.count() == 0


@pytest.mark.parametrize("cell", ['[{"a":1,"a":2}, "x"]'])
def test_lists_of_objects_with_repeated_keys_stay_whole(spark, cell):
    from outreach_engine.operators.reports import list_items
    assert spark.createDataFrame([(cell,)], "c string").select(list_items(F.col("c")).alias("i")).first()["i"] == ['{"a":1,"a":2}', "x"]
