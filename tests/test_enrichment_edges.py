"""Enrichment failure modes, empty-input metrics and table creation, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F
from outreach_engine.operators import reports as R
from outreach_engine.schemas import (ENRICHMENT_FIELDS, MODEL_RESPONSES, PROCESSED_COMPANIES,
                                     REPLIES_LOG, SEND_LOG)

T0 = dt.datetime(2024, 1, 1)
AS_OF = dt.datetime(2024, 6, 20, 12, 0)

# Made-up synthesis answers, one company each.
ANSWERS = {
    "Ok": '{"summary": "s", "tags": ["a", "b"]}',
    "Fenced": '```json\n{"summary": "f", "tags": "AI"}\n```',
    "Empty": "{}",
    "List": "[1]",
    "Nulls": "null",
    "Prose": "Sorry, I cannot help.",
    "Cut": '{"summary": "trunc',
    "NullTags": '{"summary": "n", "tags": null}',
}


def setup(spark):
    names = list(ANSWERS) + ["Failed", "Done"]
    companies = spark.createDataFrame(
        [(c, *["old"] * len(ENRICHMENT_FIELDS), c != "Done", T0, False) for c in names], PROCESSED_COMPANIES)
    companies = companies.withColumn("company_processed", F.col("company") == "Done")
    log = [(f"r{c}", "synthesis", c, 0, "p", a, None, T0) for c, a in ANSWERS.items()]
    log.append(("rFailed", "synthesis", "Failed", 0, "p", None, "timeout", T0))
    log.append(("rDone", "synthesis", "Done", 0, "p", '{"summary": "new"}', None, T0))
    return companies, spark.createDataFrame(log, MODEL_RESPONSES)


def test_metrics_on_empty_inputs_are_null(spark):
    no_sends = spark.createDataFrame([], SEND_LOG)
    no_replies = spark.createDataFrame([], REPLIES_LOG)
    no_companies = spark.createDataFrame([], PROCESSED_COMPANIES)
    assert tuple(R.response_rate(no_sends, no_replies).first()) == (0, 0, None)
    assert tuple(R.enrichment_coverage(no_companies).first()) == (0, 0, None)
    row = R.outreach_dashboard(no_companies, no_sends, no_replies, AS_OF).first()
    assert tuple(row) == (0, 0, None, 0, 0, 0, None)
