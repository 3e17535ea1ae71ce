"""Edge cases of the sheet sync on small sheets and tables made up for the tests."""

import datetime as dt

import pytest
from outreach_engine.schemas import ENRICHMENT_FIELDS, COMPANY_SPEC

AS_OF = dt.datetime(2024, 6, 20, 12, 0)
OLD = dt.datetime(2024, 1, 1)


def sheet_row(row, company, processed="TRUE", tags="a, b", **cells):
    vals = {f: cells.get(f, "x") for f in ENRICHMENT_FIELDS}
    vals["tags"] = tags
    return (row, company, *[vals[f] for f in ENRICHMENT_FIELDS], processed, cells.get("email_generated", ""))


def stored_row(company, processed=True, tags="a, b", fill="x", emailed=False):
    vals = [fill] * len(ENRICHMENT_FIELDS)
    vals[ENRICHMENT_FIELDS.index("tags")] = tags
    return (company, *vals, processed, OLD, emailed)


def test_missing_key_header_raises(spark):
    from outreach_engine.sources.sheets import header_projection
    raw = spark.createDataFrame([(1, "x")], "_row long, Summary string")
    with pytest.raises(ValueError):
        header_projection(raw, COMPANY_SPEC)


def test_title_case_headers_are_mapped(spark):
    from outreach_engine.sources.sheets import header_projection
    raw = spark.createDataFrame([("3", "Acme", "https://a.example", "n/a")],
                                "_row string, Company string, `Website Url` string, website_url string")
    r = header_projection(raw, COMPANY_SPEC).first()
    assert r["_row"] == 3 and r["website_url"] == "https://a.example" and r["summary"] is None
