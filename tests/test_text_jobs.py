"""List splitting, links, prompts and intent templates against plain Python."""

import json
import re
import urllib.parse

import pytest
from pyspark.sql import functions as F
from outreach_engine.plans import jobs, sync_jobs

from . import brute as B
from .compare import bag, diff

FOLDERS = ["sf_dir", "odd_dir"]
SEP = re.compile(r"[,;\r\n]")


def rows(df):
    return [tuple(r) for r in df.collect()]


def check(got, want):
    assert bag(got) == bag(want), diff(got, want)


def split_distinct(value):
    seen = []
    for item in SEP.split(value or ""):
        item = item.strip()
        if item and item not in seen:
            seen.append(item)
    return seen


def list_items(value):
    if value is None:
        return []
    t = value.strip()
    v = B.strict(t) if t.startswith("[") and t.endswith("]") else B.Invalid
    raw = [B.as_text(x) for x in v if x is not None] if isinstance(v, list) else SEP.split(value)
    out = []
    for item in raw:
        item = item.strip()
        if item and item not in out:
            out.append(item)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_lists(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for c in B.load(d, "processed_companies"):
        for col in ["tags", "investors", "ideal_roles", "technologies_used", "linkedin_search_links"]:
            want += [(c["company"], col, item) for item in list_items(c[col])]
    check(rows(sync_jobs.explode_lists(spark, d)), want)


def form(s):
    return urllib.parse.quote_plus(s, safe="")


def slug(s):
    dashed = re.sub(r"[^\w]+|_+", "-", s.lower())
    return dashed.strip("-")


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_links(spark, request, folder):
    d = request.getfixturevalue(folder)
    base = "https://social.example"
    want = []
    for c in B.load(d, "processed_companies"):
        if c["company_processed"] is True:
            urls = tuple(f"{base}/search?company={form(c['company'])}&role={form(r)}"
                         for r in split_distinct(c["ideal_roles"]))
            want.append((c["company"], f"{base}/company/{slug(c['company'])}", urls))
    check(rows(jobs.profile_links(spark, d)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_contact_prompts(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r["company"]: r for r in jobs.contact_prompts(spark, d).collect()}
    processed = [c for c in B.load(d, "processed_companies") if c["company_processed"] is True]
    assert sorted(got) == sorted(c["company"] for c in processed)
    for c in processed:
        r = got[c["company"]]
        assert r["roles"] == split_distinct(c["ideal_roles"])
        assert c["company"] in r["prompt"] and all(x in r["prompt"] for x in r["roles"])
        assert "JSON array" in r["prompt"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrichment_prompts(spark, request, folder):
    d = request.getfixturevalue(folder)
    pivot = {r["company"]: r for r in jobs.answers_pivot(spark, d).collect()}
    got = {r["company"]: r["prompt"] for r in jobs.enrichment_prompts(spark, d).collect()}
    pending = [c["company"] for c in B.load(d, "processed_companies") if c["company_processed"] is False]
    assert sorted(got) == sorted(pending)
    for company, prompt in got.items():
        assert prompt.count(company) >= 1
        answers = [pivot[company][f"q{n}"] if company in pivot else "" for n in range(1, 7)]
        pos = 0
        for a in answers:
            found = prompt.find(a, pos)
            assert found >= 0
            pos = found + len(a)
        for field in ["summary", "linkedin_search_links", "technologies_used"]:
            assert field in prompt


PLACE = re.compile(r"\{([a-z0-9_]+)\}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_intent_prompts(spark, request, folder):
    d = request.getfixturevalue(folder)
    values = {"my_stack": "Python, Spark, Postgres", "event": "the spring data meetup",
              "topic": "incremental data jobs"}
    catalog = {c["intent"]: c["prompt"] for c in B.load(d, "intent_catalog")}
    companies = {}
    for c in B.load(d, "processed_companies"):
        companies.setdefault(c["company"], c)
    want = []
    for dr in B.load(d, "email_drafts"):
        if dr["intent"] not in catalog:
            continue
        comp = companies.get(dr["company"], {})
        known = {"contact_name": dr["contact_name"], "company": dr["company"],
                 "product": comp.get("product"), "tags": comp.get("tags"), **values}
        text = PLACE.sub(lambda m: (known[m.group(1)] or "") if m.group(1) in known else m.group(0),
                         catalog[dr["intent"]])
        missing = tuple(sorted({m for m in PLACE.findall(catalog[dr["intent"]]) if m not in known}))
        want.append((dr["id"], dr["intent"], text, missing))
    check(rows(jobs.intent_prompts(spark, d)), want)


def test_list_cells_keep_nested_items(spark):
    # A made-up list cell holding an object, a number, a null and a padded string.
    from outreach_engine.operators.reports import list_items
    df = spark.createDataFrame([('[{"b": 1, "a": 2}, 3, null, "  x "]',), ('[1] tail',)], "c string")
    got = [r[0] for r in df.select(list_items(F.col("c"))).collect()]
    assert got == [['{"b":1,"a":2}', "3", "x"], ["[1] tail"]]
