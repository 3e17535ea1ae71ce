"""Jobs over the model response log against plain-Python statements of their rules."""

import pytest

from outreach_engine.plans import jobs
from outreach_engine.schemas import ENRICHMENT_FIELDS, ENRICHMENT_LIST_FIELDS

from . import brute as B
from .compare import bag, diff

FOLDERS = ["sf_dir", "odd_dir"]


def rows(df):
    return [tuple(r) for r in df.collect()]


def check(got, want):
    assert bag(got) == bag(want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_answered_requests(spark, request, folder):
    d = request.getfixturevalue(folder)
    log = B.load(d, "model_responses")
    want = []
    for rid, rs in B.group(log, lambda r: r["request_id"]).items():
        ok = [r for r in rs if B.usable(r)]
        if ok:
            r = B.latest(ok)
            want.append((rid, r["stage"], r["entity_key"], r["slot"], r["response"], r["called_at"], len(rs)))
    check(rows(jobs.answered_requests(spark, d)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_retry_candidates(spark, request, folder):
    d = request.getfixturevalue(folder)
    log = B.load(d, "model_responses")
    want = []
    for rid, rs in B.group(log, lambda r: r["request_id"]).items():
        if any(B.usable(r) for r in rs):
            continue
        last = min(rs, key=lambda r: (-r["called_at"].timestamp(), r["error"] is None, r["error"] or ""))
        err = last["error"] if last["error"] is not None else ("unparseable response" if B.answered(last) else None)
        want.append((rid, last["stage"], last["entity_key"], last["slot"], len(rs),
                     max(r["called_at"] for r in rs), err))
    check(rows(jobs.retry_candidates(spark, d)), want)


def parsed_records(log):
    out = {}
    for key, rs in B.group([r for r in log if r["stage"] == "synthesis"], lambda r: r["entity_key"]).items():
        ans = [r for r in rs if B.answered(r)]
        if not ans:
            out[key] = ("failed", None, None)
            continue
        text = B.unfence(B.latest(ans)["response"])
        v = B.strict(text)
        if isinstance(v, dict) and v:
            rec = [B.list_text(v.get(f)) if f in ENRICHMENT_LIST_FIELDS else B.as_text(v.get(f))
                   for f in ENRICHMENT_FIELDS]
            out[key] = ("ok", rec, v)
        else:
            out[key] = ("invalid", None, v)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_enrichment(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = [(k, s, *(rec or [None] * 15)) for k, (s, rec, _) in parsed_records(B.load(d, "model_responses")).items()]
    check(rows(jobs.parse_enrichment(spark, d)), want)


def next_companies(companies, parsed, blank_mode):
    import datetime as dt
    as_of = dt.datetime(2024, 6, 20, 12, 0)
    out = []
    for c in companies:
        row = [c["company"], *[c[f] for f in ENRICHMENT_FIELDS], c["company_processed"], c["last_updated"],
               c["email_generated"]]
        p = parsed.get(c["company"])
        if c["company_processed"] is False and p is not None:
            status, rec, v = p
            if status == "ok":
                row = [c["company"], *rec, True, as_of, c["email_generated"]]
            elif blank_mode and not (v == {} or v == [] or (v is None and status == "invalid")):
                row = [c["company"], *[""] * 15, True, as_of, c["email_generated"]]
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("blank", [False, True])
def test_apply_enrichment(spark, request, folder, blank):
    d = request.getfixturevalue(folder)
    parsed = parsed_records(B.load(d, "model_responses"))
    want = next_companies(B.load(d, "processed_companies"), parsed, blank)
    job = jobs.enrichment_blank_on_failure if blank else jobs.apply_logged_enrichment
    check(rows(job(spark, d)), want)


def found_people(log):
    out = []
    for key, rs in B.group([r for r in log if r["stage"] == "contacts"], lambda r: r["entity_key"]).items():
        ans = [r for r in rs if B.answered(r)]
        if not ans:
            continue
        best = B.latest(ans)
        v = B.strict(B.unfence(best["response"]), repeats=True)
        if not isinstance(v, list):
            continue
        for i, e in enumerate(v):
            if isinstance(e, dict):
                out.append((key, i, *[B.as_text(e.get(f)) for f in ["name", "role", "email", "linkedin", "note"]],
                            best["called_at"]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_contacts(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = [(k, i, name, role, email, link, note) for k, i, name, role, email, link, note, _ in
            found_people(B.load(d, "model_responses"))]
    check(rows(jobs.parse_contacts(spark, d)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_discovered_contacts(spark, request, folder):
    import datetime as dt
    d = request.getfixturevalue(folder)
    people = [p for p in found_people(B.load(d, "model_responses")) if p[4] is not None and p[4].strip()]
    winners = {}
    for p in people:
        email = p[4].strip()
        k = (-p[7].timestamp(), p[0], -p[1])
        if email not in winners or k < winners[email][0]:
            winners[email] = (k, p)
    stored = {}
    for c in B.load(d, "company_contacts"):
        stored.setdefault(c["contact_email"], c)
    want = []
    for email, c in stored.items():
        if email not in winners:
            want.append(tuple(c[k] for k in ["company", "contact_name", "contact_email", "contact_linkedin_url",
                                             "title", "note", "added_at"]))
    for email, (_, p) in winners.items():
        added = stored[email]["added_at"] if email in stored else dt.datetime(2024, 6, 20, 12, 0)
        want.append((p[0], p[2], email, p[5], p[3], p[6], added))
    check(rows(jobs.store_discovered_contacts(spark, d)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_error_log_and_failure_rates(spark, request, folder):
    d = request.getfixturevalue(folder)
    log = B.load(d, "model_responses")
    distinct = {tuple(sorted(r.items())): r for r in log}.values()
    want = []
    for r in distinct:
        if r["error"] is not None:
            want.append((r["stage"], r["entity_key"], None, r["error"], r["called_at"]))
        elif B.answered(r) and r["stage"] in ("synthesis", "contacts") and not B.usable(r):
            want.append((r["stage"], r["entity_key"], None, "unparseable response", r["called_at"]))
    check(rows(jobs.error_log(spark, d)), want)
    rates = []
    for stage, rs in B.group(list(distinct), lambda r: r["stage"]).items():
        reqs = B.group(rs, lambda r: r["request_id"])
        failed = sum(r["error"] is not None for r in rs)
        unanswered = sum(not any(B.usable(r) for r in g) for g in reqs.values())
        rates.append((stage, len(rs), failed, len(reqs), unanswered, failed / len(rs)))
    check(rows(jobs.call_failure_rates(spark, d)), rates)
