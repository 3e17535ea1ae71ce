"""Draft versions and ids, reviews, sends, reply attribution and the export round trip.

All people, addresses and texts built here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F
from outreach_engine.operators import workflow as W
from outreach_engine.schemas import EMAIL_DRAFTS, REPLIES_LOG, SEND_LOG
from outreach_engine.sources import export

T0 = dt.datetime(2024, 3, 1)


def draft(i, email, version, status="pending_review", send_date=None, sent_at=None):
    return (i, "Acme", "Ann", email, version, None, f"text {i}", "networking", status, T0, send_date, sent_at)


def new_drafts(spark, emails):
    rows = [("Acme", "Ann", e, f"new {e} {k}", None, k) for e in emails for k in (1, 2)]
    return spark.createDataFrame(rows, "company string, contact_name string, contact_email string, "
                                       "draft_content string, tone string, _seq int")


def test_reviews_freeze_sent_drafts_and_take_latest_values(spark):
    drafts = spark.createDataFrame([draft(1, "a@x.example", 1), draft(2, "b@x.example", 1, status="sent")],
                                   EMAIL_DRAFTS)
    decisions = spark.createDataFrame(
        [(1, 1, "edit one", True, None), (2, 1, None, False, dt.datetime(2024, 4, 1)),
         (3, 1, "edit two", None, None), (4, 2, "late edit", True, None), (5, 99, "x", True, None)],
        "decision_id long, draft_id long, new_content string, approve boolean, send_date timestamp_ntz")
    got = {r["id"]: r for r in W.apply_reviews(drafts, decisions).collect()}
    assert (got[1]["draft_content"], got[1]["status"], got[1]["send_date"]) == \
        ("edit two", "pending_review", dt.datetime(2024, 4, 1))
    assert (got[2]["draft_content"], got[2]["status"]) == ("text 2", "sent")


def test_receipts_logged_once_and_first_delivery_wins(spark):
    drafts = spark.createDataFrame([draft(1, "a@x.example", 1, status="approved"),
                                    draft(2, "b@x.example", 1, status="approved", sent_at=T0)], EMAIL_DRAFTS)
    t1, t2 = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3)
    receipts = spark.createDataFrame(
        [(1, "a@x.example", "Acme", t2, "delivered"), (1, "a@x.example", "Acme", t1, "delivered"),
         (1, "a@x.example", "Acme", t1, "delivered"), (2, "b@x.example", "Acme", t2, "delivered"),
         (3, None, None, t1, "failed"), (3, None, None, t1, None)], SEND_LOG)
    first = W.unseen_receipts(receipts, None)
    assert first.count() == 5
    assert W.unseen_receipts(receipts, first).count() == 0
    got = {r["id"]: (r["status"], r["sent_at"]) for r in W.record_sends(drafts, first).collect()}
    assert got == {1: ("sent", t1), 2: ("sent", T0)}


def test_reply_attribution_picks_latest_delivery_at_or_before(spark):
    t = [dt.datetime(2024, 3, d) for d in range(1, 8)]
    sends = spark.createDataFrame(
        [(10, "a@x.example", "Acme", t[1], "delivered"), (11, "a@x.example", "Acme", t[3], "delivered"),
         (12, "a@x.example", "Acme", t[3], "delivered"), (13, "a@x.example", "Acme", t[4], "failed")], SEND_LOG)
    replies = spark.createDataFrame(
        [("a@x.example", "Acme", "positive", "hi", t[0]), ("a@x.example", "Acme", "neutral", "ok", t[3]),
         ("a@x.example", "Acme", "decline", None, t[5]), ("a@x.example", "Acme", "decline", None, t[5]),
         ("b@x.example", "Acme", "positive", None, t[5]), (None, "Acme", "positive", None, t[5])], REPLIES_LOG)
    got = sorted((r["timestamp"], r["contact_email"] or "", r["draft_id"]) for r in
                 W.reply_attribution(replies, sends).collect())
    assert got == [(t[0], "a@x.example", None), (t[3], "a@x.example", 12), (t[5], "", None),
                   (t[5], "a@x.example", 12), (t[5], "b@x.example", None)]


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up cells with commas, quotes, line breaks, blanks and NULLs.
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', "line\nbreak", "", None, 3, True, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
         (None, "<b>&'", " pad ", "x", "y", 0, None, None)],
        "c1 string, c2 string, c3 string, c4 string, c5 string, n bigint, f boolean, t timestamp_ntz")
    export.write_csv(df, str(tmp_path / "csv"))
    back = export.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    export.write_html(df, str(tmp_path / "html"))
    html = "".join(r[0] + "\n" for r in spark.read.text(str(tmp_path / "html")).collect())
    assert "&lt;b&gt;&amp;&#x27;" in html and "<b>" not in html.replace("<b>&", "")


def test_defaults_fill_only_absent_columns(spark):
    from outreach_engine.operators.keyed import apply_defaults
    rows = spark.createDataFrame([(1, None), (2, "sent")], "id long, status string")
    out = apply_defaults(rows, EMAIL_DRAFTS, {"status": "pending_review", "intent": "networking",
                                              "created_at": F.lit(T0).cast("timestamp_ntz")})
    got = {r["id"]: (r["status"], r["intent"], r["created_at"], r["company"]) for r in out.collect()}
    assert out.columns == EMAIL_DRAFTS.fieldNames()
    assert got == {1: (None, "networking", T0, None), 2: ("sent", "networking", T0, None)}


def test_reruns_add_no_log_rows(spark, sf_dir, tmp_path):
    from outreach_engine.plans import logs
    from outreach_engine.sources.tables import read_table
    drafts, receipts = read_table(spark, sf_dir, "email_drafts"), read_table(spark, sf_dir, "send_log")
    log = str(tmp_path / "send_log")
    first = logs.record_sends(spark, drafts, receipts, log, str(tmp_path / "s1"))
    n = spark.read.parquet(log).count()
    second = logs.record_sends(spark, drafts, receipts, log, str(tmp_path / "s2"))
    assert spark.read.parquet(log).count() == n == receipts.select(*W.RECEIPT_KEY).distinct().count()
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    replies = read_table(spark, sf_dir, "replies_log")
    a = logs.log_replies(spark, replies, str(tmp_path / "r"), str(tmp_path / "q1")).count()
    b = logs.log_replies(spark, replies, str(tmp_path / "r"), str(tmp_path / "q2")).count()
    assert a == b


def test_change_sets_hold_exactly_the_changed_rows(spark, sf_dir):
    from outreach_engine.sources.tables import read_table
    drafts = read_table(spark, sf_dir, "email_drafts")
    decisions, log = read_table(spark, sf_dir, "review_decisions"), read_table(spark, sf_dir, "send_log")
    key = ["id", "draft_content", "status", "send_date", "sent_at"]

    def changed(after):
        a = {r["id"]: tuple(r[c] for c in key) for r in after.collect()}
        b = {r["id"]: tuple(r[c] for c in key) for r in drafts.collect()}
        return {i for i in a if a[i] != b[i]}

    assert {r["id"] for r in W.review_changes(drafts, decisions).collect()} == \
        changed(W.apply_reviews(drafts, decisions))
    assert {r["id"] for r in W.receipt_changes(drafts, log).collect()} == changed(W.record_sends(drafts, log))
