"""Merged twin contacts and conversation histories, against plain statements of their rules."""

import datetime as dt

import pytest

from outreach_engine.operators import twins
from outreach_engine.plans import jobs
from outreach_engine.schemas import COMPANY_CONTACTS, CONTACT_PROFILES, EMAIL_DRAFTS
from outreach_engine.sources.tables import Tables

from .brute import group


def day(n):
    return dt.datetime(2024, 1, n)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_history_holds_every_message_in_order(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    t = Tables(spark, tables_dir)
    delivered = group([r for r in t.send_log.collect() if r["delivery_status"] == "delivered"], lambda r: r["draft_id"])
    said = []
    for d in t.email_drafts.collect():
        if d["id"] in delivered:
            times = [r["sent_at"] for r in delivered[d["id"]] if r["sent_at"]]
            said.append((d["contact_email"], d["sent_at"] or min(times, default=None), "us", d["draft_content"]))
    for r in set(t.replies_log.collect()):
        if (r["reply_type"] or "").strip().lower() in ("positive", "neutral", "decline"):
            said.append((r["contact_email"], r["timestamp"], "contact", r["reply_text"]))
    expected = {}
    for email, messages in group([m for m in said if m[1] and (m[0] or "").strip()], lambda m: m[0]).items():
        messages.sort(key=lambda m: (m[1], m[2] == "contact", m[3] is not None, (m[3] or "").encode()))
        answered = [i for i, m in enumerate(messages) if m[2] == "contact"]
        expected[email] = ([m[1:] for m in messages], len(messages) - 1 - (answered[-1] if answered else -1))
    rows = jobs.conversation_history(spark, tables_dir).collect()
    assert len(rows) == len(expected) > 0
    assert {r["contact_email"]: ([tuple(m) for m in r["messages"]], r["unanswered"]) for r in rows} == expected


def test_twins_become_one_contact_everywhere(spark):
    contacts = spark.createDataFrame([
        ("A", "Old", "Ann@x.example", "u1", " ", "n", day(1)),
        ("B", "New", " ann@x.example", None, "T", None, day(2)),
        ("C", "Bob", " Bob@x.example ", None, None, None, None)], COMPANY_CONTACTS)
    merged = twins.merged_addresses(contacts).checkpoint()
    after = twins.merge_contacts(contacts, merged)
    assert sorted(map(tuple, after.collect())) == [
        ("B", "New", "ann@x.example", "u1", "T", "n", day(1)), ("C", "Bob", " Bob@x.example ", None, None, None, None)]
    assert twins.merged_addresses(after).isEmpty()

    def draft(i, email, version, created):
        return (i, "A", None, email, version, None, f"text {i}", None, "sent", created, None, None)

    # The third draft names the merged address, under which no contact was stored.
    drafts = spark.createDataFrame([draft(1, "Ann@x.example", 1, day(3)), draft(2, " ann@x.example", 1, day(1)),
                                    draft(3, "ann@x.example", 1, day(2)), draft(4, " ann@x.example", None, None),
                                    draft(5, " Bob@x.example ", 7, day(1)), draft(6, None, 1, day(1))], EMAIL_DRAFTS)
    out = {r["id"]: (r["contact_email"], r["draft_version"], r["draft_content"]) for r in twins.merge_drafts(drafts, merged).collect()}
    ann = "ann@x.example"
    assert out == {1: (ann, 3, "text 1"), 2: (ann, 1, "text 2"), 3: (ann, 2, "text 3"), 4: (ann, 4, "text 4"),
                   5: (" Bob@x.example ", 7, "text 5"), 6: (None, 1, "text 6")}

    profiles = spark.createDataFrame([("Ann@x.example", "new", None, None, None, day(5)), (" ann@x.example", "old", None, None, None, day(4)),
                                      (" Bob@x.example ", "bob", None, None, None, None)], CONTACT_PROFILES)
    assert sorted((r[0], r[1]) for r in twins.merge_profiles(profiles, merged).collect()) == [(" Bob@x.example ", "bob"), (ann, "new")]
    assert sorted(r[0] or "" for r in twins.carry_address(drafts.select("contact_email"), merged).collect()) == [
        "", " Bob@x.example ", ann, ann, ann, ann]
