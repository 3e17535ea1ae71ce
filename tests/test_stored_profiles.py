"""Cached profiles whose fetches arrive in any order, and the keyed table that holds them."""

import datetime as dt
import os
import random
from outreach_engine.plans import jobs
from outreach_engine.sources.keyed_store import KeyedStore
from outreach_engine.sources.tables import Tables

FETCHED = ("fetch_id long, contact_email string, linkedin_headline string, bio_summary string, "
           "recent_posts array<struct<date: string, text: string>>, focus_areas array<string>, fetched_at timestamp_ntz")


def day(d):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=d)


def test_profiles_come_from_cache_and_fetches(spark, sf_dir):
    t = Tables(spark, sf_dir)
    newest = {r.contact_email: (r.enriched_at or day(-999), 0, r.linkedin_headline) for r in t.contact_profiles.collect()}
    for r in t.fetched_profiles.collect():
        newest[r.contact_email] = max(newest.get(r.contact_email, (day(-999), 0, None)), (r.fetched_at, 1 + r.fetch_id, r.linkedin_headline),
                                      key=lambda x: x[:2])
    got = jobs.cache_profiles(spark, sf_dir).collect()
    assert len(got) == len(newest) and {r.contact_email: r.linkedin_headline for r in got} == {k: v[2] for k, v in newest.items()}


def test_a_change_leaves_other_files_alone(spark, tmp_path):
    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    path = str(tmp_path / "table")
    store = KeyedStore(spark, path, "k", buckets=8)
    store.create(spark.createDataFrame([(f"k{i}", i) for i in range(60)], "k string, v long"))
    before = files()
    store.upsert(spark.createDataFrame([("k7", -7)], "k string, v long"))
    assert len(before - files()) == len(files() - before) == 1
    before = files()
    store.delete(spark.createDataFrame([("k8",)], "k string"))
    assert len(before - files()) == 1
    want = {f"k{i}": -7 if i == 7 else i for i in range(60) if i != 8}
    assert {r["k"]: r["v"] for r in store.read().collect()} == want
    store.delete(store.read())  # every key, so also the last one of each folder
    assert store.read().count() == 0
    store.upsert(spark.createDataFrame([("new", 1)], "k string, v long"))
    assert [tuple(r) for r in store.read().collect()] == [("new", 1)]
