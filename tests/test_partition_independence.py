"""Results do not depend on the number of shuffle partitions."""

import pytest

from outreach_engine.plans import jobs, sync_jobs

from .compare import bag

JOBS = [(sync_jobs, "snapshot_diff"), (sync_jobs, "latest_top_tags"), (jobs, "answered_requests"),
        (jobs, "retry_candidates"), (jobs, "reply_attribution"), (jobs, "outreach_graph"),
        (jobs, "store_discovered_contacts"), (jobs, "intent_performance"), (jobs, "follow_up_candidates")]


@pytest.mark.parametrize("module,name", JOBS)
def test_same_result_for_any_partition_count(spark, odd_dir, module, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(bag(tuple(r) for r in getattr(module, name)(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
