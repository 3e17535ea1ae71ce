"""Contacts answers, fetched profiles and sheet columns in odd shapes.  All rows are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from outreach_engine.functions.json import is_array, is_nonempty_object
from outreach_engine.plans import sync_jobs
from outreach_engine.schemas import MODEL_RESPONSES

NOON = dt.datetime(2024, 6, 1, 12)


def answers(spark, **by_company):
    return spark.createDataFrame([(k, "contacts", k, 0, "p", v, None, NOON) for k, v in by_company.items()],
                                 MODEL_RESPONSES)


def test_no_text_closes_its_wrapper(spark):
    texts = ['{"a":1}],[{"b":2}', '{"a":1}} {"b":{"c":2}', '[1]],[[2]', '[1]} {"a":[2]', '[{"a":1,"a":2}]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(is_nonempty_object(F.col("t")), is_array(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(False, False)] * 4 + [(False, True)]


def _columns_read(df, table):
    """The columns that the scan of ``table`` reads."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("ReadSchema: struct<")[1].count(":") for line in plan.splitlines()
            if "ReadSchema" in line and table in line]


def test_sheet_queries_read_few_columns(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # so that the plan names every column
    assert _columns_read(sync_jobs.sheet_quarantine(spark, sf_dir), "company_sheet") == [4]
    assert _columns_read(sync_jobs.latest_top_tags(spark, sf_dir), "company_sheet") == [6]
    assert len(_columns_read(sync_jobs.delta_new(spark, sf_dir), "company_sheet")) == 1
