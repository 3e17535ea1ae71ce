"""The model response log: which attempts count, what to retry, what failed.

Every model call is logged as one row (request id, stage, entity key, slot,
prompt, response or error, call time).  An attempt is *answered* when it has
a response and no error.  It is *usable* when later stages can read it:

* research - any answered attempt (an empty answer included)
* synthesis - the unfenced text is a JSON object with at least one key and
  no repeated key
* contacts - the unfenced text is a JSON array

All per-request choices are aggregates (``min_by``) rather than windows, so a
request retried very many times is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import is_array, is_nonempty_object, parse, unfence
from ..functions.time import newest_first

UNPARSEABLE = "unparseable response"


def answered() -> Column:
    """An attempt with a response and no error."""
    return F.col("error").isNull() & F.col("response").isNotNull()


def usable() -> Column:
    """Usability of an attempt; needs the ``_text``/``_v`` columns of ``classify``."""
    stage = F.col("stage")
    text, v = F.col("_text"), F.col("_v")
    return answered() & (F.when(stage == "synthesis", is_nonempty_object(text, v))
                         .when(stage == "contacts", is_array(text))
                         .otherwise(F.lit(True)))


def classify(responses: DataFrame) -> DataFrame:
    """Add ``_answered`` and ``_usable`` flags to every logged attempt.

    Only synthesis and contacts answers are parsed; research answers are
    usable as soon as they are answered.
    """
    read = F.col("stage").isin("synthesis", "contacts") & answered()
    parsed = (responses.withColumn("_text", F.when(read, unfence(F.col("response"))))
              .withColumn("_v", parse(F.when(F.col("stage") == "synthesis", F.col("_text")))))
    return (parsed.withColumn("_answered", answered()).withColumn("_usable", usable())
            .drop("_text", "_v"))


def latest_key(ts: str = "called_at", tie: str = "response") -> Column:
    """Ascending key: latest call first, then the smallest ``tie`` value."""
    return F.struct(newest_first(F.col(ts)).alias("t"), F.col(tie).alias("v"))


def answered_requests(responses: DataFrame) -> DataFrame:
    """Per request id, its latest usable attempt and its number of attempts."""
    c = classify(responses)
    picked = F.struct("stage", "entity_key", "slot", "response", "called_at")
    agg = c.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by(picked, F.when(F.col("_usable"), latest_key())).alias("_p"))
    return (agg.filter(F.col("_p").isNotNull())
            .select("request_id", "_p.stage", "_p.entity_key", "_p.slot", "_p.response",
                    "_p.called_at", F.col("attempts").cast("bigint")))


def retry_candidates(responses: DataFrame) -> DataFrame:
    """Requests none of whose attempts is usable, with their last error.

    Among attempts at the latest time the smallest error wins; an attempt
    without an error (answered but unusable) only when no tied attempt has one.
    """
    c = classify(responses)
    last = F.struct("stage", "entity_key", "slot", "error", "_answered")
    agg = c.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("_usable").cast("int")).alias("_any_usable"),
        F.max("called_at").alias("last_called_at"),
        F.min_by(last, F.struct(newest_first(F.col("called_at")).alias("t"),
                                F.col("error").isNull().alias("n"), F.col("error").alias("e"))).alias("_l"))
    return (agg.filter(F.col("_any_usable") == 0)
            .select("request_id", "_l.stage", "_l.entity_key", "_l.slot",
                    F.col("attempts").cast("bigint"), "last_called_at",
                    F.when(F.col("_l.error").isNotNull(), F.col("_l.error"))
                    .when(F.col("_l._answered"), F.lit(UNPARSEABLE)).alias("last_error")))


def error_log(responses: DataFrame) -> DataFrame:
    """Rows of the API error log: failed calls and unparseable answers.

    Exact repeated log rows count once; distinct rows that map to equal
    error rows all appear.
    """
    c = classify(responses.distinct())
    failed = c.filter(F.col("error").isNotNull()).select(
        "stage", F.col("entity_key").alias("company"),
        F.lit(None).cast("string").alias("contact_email"),
        F.col("error").alias("error_message"), F.col("called_at").alias("timestamp"))
    unparseable = c.filter(F.col("_answered") & ~F.col("_usable")
                           & F.col("stage").isin("synthesis", "contacts")).select(
        "stage", F.col("entity_key").alias("company"),
        F.lit(None).cast("string").alias("contact_email"),
        F.lit(UNPARSEABLE).alias("error_message"), F.col("called_at").alias("timestamp"))
    return failed.unionByName(unparseable)


def call_failure_rates(responses: DataFrame) -> DataFrame:
    """Per stage: attempts, failed attempts, requests and requests still unanswered."""
    c = classify(responses.distinct())
    per_request = c.groupBy("stage", "request_id").agg(
        F.count(F.lit(1)).alias("a"),
        F.count_if(F.col("error").isNotNull()).alias("f"),
        F.max(F.col("_usable").cast("int")).alias("u"))
    return per_request.groupBy("stage").agg(
        F.sum("a").cast("bigint").alias("attempts"),
        F.sum("f").cast("bigint").alias("failed_attempts"),
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("u") == 0).cast("bigint").alias("unanswered_requests"),
    ).withColumn("failure_rate", F.try_divide(F.col("failed_attempts").cast("double"),
                                              F.col("attempts").cast("double")))


def latest_answer(responses: DataFrame, stage: str, by: tuple[str, ...] = ("entity_key",)) -> DataFrame:
    """Per ``by`` among attempts of ``stage``: the latest answered response.

    ``_status`` is ``answered`` or ``failed`` (no answered attempt); the
    response is NULL for failed groups.
    """
    rows = responses.filter(F.col("stage") == stage)
    agg = rows.groupBy(*by).agg(
        F.min_by(F.struct(F.col("response"), F.col("called_at")),
                 F.when(answered(), latest_key())).alias("_a"))
    return agg.select(*by, F.col("_a.response").alias("response"),
                      F.col("_a.called_at").alias("called_at"),
                      F.when(F.col("_a").isNull(), F.lit("failed"))
                      .otherwise(F.lit("answered")).alias("_status"))
