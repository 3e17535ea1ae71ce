"""Model call stages: requests in, logged attempts out.

The caller supplies a *client factory*: a picklable, zero-argument callable
returning an object with ``complete(prompt, system=None, temperature=...,
timeout=...) -> str``.  Each task builds one client and calls it for its
rows; the number of partitions caps the number of concurrent calls.

Calls are paid and not repeatable, so every attempt is written to the
response log before anything reads it, and requests that already have a
usable response in the log are never sent again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.responses import answered_requests
from ..schemas import MODEL_RESPONSES

DEFAULT_MODEL = "default"


def with_request_ids(requests: DataFrame, stage: str, model: str, temperature: float,
                     system: str | None = None) -> DataFrame:
    """Add ``request_id``: SHA-256 of the request's stage, key, slot, settings and prompt.

    Equal requests share an id, so the log tells whether one was answered.
    """
    doc = F.to_json(F.struct(F.lit(stage).alias("stage"), F.col("entity_key"), F.col("slot"),
                             F.lit(model).alias("model"), F.lit(temperature).alias("temperature"),
                             F.lit(system).cast("string").alias("system"), F.col("prompt")))
    return requests.withColumn("stage", F.lit(stage)).withColumn("request_id", F.sha2(doc, 256))


def _caller(client_factory: Callable, system: str | None, temperature: float, timeout: float,
            strip: bool):
    columns = [f.name for f in MODEL_RESPONSES.fields]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                response, error = None, None
                try:
                    if client is None:
                        client = client_factory()
                    text = client.complete(row.prompt, system=system, temperature=temperature,
                                           timeout=timeout)
                    if isinstance(text, str):
                        response = text.strip() if strip else text
                    else:
                        error = "response is not text"
                except Exception as exc:  # the failure is logged as this attempt's error
                    error = f"{type(exc).__name__}: {exc}"
                out.append((row.request_id, row.stage, row.entity_key, int(row.slot), row.prompt,
                            response, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=columns)

    return call


def call_model(requests: DataFrame, client_factory: Callable, *, temperature: float,
               timeout: float = 30.0, system: str | None = None, strip: bool = False,
               partitions: int | None = None) -> DataFrame:
    """Run one model call per request row; returns response-log rows.

    ``requests`` has request_id, stage, entity_key, slot and prompt.  The
    result is lazy and must be written once before it is read twice.
    """
    reqs = requests.select("request_id", "stage", "entity_key", F.col("slot").cast("int"), "prompt")
    reqs = reqs.repartition(partitions or reqs.sparkSession.sparkContext.defaultParallelism, "request_id")
    return reqs.mapInPandas(_caller(client_factory, system, temperature, timeout, strip),
                            MODEL_RESPONSES)


def new_requests(requests: DataFrame, log: DataFrame | None) -> DataFrame:
    """Requests whose stage, entity and slot have no usable response in the log.

    The wording or settings of a request may have changed since it was
    answered; the answer still stands.  Only log rows of these entities are
    classified, so a run does not parse the whole log.
    """
    if log is None:
        return requests
    asked = ["stage", "entity_key", "slot"]
    relevant = log.join(requests.select(*asked).distinct(), asked, "left_semi")
    done = answered_requests(relevant).select(*asked).distinct()
    return requests.join(done, asked, "left_anti")


def run_stage(spark: SparkSession, requests: DataFrame, log: DataFrame | None, log_path: str,
              client_factory: Callable, *, temperature: float, timeout: float = 30.0,
              system: str | None = None, strip: bool = False,
              partitions: int | None = None) -> DataFrame:
    """Call the model for unanswered requests and append every attempt to the log.

    The requests are checkpointed first: they are computed once (they are
    used twice, to pick the relevant log rows and to call), and a retried
    call task sees exactly the same requests.  Returns the attempts written
    by this run, read back from storage.
    """
    todo = new_requests(requests.checkpoint(), log)
    attempts = call_model(todo, client_factory, temperature=temperature, timeout=timeout,
                          system=system, strip=strip, partitions=partitions)
    run_path = f"{log_path}/run={uuid.uuid4().hex}"
    # Partitioned by stage, so readers of one stage prune the others' files.
    attempts.write.mode("errorifexists").partitionBy("stage").parquet(run_path)
    return spark.read.schema(MODEL_RESPONSES).parquet(run_path).select(*MODEL_RESPONSES.fieldNames())


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All attempts appended under ``log_path`` (empty when none)."""
    from pyspark.sql.utils import AnalysisException
    try:
        log = spark.read.schema(MODEL_RESPONSES).parquet(log_path)
        log.schema
    except AnalysisException:
        return spark.createDataFrame([], MODEL_RESPONSES)
    return log.select(*MODEL_RESPONSES.fieldNames())
