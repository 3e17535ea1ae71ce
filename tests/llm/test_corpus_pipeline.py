"""All stages in a row on documents with columns of clashing names."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from outreach_engine.llm import jobs
from outreach_engine.llm.tokens import tokenizer_file

# Made-up texts; the credential is invented.
PLAIN = ("Rivers carry sand from the hills down to the coast, where slow currents sort it by size and leave "
         "long pale beaches behind, {} years after the first stone broke loose")
SECRET = " and the password: hunter2hunter2 was on a note"


def table(spark, path):
    rows = [(1, PLAIN.format("ten")), (2, PLAIN.format("ten")), (3, "spam " * 60), (4, None), (None, PLAIN.format("a thousand")[40:] + SECRET), (6, "too short")]
    spark.createDataFrame([(i, t, "en", "web", 5, "own", "m", "r", t) for i, t in rows],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, _m string, _row string, `_doc` string"
                          ).coalesce(1).write.parquet(f"{path}/documents.parquet")


def test_stages_keep_other_columns_and_pack_what_is_left(spark, tmp_path):
    table(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for stage in (jobs.keep_quality, jobs.drop_near_copies, jobs.redact_secrets):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) == {1, None} and {(r["spans"], r["_m"], r["_row"]) for r in kept.values()} == {("own", "m", "r")}
    assert "hunter2" not in kept[None]["text"] and kept[None]["n_chars"] == len(kept[None]["text"]) and "hunter2" in kept[None]["_doc"]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [i for r in packed for i in np.frombuffer(r["ids"], f"<u{r['id_bytes']}").tolist()]
    texts = Tokenizer.from_file(tokenizer_file()).decode(ids, skip_special_tokens=False)
    assert all(r["text"] in texts for r in kept.values()) and len(packed) == 1


def test_stages_on_no_documents(spark, tmp_path):
    table(spark, tmp_path / "some")
    spark.read.parquet(f"{tmp_path}/some/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
