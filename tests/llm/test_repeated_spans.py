"""Cutting repeated passages against a plain search of all runs of words."""

import hashlib
import random
import re

import pytest

from outreach_engine.llm.repeated_spans import cut_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, span):
    words = [(doc_id, WORD.findall(text or "")) for doc_id, text in docs]
    first = {}
    for doc_id, w in words:
        for i in range(len(w) - span + 1) if doc_id is not None else ():
            run = tuple(w[i:i + span])
            first[run] = min(doc_id, first.get(run, doc_id))
    rows = []
    for doc_id, w in words:
        gone = {j for i in range(len(w) - span + 1) if doc_id is not None and first[tuple(w[i:i + span])] < doc_id for j in range(i, i + span)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        rows.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return sorted(rows, key=str)


def made_up(seed):
    """Made-up documents: copies, edited copies, shared passages of all lengths, and repeats of one or two words."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["é", "漢字", "x" * 70, "x" * 134, "a\x1cb"]) if rng.random() < 0.1 else f"w{rng.randrange(400)}"
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 52, 70, 130, 600)]
    docs = []
    for i in range(90):
        w = [word() for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(4)):
            p, at = rng.choice(passages), rng.randrange(len(w) + 1)
            cut = rng.choice([0, 0, rng.randrange(len(p))])
            w[at:at] = p[cut:] if rng.random() < 0.7 else p[:len(p) - cut]
        docs.append(w)
    for _ in range(25):
        w = list(rng.choice(docs))
        if w and rng.random() < 0.6:
            w[rng.randrange(len(w))] = "edited"
        docs.append(w)
    docs += [["la"] * 180, ["la"] * 90, ["la", "lo"] * 60, ["x", *["la"] * 60]]
    ids = rng.sample(range(-50, 1000), len(docs))
    rows = [(i, rng.choice([" ", "  ", "\n", "\t "]).join(w)) for i, w in zip(ids, docs, strict=True)]
    return [*rows, *rows[:3], (None, rows[5][1]), (None, None), (2000, None), (2001, " ")]


@pytest.mark.parametrize(("seed", "span"), [(1, 50), (2, 50), (3, 12), (4, 4)])
def test_cuts_what_a_plain_search_cuts(spark, seed, span):
    docs = made_up(seed)
    got = cut_repeats(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5), span)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, span)


def test_odd_rows_and_none(odd_rows, no_rows):
    docs = [(r["doc_id"], r["text"]) for r in odd_rows.select("doc_id", "text").collect()]
    assert sorted(map(tuple, cut_repeats(odd_rows, 5).collect()), key=str) == expected(docs, 5)
    assert cut_repeats(no_rows, 5).count() == 0
