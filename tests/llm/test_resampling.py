"""Importance resampling against a plain statement of its rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from outreach_engine.llm import resampling
from outreach_engine.llm.crc_spans import crc32_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, buckets, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def expected(docs, target, percent, min_words, seed, buckets, longest):
    found = [(doc_id, *features(text, buckets, longest)) for doc_id, text in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text, buckets, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, n_words, f in found:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append([n_words, doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[0] >= min_words), key=lambda r: (-r[4], r[1] is not None, r[1] or 0))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return sorted((tuple(r[1:]) for r in rows), key=str)


def test_span_checksums():
    rng = random.Random(7)
    data = np.frombuffer(rng.randbytes(90_000), np.uint8)
    start = np.array([rng.randrange(40_000) for _ in range(300)])
    end = start + np.array([rng.choice([1, 2, 63, 64, 65, 128, 129, 4096, rng.randrange(1, 50_000)]) for _ in start])
    assert crc32_spans(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end, strict=True)]


@pytest.mark.parametrize(("buckets", "longest", "min_words"), [(50, 1, 2), (100_000, 3, 1)])
def test_resample_follows_its_rules(spark, odd_rows, buckets, longest, min_words):
    target = ["april clocks Striking", None, "the the", "é 漢字"]
    got = resampling.resample(odd_rows, spark.createDataFrame([(t,) for t in target], "text string"), 40, min_words=min_words,
                              seed=9, buckets=buckets, longest=longest)
    docs = [(r["doc_id"], r["text"]) for r in odd_rows.select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, target, 40, min_words, 9, buckets, longest)


def test_resample_of_nothing(spark, no_rows, odd_rows):
    assert resampling.resample(no_rows, odd_rows, 40, min_words=1, seed=9).count() == 0
    assert resampling.resample(odd_rows, no_rows, 0, min_words=1, seed=9).filter("rank is not null").count() == 0
