"""The trie of shared openings against a plain dictionary of prefixes."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from outreach_engine.llm.prefix_trie import DoubleArray, shared_openings

TURNS = "conv_id bigint, turn bigint, role string, text string"


def expected(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for path, convs in members.items():
        under = [p for p in members if p[:len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        children = lambda p: sum(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children(path),
                     sum(children(p) == 0 for p in under), sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed, n):
    """Made-up conversations that often agree on their first turns, with copies and empty ones."""
    rng = random.Random(seed)
    out = {i * 7 % 1009 - 5: [("user" if d % 2 else "", rng.choice(["", "a", "hello there", "é漢"])) for d in range(rng.randrange(6))] for i in range(n)}
    out[5000] = [("user", "same")] * 90
    out[5001] = [("user", "same")] * 60 + [("user", "other")]
    return out


@pytest.mark.parametrize("crowded", [1, 3, 1000])
def test_nodes_match_a_dictionary_of_prefixes(spark, crowded):
    talks = made_up(crowded, 120)
    rows = [(c, d if d else None, r or None, t or None) for c, turns in talks.items() for d, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation")], TURNS)
    got = shared_openings(turns, spark.createDataFrame([(c,) for c in talks], "conv_id bigint"), crowded)
    assert sorted(map(tuple, got.collect()), key=str) == expected(talks)


def test_only_empty_conversations_and_none(spark):
    none = spark.createDataFrame([], TURNS)
    assert shared_openings(none).count() == 0
    got = shared_openings(none, spark.createDataFrame([(4,), (3,), (4,)], "conv_id bigint"))
    assert sorted(map(tuple, got.collect())) == expected({3: [], 4: []})


def test_double_array_finds_its_children_only():
    trie, rng = DoubleArray(), random.Random(3)
    known, states = {}, [0]
    for _ in range(6):
        pairs = sorted({(s, rng.randrange(500)) for s in states for _ in range(rng.choice([1, 1, 2, 5]))})
        state, code = np.array(pairs).T
        trie.add(state, code)
        states = trie.step(state, code).tolist()
        assert -1 not in states
        known |= dict(zip(pairs, states, strict=True))
    assert len(set(known.values())) == len(known)
    some = [(s, c) for s in list(known.values())[:50] for c in range(0, 500, 7)]
    found = trie.step(*np.array(some).T)
    assert found.tolist() == [known.get(p, -1) for p in some]
