"""Every job against a plain statement of what it must return, on odd, empty and ordinary tables."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

from outreach_engine.llm import jobs
from outreach_engine.llm.packing import lower_bound
from outreach_engine.llm.storage import documents
from outreach_engine.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(spark, tables):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def token_ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [(i, [*tokenizer.encode(t, add_special_tokens=False).ids, 2]) for i, t in rows]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def cut_pieces(rows):
    """(doc_id, piece, start, length, checksum of the ids) of all pieces of at most 1024 tokens."""
    for doc_id, ids in token_ids(rows):
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield doc_id, k, a, b - a, crc(ids[a:b])


def test_packing(spark, tables):
    want = Counter(cut_pieces(texts(spark, tables)))
    counts = Counter(p[3] for p in want.elements())
    got = jobs.pack_documents(spark, tables).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    by_sequence = defaultdict(list)
    for r in got:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(by_sequence) <= 1.02 * lower_bound(counts, 1024) + 1


def test_packed_sequences_hold_the_ids(spark, tables):
    found, sequences = Counter(), jobs.pack_kept(spark, documents(spark, tables), tables).collect()
    for r in sequences:
        ids = np.frombuffer(r.ids, f"<u{r.id_bytes}")
        assert len(ids) == sum(p.length for p in r.pieces) <= 1024
        found.update((p.doc_id, p.piece, p.start, p.length, crc(ids[p.offset:p.offset + p.length])) for p in r.pieces)
    assert found == Counter(cut_pieces(texts(spark, tables)))
    assert len({r.sequence_id for r in sequences}) == len(sequences)


def test_sharding(spark, tables):
    rows = texts(spark, tables)
    got = jobs.shard_documents(spark, tables).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in rows)
    loads, slots = Counter(), defaultdict(list)
    for r in got:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(24))
    if rows:
        largest = max(len(t.encode()) + 8 for _, t in rows)
        assert max(loads.values()) <= sum(loads.values()) / 24 + largest


def test_token_files(spark, tables):
    got = sorted(jobs.token_index(spark, tables).collect(), key=lambda r: r.start)
    want = token_ids(texts(spark, tables))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((i, len(t), crc(t)) for i, t in want)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]
    keys = [-math.inf if r.doc_id is None else r.doc_id for r in got]
    assert keys == sorted(keys)


def test_near_duplicates(spark, tables):
    rows = texts(spark, tables)
    bits = []
    for _, text in rows:
        words = [w.decode("utf-8") for w in text.encode().lower().split()]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    least = {}
    for (i, _), b in zip(rows, bits):
        least[b] = min([x for x in (least.get(b), i) if x is not None], default=None)
    distinct, root = sorted(least), {b: b for b in least}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, a in enumerate(distinct):
        for b in distinct[n + 1:]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    smallest = defaultdict(list)
    for b in distinct:
        smallest[find(b)] += [least[b]] if least[b] is not None else []
    want = Counter((i, f"{b:016x}", min(smallest[find(b)], default=None)) for (i, _), b in zip(rows, bits))
    assert Counter(tuple(r) for r in jobs.near_duplicates(spark, tables).collect()) == want


def test_repetition(spark, tables):
    want = {}
    for doc_id, text in texts(spark, tables):
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = {r for r, n in Counter(runs).items() if n > 1}
        inside = {i + k for i, r in enumerate(runs) if r in often for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
             len(words) < 10 or 100 * len(inside) > 20 * len(words)] = 1
    got = jobs.repetition_quality(spark, tables).collect()
    assert {tuple(r)[:7] for r in got} == set(want)
    assert not any(r.kept and r.base_failed for r in got)


def test_secret_scan(spark, tables):
    assign = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
                        r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = Counter()
    for doc_id, text in texts(spark, tables):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))
        want[doc_id, *(sum(k == n for _, k, _ in found) for n in range(3)), hashlib.sha256(spans.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in jobs.scan_secrets(spark, tables).collect()) == want


def test_scores(spark, tables):
    rows = texts(spark, tables)
    words = [(i, [*t.encode().lower().split(), b""], i is not None and zlib.crc32(str(i).encode()) % 5 == 1) for i, t in rows]
    counts = Counter(w for _, ws, held in words if not held for w in ws)
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(i), held, len(ws), sum(w in counts for w in ws), n,
                   round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws), 4)) for i, ws, held in words)
    got = jobs.score_documents(spark, tables).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(math.isfinite(r.score) and r.score <= 1e-6 for r in got)
    if "sf0" in tables:
        assert sum(r.score for r in got if r.held_out) > 0.95 * sum(r.base_score for r in got if r.held_out)


def test_pieces(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").count()
    got = jobs.piece_ids(spark, tables, os.path.join(os.path.dirname(tokenizer_file()), "piece_bpe_32k.model")).collect()
    assert len(got) == rows and all(r.exact for r in got)
