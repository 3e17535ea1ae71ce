"""Secret scans that tell live credentials from widely copied examples.

Three kinds of match always count as secrets.  Other long random-looking
strings are candidates only: over the whole corpus it is counted how many
owners hold each one independently, that is in a surrounding text of their
own, and, where the table names them, in how many repositories.  A string that
many do is a documentation example or a public constant.  Any other looks like
a live credential and is reported too, however often its document was copied or
its repository forked.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import pandas_udf

from .storage import stored

KINDS = ("assign", "access", "hex", "live")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
#: Any text with a match holds this too, which Spark itself can look for.  Each part begins with
#: what few places in a text have: the start of a word, or a letter that ends one of the names.
SUSPECT = (r"""(?<![\w+/-])[\w+/-]{20}"""
           r"""|[dtnyDTNY](?=["']?\x20*[:=])(?<=(?i:password|passwd|secret|token|api_?key))""")
MIN_ENTROPY = 3.5
#: A string held by more independent owners than this is an example.
MAX_OWNERS = 9
#: It must also stand in more repositories than this: forks share their repository's name.
MAX_REPOSITORIES = 1
#: Characters on each side of a match that tell copies of one text from independent uses.
AROUND = 200
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("digest", T.StringType()),
                                  T.StructField("around", T.StringType())]))


def entropy(text: str) -> float:
    """Bits per character."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def _digest(secret: str) -> str:
    return hashlib.sha256(secret.encode("utf-8", "surrogatepass")).hexdigest()[:32]


def find_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, digest of the secret) in code points; a NULL text has none."""
    text = text or ""
    found = [(m.start(), 0, m.end(), _digest(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end(), _digest(m[0])) for m in pattern.finditer(text)]
    known = sorted((start, end) for start, _, end, _ in found)
    furthest = list(accumulate((end for _, end in known), max))
    for m in CANDIDATE.finditer(text):
        mixed = re.search(r"[0-9]", m[0]) and re.search(r"[A-Za-z]", m[0])
        before = bisect_left(known, (m.end(),))  # known spans that begin before this one ends
        if mixed and entropy(m[0]) >= MIN_ENTROPY and not (before and furthest[before - 1] > m.start()):
            found.append((m.start(), 3, m.end(), _digest(m[0])))
    return sorted(found)


@pandas_udf(SPANS)
def spans_of(texts: pd.Series) -> pd.Series:
    def span(text: str, start: int, kind: int, end: int, digest: str) -> dict:
        around = _digest(f"{text[max(0, start - AROUND):start]}\0{text[end:end + AROUND]}")
        return {"start": start, "kind": kind, "end": end, "digest": digest, "around": around}

    return pd.Series([[span(t, *s) for s in find_spans(t)] for t in texts], dtype=object)


def ownership(found: DataFrame, owner: Column, repository: Column | None = None) -> DataFrame:
    """How many independent ``owners`` and ``repositories`` hold each digest in ``spans``, over all rows.

    Each surrounding text counts for one of its owners, so copies of a document count once.
    """
    holder = F.struct(F.xxhash64(owner).alias("owner"), F.xxhash64(owner if repository is None else repository).alias("repository"))
    held = found.select(F.explode("spans").alias("s"), holder.alias("holder"))
    first = held.groupBy("s.digest", "s.around").agg(F.min("holder").alias("holder"))
    return first.groupBy("digest").agg(F.countDistinct("holder.owner").alias("owners"),
                                       F.countDistinct("holder.repository").alias("repositories"))


def find_secrets(docs: DataFrame, owner: Column, repository: Column | None = None, keep_text: bool = True) -> DataFrame:
    """Add ``spans`` (every secret, in order of start and kind) and ``n_examples`` to ``docs``.

    ``n_examples`` counts spans whose secret many independent owners hold.
    Such candidates leave ``spans``; the three fixed kinds stay.  A NULL owner
    or repository counts as one of its own.

    Only texts that may hold a secret are searched, once, and written with
    their spans; only these are then shuffled, each under a number of its own.
    Without ``keep_text`` the result has no texts, so all other rows are
    written too and no text is read twice.
    """
    suspect = F.coalesce(F.col("text").rlike(SUSPECT), F.lit(False))
    place = F.monotonically_increasing_id()
    if keep_text:
        clear = docs.filter(~suspect)
        found = stored(docs.filter(suspect).withColumn("spans", spans_of("text")).withColumn("_place", place), "spans")
    else:
        # Other texts are blanked first: rows wait in memory for Python's answers.
        suspects = docs.withColumn("text", F.when(suspect, F.col("text")))
        spans = F.when(F.col("text").isNotNull(), spans_of("text")).otherwise(F.array().cast(SPANS))
        searched = stored(suspects.withColumn("spans", spans).withColumn("_place", place).drop("text"), "spans")
        clear, found = searched.filter(F.size("spans") == 0).drop("_place"), searched.filter(F.size("spans") > 0)
    clear = clear.withColumn("spans", F.array().cast(SPANS)).withColumn("n_examples", F.lit(0).cast("long"))
    copied = ownership(found, owner, repository).filter(
        (F.col("owners") > MAX_OWNERS) & (F.col("repositories") > MAX_REPOSITORIES)).select("digest")
    held = found.select("_place", F.explode(F.array_distinct("spans.digest")).alias("digest"))
    examples = held.join(copied, "digest").groupBy("_place").agg(F.collect_set("digest").alias("_examples"))
    is_example = lambda s: F.coalesce(F.array_contains("_examples", s["digest"]), F.lit(False))
    judged = found.join(examples, "_place", "left").withColumn(
        "n_examples", F.size(F.filter("spans", is_example)).cast("long")).withColumn(
        "spans", F.filter("spans", lambda s: (s["kind"] < 3) | ~is_example(s)))
    return clear.unionByName(judged.drop("_examples", "_place"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


@pandas_udf(T.StringType())
def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text with its spans, merged where they overlap, replaced by ``[secret]``."""
    out = []
    for text, found in zip(texts, spans, strict=True):
        if text is not None and found is not None and len(found):
            parts, at = [], 0
            for s in found:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], "[secret]"]
                at = max(at, s["end"])
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pd.Series(out, dtype=object)
