"""Quality rules on repetition: how much of a text stands in repeated passages.

Words are hashed, rolling hashes of several n-gram lengths are built from the
word hashes in numpy, and every character inside an n-gram or a line that
occurs more than once counts as repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]+")
#: Largest share of characters inside repeated n-grams, by n-gram length in words.
NGRAM_LIMITS = {5: 0.20, 7: 0.18, 10: 0.15}
#: Largest share of characters inside lines that repeat an earlier line.
LINE_LIMIT = 0.20
_STEP = np.uint64(0x9E3779B97F4A7C15)

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, dup_line_chars long, "
            "n_repeat_words long, repeat_chars array<long>")


def rolling_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words, each word's hash weighted by its place in the run."""
    out = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n if len(out) else 0):
        out = out * _STEP + words[i:i + len(out)]
    return out


def repeated_words(words: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a run of ``n`` words that occurs twice or more, the first time included."""
    runs = rolling_hashes(words, n)
    inside = np.zeros(len(words) + 1, np.int64)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if same.any():
        at = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        inside[at] += 1
        inside[at + n] -= 1
    return np.cumsum(inside)[:-1] > 0


def _parts(text: str, chars: int = 1_000_000) -> Iterator[str]:
    """Slices of a long text that end between words."""
    at = 0
    while len(text) - at > chars:
        cut = re.compile(r"[\x20\x09-\x0D]").search(text, at + chars)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def measure(text: str | None, lengths: tuple[int, ...]) -> tuple:
    """The text's counts, in the order of ``MEASURES``; a NULL text has no words."""
    text = text or ""
    hashes, sizes = [], []
    for part in _parts(text):
        words = WORD.findall(part)
        hashes.append(np.fromiter(map(hash, words), np.int64, len(words)))
        sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
    words, size = np.concatenate(hashes).view(np.uint64), np.concatenate(sizes)
    seen, dup_lines, dup_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            seen.add(line)
    repeated = {n: repeated_words(words, n) for n in {5, *lengths}}
    return (len(words), int(size.sum()), sum(map(len, SYMBOLS.findall(text))), dup_lines, dup_chars,
            int(repeated[5].sum()), [int(size[repeated[n]].sum()) for n in lengths])


def measures(text: Column, lengths: tuple[int, ...] = tuple(NGRAM_LIMITS)) -> Column:
    """``measure`` as a column of structs."""
    @pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, lengths) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])

    return measured(text)


def fails_basics(m: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words inside repeated runs of five."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def is_repetitive(m: Column, limits: dict[int, float] | None = None, line_limit: float = LINE_LIMIT) -> Column:
    """Whether characters inside repeated lines or n-grams exceed their limits."""
    limits = limits or NGRAM_LIMITS
    over = m["dup_line_chars"] > line_limit * m["word_chars"]
    for i, share in enumerate(limits.values()):
        over = over | (m["repeat_chars"][i] > share * m["word_chars"])
    return over


def keeps(m: Column) -> Column:
    return ~fails_basics(m) & ~is_repetitive(m)
