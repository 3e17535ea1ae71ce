"""Document fingerprints from closed syncmers.

A run of ``k`` words is an anchor if the smallest hash among its inner runs
of ``s`` words is the first or the last of them.  That depends on the run
alone, not on its neighbours, so an edit only changes anchors that overlap
it, and texts that share a passage share the passage's anchors.  Everything
is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K, S = 3, 1
SKETCH = 64


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _run(values: Column, start: Column, n: int) -> list[Column]:
    """``n`` neighbouring items of an array from index ``start``; unlike a slice, this copies nothing."""
    return [F.get(values, start + i) for i in range(n)]


def word_hashes(text: Column) -> Column:
    """One hash per word; a NULL or blank text has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """The text's closed syncmers as an array of (hash, position of the first word).

    A text without a closed syncmer, such as one of fewer than ``k`` words,
    has one anchor: all its words.
    """
    def inner(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - s), lambda i: F.xxhash64(*_run(h, i, s)))

    def chosen(h: Column, m: Column) -> Column:
        def closed(i: Column) -> Column:
            run = _run(m, i, k - s + 1)
            return F.least(run[0], run[-1]) == F.array_min(F.array(*run))

        at = F.filter(F.sequence(F.lit(0), F.size(h) - k), closed)
        return F.transform(at, lambda i: F.struct(F.xxhash64(*_run(h, i, k)).alias("hash"), (i + 1).alias("position")))

    def found(h: Column) -> Column:
        whole = F.array(F.struct(F.xxhash64(h).alias("hash"), F.lit(1).alias("position")))
        runs = F.when(F.size(h) >= k, _let(inner(h), lambda m: chosen(h, m))).otherwise(F.slice(whole, 1, 0))
        return _let(runs, lambda r: F.when((F.size(r) == 0) & (F.size(h) > 0), whole).otherwise(r))

    return _let(word_hashes(text), found)


def links(found: Column) -> Column:
    """Each two neighbouring anchors and their distance as one number, without repeats.

    Texts share a link where both anchors match at the same offset.  A text's
    only anchor stands for itself.
    """
    def link(i: Column) -> Column:
        here, after = F.element_at(found, i), F.element_at(found, i + 1)
        return F.hash(here["hash"], after["hash"], after["position"] - here["position"])

    return F.array_distinct(F.when(F.size(found) > 1, F.transform(F.sequence(F.lit(1), F.size(found) - 1), link)).otherwise(
        F.transform(found, lambda a: F.hash(a["hash"]))))


def fingerprint(text: Column, size: int = SKETCH) -> Column:
    """All ``links`` of a text, to compare it by, and a short ``sketch`` to print.

    The sketch holds the ``size`` smallest distinct anchor hashes, ascending.
    """
    return _let(anchors(text), lambda a: F.struct(
        links(a).alias("links"), F.slice(F.sort_array(F.array_distinct(a["hash"])), 1, size).alias("sketch")))


def likeness(a: Column, b: Column) -> Column:
    """Share of the links of two texts that both have, 0 to 1.

    A shared passage is a run of matches at one offset, and counts by its
    length wherever it stands.  Two texts without a word are alike (1), one
    without is not (0).
    """
    def share(both: Column) -> Column:
        either = F.size(a) + F.size(b) - both
        return F.when(either == 0, F.lit(1.0)).otherwise(both / either)

    return _let(F.size(F.array_intersect(a, b)), share)


def as_text(sketch_column: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch_column, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
