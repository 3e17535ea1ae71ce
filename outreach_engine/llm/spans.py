"""Words of many texts at once, as spans of one byte array.

Texts are looked at as UTF-8 bytes in numpy.  That finds the same words as
looking at characters where only ASCII characters separate words, because
every byte of another character is 128 or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Spaces, tabs, line breaks and form feeds separate words.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


@dataclass
class Words:
    """Word ``i`` is ``data[start[i]:end[i]]``; text ``j`` has the words ``first[j]`` to ``first[j + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def blocks(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts (``from``, ``to``) with their bytes and where each begins and ends in them.

    A block holds at most ``max_bytes`` or one text.  A NULL text is empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """The longest runs of bytes for which the table ``in_word`` holds; none crosses into the next text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edge = np.zeros(len(data) + 1, bool)  # between bytes i - 1 and i
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(data, start, end, np.searchsorted(start, offsets))


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places ``start[i]`` to ``start[i] + length[i]`` of all spans, one after the other."""
    ends = np.cumsum(length)
    return np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


def joined(words: Words, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The (kept) words, each followed by one space, and where each text begins and ends in that."""
    start, length, first = words.start, words.end - words.start, words.first
    if kept is not None:
        start, length, first = start[kept], length[kept], np.concatenate([[0], np.cumsum(kept)])[first]
    ends = np.concatenate([[0], np.cumsum(length + 1)])
    out = np.full(ends[-1], 0x20, np.uint8)
    inside = np.ones(len(out), bool)
    inside[ends[1:] - 1] = False
    out[inside] = words.data[spread(start, length)]
    return out, ends[first]


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread the information of unsigned 64-bit integers over all their bits."""
    value = (value ^ value >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    value = (value ^ value >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return value ^ value >> np.uint64(33)


#: What each byte adds to its word's hash at each of 64 places.
_PLACES = mixed(np.arange(1, 64 * 256 + 1, dtype=np.uint64))


def place_values(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """What each byte adds to its word's hash, ``at`` being its place in the word."""
    value = _PLACES[(at % 64 << 8) + data]
    far = np.flatnonzero(at >= 64)
    if len(far):
        value[far] = mixed(value[far] + (at[far] // 64).astype(np.uint64))
    return value


def word_hashes(words: Words) -> np.ndarray:
    """An unsigned 64-bit hash of every word."""
    length = words.end - words.start
    if not len(length):
        return np.zeros(0, np.uint64)
    places = spread(words.start, length)
    value = place_values(words.data[places], places - np.repeat(words.start, length))
    return mixed(np.add.reduceat(value, np.cumsum(length) - length) + length.astype(np.uint64))


class RunHashes:
    """Hashes of any runs of words, from sums in which each word is weighted by its place."""

    def __init__(self, words: np.ndarray, step: int):
        powers = np.cumprod(np.full(len(words), step, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
        self.back = np.cumprod(np.full(len(words), pow(step, -1, 1 << 64), np.uint64))

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * self.back[start] + np.asarray(length).astype(np.uint64))
