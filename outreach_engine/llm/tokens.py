"""Token ids of whole texts, encoding each different word once per task.

A byte-level BPE vocabulary splits text into words that carry their leading
space.  A split before a space that a non-space follows is therefore never
inside a token, so a text can be encoded word by word and the ids of words
seen before can be reused.  The ids are those of encoding the text in one go.

Words are found and hashed in numpy on the texts' bytes.  The memory of known
words is a table of sorted hashes, about 40 bytes a word.
"""

from __future__ import annotations

import ctypes
import gc
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from .spans import blocks, mixed, place_values, spread

_JOINED = 500
MAX_WORDS = 1_500_000
_encoders: dict[int, WordEncoder] = {}


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_tokenizer(spark: SparkSession, path: str | None = None):
    """The tokenizer file's text as a broadcast value (a few MB, whatever the data)."""
    with open(tokenizer_file(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(tokenizer_json: str, max_words: int = MAX_WORDS) -> WordEncoder:
    """This worker process's encoder; it keeps its words for the worker's next tasks."""
    key = hash((tokenizer_json, max_words))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json, max_words)
    return _encoders[key]


def return_large_arrays() -> None:
    """Let this process give every freed array of a megabyte or more back at once.

    The C library otherwise learns from large arrays to keep ever larger ones,
    and a worker process would hold them through stages of other kinds.
    """
    set_option = getattr(ctypes.CDLL(None), "mallopt", None)
    if set_option:
        set_option(-3, 1 << 20)  # M_MMAP_THRESHOLD


def give_memory_back(keep_words: bool = True) -> None:
    """Return what a finished task no longer uses to the system, as its worker process lives on.

    The tokenizer itself stays: a used one never gives all of its memory back.
    """
    if not keep_words:
        for words in _encoders.values():
            words.forget()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at each text's first byte and at spaces that no white space follows."""
    after = np.concatenate([data, np.full(3, 0x20, np.uint8)])
    space = np.flatnonzero(data == 0x20)
    a, b, c = after[space + 1], after[space + 2], after[space + 3]
    white = (a <= 0x20) & ((a >= 0x1C) | (a >= 0x09) & (a <= 0x0D))
    if (a >= 0xC2).any():  # white space beyond ASCII
        white |= (a == 0xC2) & ((b == 0x85) | (b == 0xA0)) | (a == 0xE1) & (b == 0x9A) & (c == 0x80) | (a == 0xE3) & (b == 0x80) & (c == 0x80)
        white |= (a == 0xE2) & ((b == 0x80) & ((c <= 0x8A) | np.isin(c, (0xA8, 0xA9, 0xAF))) | (b == 0x81) & (c == 0x9F))
    start = np.zeros(len(data) + 1, bool)
    start[space[~white]] = True
    start[offsets] = True
    return np.flatnonzero(start[:-1])


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, remembering up to ``max_words`` words."""

    def __init__(self, tokenizer_json: str, max_words: int = MAX_WORDS, block_bytes: int = 4_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        setup = json.loads(tokenizer_json)
        split = setup.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and setup.get("normalizer") is None)
        # Texts that hold a special token are encoded in one go, as it cuts the text on both sides.
        self.special = [t["content"].encode() for t in setup.get("added_tokens", [])]
        self.vocab_size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.vocab_size <= 1 << 16 else "<u4")
        self.max_words, self.block_bytes = max_words, block_bytes
        self.starts_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(self.vocab_size)])
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory."""
        self.hashes, self.checks = np.zeros(0, np.uint64), np.zeros(0, np.uint64)  # sorted by ``hashes``
        self.first, self.length = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.kind)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, encoded in one go."""
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """One array of ids per text, in order; a NULL text is empty."""
        for _, _, data, offsets in blocks(texts, min(self.block_bytes, 6 * self.max_words)):
            raw = data.tobytes()
            bounds = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
            if not self.by_word:
                yield from self.whole([raw[a:b].decode() for a, b in bounds])
                continue
            ids, ends = self._words(data, raw, offsets)
            special = [s for s in self.special if s in raw]
            for (a, b), i, j in zip(bounds, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                yield self.whole([raw[a:b].decode()])[0] if any(s in raw[a:b] for s in special) else ids[i:j]

    def _words(self, data: np.ndarray, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each text's ids begin and end."""
        start = word_starts(data, offsets)
        if not len(start):
            return self.ids[:0], np.zeros(len(offsets), np.int64)
        length = np.diff(np.append(start, len(data)))
        value = place_values(data, np.arange(len(data)) - np.repeat(start, length))
        hashes = mixed(np.add.reduceat(value, start) + length.astype(np.uint64))
        value ^= value >> np.uint64(29)
        value *= np.uint64(0x9E3779B97F4A7C15)
        checks = np.add.reduceat(value, start)
        del value
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.searchsorted(self.hashes, distinct)
        known = (known < len(self.hashes)) & (np.append(self.hashes, np.uint64(0))[np.minimum(known, len(self.hashes))] == distinct)
        new = np.flatnonzero(~known)
        if len(new):
            if len(self.hashes) + len(new) > self.max_words and len(self.hashes):
                self.forget()
                new = np.arange(len(distinct))
            self._learn(data, raw, distinct[new], checks[sample[new]], start[sample[new]], length[sample[new]])
        at = np.searchsorted(self.hashes, distinct)
        if (self.checks[at][which] != checks).any():
            raise RuntimeError("two words of one block have the same hash")
        first, count = self.first[at][which], self.length[at][which].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(count)])
        return self.ids[spread(first, count)], ends[np.searchsorted(start, offsets)]

    def _learn(self, data: np.ndarray, raw: bytes, hashes: np.ndarray, checks: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        """Encode new words, given in the order of their hashes."""
        spaces = np.concatenate([[0], np.cumsum(data == 0x20)])
        plain = (data[start] == 0x20) & (spaces[start + length] - spaces[start] == 1)
        # Words with no other space can be encoded together: a token that
        # begins with a space then marks where the next word begins.
        joined = data[spread(start[plain], length[plain])].tobytes()
        cuts = np.concatenate([[0], np.cumsum(length[plain])])[::_JOINED].tolist() + [len(joined)]
        flat = np.concatenate([self.ids[:0], *self.whole([joined[a:b].decode() for a, b in zip(cuts, cuts[1:]) if a < b])])
        begin = np.flatnonzero(self.starts_word[flat])
        rest = self.whole([raw[a:a + n].decode() for a, n in zip(start[~plain].tolist(), length[~plain].tolist(), strict=True)])
        count = np.zeros(len(hashes), np.int32)
        count[plain] = np.diff(np.append(begin, len(flat)))
        count[~plain] = [len(r) for r in rest]
        first = np.zeros(len(hashes), np.int64)
        base = len(self.ids)
        first[plain] = base + begin
        first[~plain] = base + len(flat) + np.cumsum(count[~plain]) - count[~plain]
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.checks = np.insert(self.hashes, at, hashes), np.insert(self.checks, at, checks)
        self.first, self.length = np.insert(self.first, at, first), np.insert(self.length, at, count)
        self.ids = np.concatenate([self.ids, flat, *rest])
