"""Encoding and decoding with a SentencePiece vocabulary, in numpy.

A text is cut into the pieces with the highest sum of scores (Viterbi).  A
piece never runs from one word into the next, so each distinct word of a
batch is solved once: words of equal length advance together, hashes of their
substrings are looked up in the sorted hashes of the vocabulary, and the best
predecessor of every position is kept.  Very long words are solved alone, slice
by slice, with the scores of the last positions carried on.  Characters outside
the vocabulary become byte pieces, so decoding gives the text back exactly.

The pieces are the ones of highest total score.  For models trained by merging
pairs, the ``sentencepiece`` library applies the merges in order instead and
mostly returns other ids, so do not mix these ids with the library's.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_BASE = np.uint64(0x100000001B3)
#: Lowest score a piece can have: some models mark runs of spaces with far lower ones.
LEAST_SCORE = -1e5
#: Score of a character that only byte pieces can spell, per byte: below any piece.
BYTE_SCORE = -1e6
#: Longer words, such as texts without spaces, are solved one by one.
LONG_WORD = 4_000
#: Bits of a hash that say at once, for most substrings, that no piece is spelt so.
FILTER_BITS = 20
_vocabularies: dict[int, PieceVocabulary] = {}


def _hashes(codes: np.ndarray) -> np.ndarray:
    """One hash per row of character codes."""
    out = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        out = out * _BASE + column.astype(np.uint64) + np.uint64(1)
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Equal-length words as a table of character codes."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)


def _slots(keys: np.ndarray) -> np.ndarray:
    """Where each hash stands in the filter."""
    return (keys ^ keys >> np.uint64(32)) & np.uint64((1 << FILTER_BITS) - 1)


class PieceVocabulary:
    """The pieces of a model file, sorted by hash within their length."""

    def __init__(self, model: bytes, max_words: int = 600_000):
        self.known: dict[str, bytes] = {}
        self.max_words = max_words
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        self.bytes_from = self.pieces.index("<0x00>")
        self.spelling = [p.replace(SPACE, " ").encode() for p in self.pieces]
        self.spelling[self.bytes_from:self.bytes_from + 256] = [bytes([b]) for b in range(256)]
        by_length = defaultdict(list)
        for i, piece in enumerate(self.pieces):
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i)):
                by_length[len(piece)].append((piece, i, max(processor.get_score(i), LEAST_SCORE)))
        self.by_length, self.filter = {}, np.zeros(1 << FILTER_BITS, bool)
        for length, rows in by_length.items():
            keys = _hashes(_codes([p for p, _, _ in rows]))
            order = np.argsort(keys)
            self.filter[_slots(keys)] = True
            self.by_length[length] = (keys[order], np.array([i for _, i, _ in rows])[order],
                                      np.array([s for _, _, s in rows], np.float64)[order])
        self.longest = max(self.by_length)

    def best_pieces(self, words: list[str]) -> list[list[int]]:
        """The highest-scoring piece ids of distinct words of one length."""
        codes = _codes(words)
        n, length = codes.shape
        # By the end of a piece: its words, length, id and score.
        ending: list[list[tuple[np.ndarray, int, np.ndarray, np.ndarray]]] = [[] for _ in range(length + 1)]
        probes = np.zeros((length, n), np.uint64)
        columns = codes.T.astype(np.uint64) + np.uint64(1)
        for size in range(1, min(self.longest, length) + 1):
            # Each hash covers one character more than before; rows are starts.
            probes = probes[:length - size + 1] * _BASE + columns[size - 1:]
            if size not in self.by_length:
                continue
            keys, ids, scores = self.by_length[size]
            start, word = np.nonzero(self.filter[_slots(probes)])
            probe = probes[start, word]
            at = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
            hit = keys[at] == probe
            start, word, at = start[hit], word[hit], at[hit]
            bounds = np.searchsorted(start, np.arange(length - size + 2)).tolist()
            for first, (i, j) in enumerate(zip(bounds, bounds[1:])):
                if i < j:
                    ending[first + size].append((word[i:j], size, ids[at[i:j]], scores[at[i:j]]))
        best = np.zeros((length + 1, n))
        back, piece = np.zeros((length + 1, n), np.int32), np.full((length + 1, n), -1, np.int32)
        for end in range(1, length + 1):
            # A single character may always be spelt in bytes.
            c = codes[:, end - 1]
            best[end] = best[end - 1] + BYTE_SCORE * (1 + (c > 0x7F).astype(np.int64) + (c > 0x7FF) + (c > 0xFFFF))
            back[end] = end - 1
            for word, size, ids, scores in reversed(ending[end]):
                score = best[end - size, word] + scores
                better = score > best[end, word]
                word = word[better]
                best[end, word], back[end, word], piece[end, word] = score[better], end - size, ids[better]
        back, piece = back.T.tolist(), piece.T.tolist()
        out = []
        for i, word in enumerate(words):
            ids, end = [], length
            while end:
                if piece[i][end] >= 0:
                    ids.append(piece[i][end])
                else:
                    ids += [self.bytes_from + b for b in reversed(word[end - 1].encode("utf-8", "surrogatepass"))]
                end = back[i][end]
            out.append(ids[::-1])
        return out

    def best_pieces_of_long(self, word: str, step: int = 50_000) -> list[int]:
        """What ``best_pieces`` finds for one word, in memory that hardly grows with its length."""
        codes = _codes([word])[0]
        chosen = np.empty(len(codes), np.int32)  # the piece that ends at each character, -1 for bytes
        best = [0.0]  # scores of the last positions up to ``at``
        for at in range(0, len(codes), step):
            first, carried = at - len(best) + 1, len(best)
            part = codes[first:at + step]
            spelt = BYTE_SCORE * (1 + (part > 0x7F).astype(np.int64) + (part > 0x7FF) + (part > 0xFFFF))
            keys, found = np.zeros(len(part), np.uint64), []
            for length in range(1, min(self.longest, len(part)) + 1):
                # Each hash covers one character more than before.
                keys = keys[:len(part) - length + 1] * _BASE + part[length - 1:].astype(np.uint64) + np.uint64(1)
                if length in self.by_length:
                    known, ids, scores = self.by_length[length]
                    slot = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    start = np.flatnonzero((known[slot] == keys) & (np.arange(len(keys)) + length >= carried))
                    found.append((start + length, np.full(len(start), length), ids[slot[start]], scores[slot[start]]))
            ends, lengths, ids, scores = (np.concatenate(column) for column in zip(*found, strict=True))
            order = np.lexsort((-lengths, ends))
            bounds = np.searchsorted(ends[order], np.arange(carried, len(part) + 2)).tolist()
            lengths, ids, scores = lengths[order].tolist(), ids[order].tolist(), scores[order].tolist()
            for end, a, b in zip(range(carried, len(part) + 1), bounds[:-1], bounds[1:], strict=True):
                top, piece = best[end - 1] + float(spelt[end - 1]), -1
                for k in range(a, b):
                    score = best[end - lengths[k]] + scores[k]
                    if score > top:
                        top, piece = score, ids[k]
                best.append(top)
                chosen[first + end - 1] = piece
            best = best[-self.longest - 1:]
        out, end = [], len(codes)
        while end:
            piece = int(chosen[end - 1])
            if piece >= 0:
                out.append(piece)
                end -= len(self.pieces[piece])
            else:
                end -= 1
                out += [self.bytes_from + b for b in reversed(word[end].encode("utf-8", "surrogatepass"))]
        return out[::-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; spaces are written as ``▁`` and one is put in front."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = {w for words in split for w in words}
        if len(self.known) + len(words) > self.max_words:
            self.known = {}
        by_length, known = defaultdict(list), self.known
        for word in words.difference(known):
            by_length[len(word)].append(word)
        for length, same in by_length.items():
            if length > LONG_WORD:
                known.update((word, np.array(self.best_pieces_of_long(word), np.int32).tobytes()) for word in same)
                continue
            step = max(1, 200_000 // length)
            for at in range(0, len(same), step):
                group = same[at:at + step]
                known.update((word, array("i", ids).tobytes()) for word, ids in zip(group, self.best_pieces(group), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that these ids spell."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def vocabulary(model: bytes) -> PieceVocabulary:
    key = hash(model)
    if key not in _vocabularies:
        _vocabularies[key] = PieceVocabulary(model)
    return _vocabularies[key]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the ``pieces`` of its text, and whether they decode to it again.

    A NULL or empty text has no pieces.  A text that itself contains ``▁``
    comes back with spaces there, as that character stands for a space.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = words.encode(texts)
                same = [words.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                                                 ["doc_id", "pieces", "exact"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        encode, "doc_id bigint, pieces array<int>, exact boolean")
