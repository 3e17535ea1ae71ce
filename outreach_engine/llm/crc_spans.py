"""CRC-32 of many spans of a byte array at once.

The checksum is linear over XOR: each byte adds a value that depends only on
the byte and on its distance from the end of its span, and the length adds a
constant.  The values of the last 64 places stand in a table, so the checksums
of all spans are one table lookup and one ``bitwise_xor.reduceat``.  Longer
spans are cut into blocks of 64 bytes counted from their end, whose values
are moved up by whole blocks and folded in pairs.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np

from .spans import spread

BLOCK = 64


@cache
def position_table() -> np.ndarray:
    """What byte ``b`` adds at distance ``d`` from the end, at ``256 * d + b``."""
    rows = [np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)]
    for _ in range(BLOCK - 1):
        rows.append(rows[0][rows[-1] & 255] ^ (rows[-1] >> 8))
    return np.concatenate(rows)


@cache
def _moved(level: int) -> np.ndarray:
    """Tables, one per byte of a value, that move it up by ``BLOCK * 2 ** level`` bytes."""
    value = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if level:
        return move_up(move_up(value, level - 1), level - 1)
    first = position_table()[:256]
    for _ in range(BLOCK):
        value = first[value & 255] ^ (value >> 8)
    return value


def move_up(value: np.ndarray, level: int) -> np.ndarray:
    table = _moved(level)
    return table[0][value & 255] ^ table[1][value >> 8 & 255] ^ table[2][value >> 16 & 255] ^ table[3][value >> 24]


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of every ``data[start[i]:end[i]]``; no span may be empty."""
    length = end - start
    if not len(length):
        return np.zeros(0, np.uint32)
    span = np.repeat(np.arange(len(length)), length) if length.max() > BLOCK else None
    places = spread(start, length)
    from_end = np.repeat(end - 1, length) - places
    value = position_table()[(from_end % BLOCK << 8) + data[places]]
    if span is None:
        value = np.bitwise_xor.reduceat(value, np.cumsum(length) - length)
    else:
        block, level = from_end // BLOCK, 0
        while True:
            new = np.flatnonzero(np.concatenate([[True], (span[1:] != span[:-1]) | (block[1:] != block[:-1])]))
            value, span, block = np.bitwise_xor.reduceat(value, new), span[new], block[new]
            if not block.any():
                break
            odd = block % 2 == 1
            value[odd] = move_up(value[odd], level)
            block, level = block // 2, level + 1
    lengths, which = np.unique(length, return_inverse=True)
    return value ^ np.array([zlib.crc32(bytes(n)) for n in lengths.tolist()], np.uint32)[which]
