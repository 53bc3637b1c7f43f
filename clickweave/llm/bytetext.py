"""Whole texts as byte arrays, so that a task works on many documents with a few array operations.

A ``Block`` joins the UTF-8 bytes of neighbouring texts, three line feeds after
each, and knows where every text lies. Word classes are ASCII, so byte and
code-point boundaries of words agree. A null text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa

GAP = b"\n\n\n"
BLOCK_BYTES = 1 << 18
PIECE_BYTES = 1 << 19
_FACTOR = 0x9E3779B97F4A7C15 | 5
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def free_memory() -> None:
    """Give memory that is no longer used back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def frees_memory(run: Callable) -> Callable:
    """For the function of a ``mapInArrow``: its worker, which later tasks use again, gives free memory back at the end."""

    @wraps(run)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            free_memory()

    return wrapped


def byte_class(members: bytes | range) -> np.ndarray:
    """A table that tells for each byte value whether it is in the class."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


BLANK = byte_class(b" \t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Block:
    first: int  # row of the first text in its batch
    data: np.ndarray  # uint8
    starts: np.ndarray  # of each text in data
    ends: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the positions hold true in each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.ends] - total[self.starts]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Neighbouring whole texts, about ``size`` bytes at a time; a longer text forms its own block."""
    values = texts.cast(pa.large_binary())
    i = 0
    lengths = np.array([len(v) if (v := x.as_buffer()) is not None else 0 for x in values], np.int64)
    while i < len(values):
        n = max(1, int(np.searchsorted(np.cumsum(lengths[i:]), size)))
        parts = [x or b"" for x in values.slice(i, n).to_pylist()]
        data = np.frombuffer(GAP.join([b"", *parts, b""]), np.uint8)
        own = lengths[i:i + n]
        starts = len(GAP) + np.concatenate(([0], np.cumsum(own[:-1] + len(GAP)))).astype(np.int64)
        yield Block(i, data, starts, starts + own)
        i += n


def runs(member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], member, [False])).view(np.int8)))
    return edge[::2], edge[1::2]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    h = (h ^ (h >> np.uint64(32))) * _SPREAD
    h = (h ^ (h >> np.uint64(29))) * _SPREAD
    return h ^ (h >> np.uint64(32))


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and their inverses, for the positions of one piece of data."""
    global _powers, _inverses
    if len(_powers) == 1:
        back = pow(_FACTOR, -1, 1 << 64)
        _powers, _inverses = (np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(PIECE_BYTES, f, np.uint64)))) for f in (_FACTOR, back))
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, whatever its position; spans are in order and don't overlap.

    The data is worked on in pieces, so the memory it takes does not grow with a long text.
    """
    powers, inverses = _tables()
    out = np.zeros(len(starts), np.uint64)
    for at in range(0, len(data), PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES]
        first, last = np.searchsorted(ends, at, side="right"), np.searchsorted(starts, at + len(piece))
        if first >= last:
            continue
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers[:len(piece)], out=total[1:])
        a, b = starts[first:last] - at, np.minimum(ends[first:last] - at, len(piece))
        shift = inverses[np.maximum(a, 0)]
        if a[0] < 0:  # this span began in an earlier piece
            shift[0] = pow(_FACTOR, int(-a[0]), 1 << 64)
        out[first:last] += (total[b] - total[np.maximum(a, 0)]) * shift
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive hashes."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_FACTOR) + hashes[k:k + n]
    return mix(out)


def text_bounds(block: Block, starts: np.ndarray) -> np.ndarray:
    """Index of the first span of each text, and the number of spans at the end; spans are in order."""
    return np.concatenate((np.searchsorted(starts, block.starts), [len(starts)]))


def repeated(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys that their owner holds more than once, and of those of them that come later than an equal one."""
    both = mix(keys + owners.astype(np.uint64) * _SPREAD)
    ordered = np.sort(both)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    twice = np.unique(twice)
    anywhere = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, both), len(twice) - 1)] == both)
    first = anywhere[np.unique(both[anywhere], return_index=True)[1]]
    return anywhere, np.setdiff1d(anywhere, first, assume_unique=True)


#: Symbols of character n-grams: 0 for blanks, letters in either case, one for digits, some
#: for punctuation, and 30 that the bytes of other scripts share.
BITS = 6
SYMBOLS = np.full(256, 33, np.uint8)
SYMBOLS[list(b" \t\n\x0b\x0c\r")] = 0
SYMBOLS[97:123] = SYMBOLS[65:91] = np.arange(1, 27)
SYMBOLS[48:58] = 27
SYMBOLS[list(b".!?")] = 28
SYMBOLS[list(b",;:")] = 29
SYMBOLS[list(b"'\"-")] = 30
SYMBOLS[list(b"|<>#*$%&")] = 31
SYMBOLS[list(b"=+_/\\")] = 32
SYMBOLS[128:] = 34 + np.arange(128) % 64 % 30


def symbol_grams(data: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each byte, as a number of ``order`` * 6 bits."""
    symbols = SYMBOLS[data].astype(np.int32)
    grams = symbols.copy()
    for k in range(1, order):
        grams[k:] |= symbols[:-k] << (BITS * k)
    return grams
