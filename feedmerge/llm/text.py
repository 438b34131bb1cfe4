"""Words of whole texts as NumPy arrays of 64-bit hashes.

Executors receive texts as Arrow columns, whose UTF-8 bytes lie in one buffer.
Word boundaries and word hashes are computed over that buffer a block at a
time, so no Python object is made per word and memory stays bounded by the
block, however long a text is.  A hash depends on the word's bytes only: equal
words hash alike in every task, run and machine.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time.
BLOCK = 1 << 18
#: Bytes of text whose word arrays are held at a time (a longer single text is taken whole).
SLICE = 1 << 22

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a finaliser of xor-shifts and odd factors)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


#: One random code per byte; A-Z share the codes of a-z.
BYTE_CODES = _byte_codes()
#: One random code per byte, capitals included.
EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def word_bytes(*, apart: str = "", letters_and_digits: bool = False) -> np.ndarray:
    """Which bytes belong to words: all but the characters ``apart``, or ASCII
    letters and digits and every byte of non-ASCII characters."""
    table = np.ones(256, dtype=bool)
    if letters_and_digits:
        table[:128] = [chr(b).isalnum() for b in range(128)]
    table[[ord(c) for c in apart]] = False
    return table


#: Words are runs of anything but ASCII white space.
BLACK = word_bytes(apart=" \t\n\v\f\r")
#: Words are runs of letters, digits and non-ASCII characters.
ALNUM = word_bytes(letters_and_digits=True)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _ODD), np.full(size + 1, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    rows = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[rows[0]:rows[-1]], rows - rows[0]


def slices(column: pa.Array, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each, at least one row in each."""
    _, offsets = buffers(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, min(end, len(column))
        start = end


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte positions of all words, and for each row the
    index of its first word, with the number of words last."""
    inside = table[data]
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash per word, blind to ASCII case unless ``codes`` tells capitals apart."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        size = int(ends[end - 1] - low)
        up, down = _powers(1 << max(18, size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[low:low + size]] * up[:size], out=sums[1:])
        a, b = starts[at:end] - low, ends[at:end] - low
        out[at:end] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        at = end
    return out


def hashed_words(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)`` of a string column: row ``i`` has words ``first[i]:first[i + 1]``."""
    data, offsets = buffers(column)
    starts, ends, first = words(data, offsets, table)
    return word_hashes(data, starts, ends), first


def hash_word(word: str) -> int:
    """The hash of one word, as ``hashed_words`` gives it."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_hashes(data, np.array([0]), np.array([len(data)]))[0])


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words; a shorter text is one run."""
    width = min(width, len(hashes))
    if width == 0:
        return hashes
    count = len(hashes) - width + 1
    runs = hashes[:count].copy()
    for k in range(1, width):
        runs = mix(runs * _ODD + hashes[k:k + count])
    return runs
