"""Token ids of whole texts, by a trained byte-level BPE tokenizer.

A byte-level BPE splits a text into pieces before it looks for merges, and a
single space always opens a new piece, as do a lone line break and the symbols
that close a word.  A text is therefore encoded unit by unit: each distinct
unit goes through the tokenizer once and its ids are reused, which is several
times faster than encoding running text and gives the same ids.  White space
runs that join pieces are the exception, as are tokens added to the vocabulary,
such as ``<|endoftext|>``; texts holding one are encoded in one go.

Units are found, compared by 64-bit hashes and put together in NumPy, so a
remembered unit takes some 30 bytes and no Python object.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmerge.llm.text import EXACT_CODES, buffers, slices, word_hashes

#: Tokenizer file used when a caller names none, within the folder TOKENIZER_DIR.
DEFAULT_FILE = "byte_bpe_50k.json"
#: Units an executor process remembers.
REMEMBERED = 1_000_000
#: Units that go through the tokenizer as one text.
UNITS = 100
#: Bytes of text whose distinct units are looked up together.
LOOKUP = 1 << 23
_BREAK = re.compile(r"[\s\x1c-\x1f\x85]")
#: A space between white space and white space (or the end) belongs to a longer piece.
_JOINED = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] (?:[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)"

_ASCII = [chr(byte) for byte in range(128)]
_SYMBOL, _ALNUM, _GRAPHIC = (np.array([test(c) for c in _ASCII] + [False] * 128) for test in (
    string.punctuation.__contains__, str.isalnum, lambda c: "!" <= c <= "~"))
#: The first byte of Latin letters with accents, and the second byte of the two symbols among them.
_ACCENTED, _TIMES, _DIVIDED = 0xC3, 0x97, 0xB7


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the units of texts begin: at every text, single space, line break between
    words, word after one, and at the symbols that close a word."""
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    opens[:-1] |= data == 32

    def accented(last: np.ndarray) -> np.ndarray:
        """Whether the characters that end at ``last`` are accented Latin ones."""
        return (data[np.maximum(last - 1, 0)] == _ACCENTED) & (last > 0)

    lines = np.flatnonzero(data == 10)
    lines = lines[~opens[lines] & ~opens[lines + 1]]
    before, after = lines - 1, data[lines + 1]
    lines = lines[(_GRAPHIC[data[before]] | accented(before)) & (_GRAPHIC[after] | (after == _ACCENTED))]
    opens[lines] = opens[lines + 1] = True

    symbol = _SYMBOL[data]
    first = np.flatnonzero(symbol[1:] & ~symbol[:-1]) + 1
    last = np.flatnonzero(symbol[:-1] & ~symbol[1:]) + 1 if len(data) else first
    ends = np.append(last, len(data))[np.searchsorted(last, first, "right")]
    letter = _ALNUM[data[first - 1]] | (accented(first - 1) & (data[first - 1] != _TIMES) & (data[first - 1] != _DIVIDED))
    opens[first[letter & opens[ends]]] = True
    return np.flatnonzero(opens[:-1])


class WordEncoder:
    """Encodes texts through a tokenizer file, remembering the ids of units.

    A text that spells out a special token gets that token's id, as the
    tokenizer does by default, or with ``special_tokens=False`` the ids of its
    letters.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()
                 if special_tokens or not token.special]
        self.whole = "|".join([_JOINED, *map(re.escape, added)])
        self._forget()
        self.line_break = np.frombuffer(self._plain(["\n"])[0], np.uint32)[0]

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, np.uint32).tobytes() for one in found]

    def _forget(self) -> None:
        #: Hashes of the remembered units in order, and where the ids of each lie in ``ids``.
        self.keys, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _together(self, units: list[str]) -> list[bytes]:
        """The ids of units without inner white space, encoded many at a time: a line break
        between two of them is a piece, and an id, of its own."""
        found: list[bytes] = []
        texts = ["\n".join(units[at:at + UNITS]) for at in range(0, len(units), UNITS)]
        for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(one.ids, np.uint32)
            cuts = np.flatnonzero(ids == self.line_break) * 4
            flat = ids.tobytes()
            found += [flat[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(flat)])]
        return found

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        """Remember the ids of new units."""
        broken = [not unit.strip() or _BREAK.search(unit, unit[0] == " ") is not None for unit in units]
        alone = iter(self._plain([unit for unit, apart in zip(units, broken) if apart]))
        joined = iter(self._together([unit for unit, apart in zip(units, broken) if not apart]))
        found = [next(alone if apart else joined) for apart in broken]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.begins, self.sizes = np.concatenate([self.begins, begins])[order], np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, lengths)`` of texts without joined white space and added tokens."""
        data, offsets = buffers(texts)
        starts = unit_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        ends = np.append(starts[1:], len(data))
        units = pa.array(word_hashes(data, starts, ends, EXACT_CODES)).dictionary_encode()
        keys, use = np.asarray(units.dictionary), np.asarray(units.indices)
        new = self._missing(keys)
        if len(self.keys) + new.sum() > REMEMBERED:
            self._forget()
            new = np.ones(len(keys), bool)
        if new.any():
            example = np.zeros(len(keys), np.int64)
            example[use] = np.arange(len(use))
            flat, some = data.tobytes(), example[new]
            self._learn(keys[new], [flat[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())])
        at = np.searchsorted(self.keys, keys)
        begins, counts = self.begins[at][use], self.sizes[at][use]
        stops = np.cumsum(counts)
        # Unit i copies its ids from begins[i]: count on from there, unit by unit.
        places = np.repeat((begins - stops + counts).astype(np.int32), counts)
        places += np.arange(len(places), dtype=np.int32)
        return self.ids[places], np.diff(np.concatenate([[0], stops])[np.searchsorted(starts, offsets)])

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(ids, lengths)`` for successive runs of rows: all their ids in a row,
        and the number of ids of each.  NULL has none."""
        column = pc.fill_null(column, "")
        for start, end in slices(column, LOOKUP):
            texts = column.slice(start, end - start)
            joined = np.asarray(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False))
            if not joined.any():
                yield self._encode(texts)
                continue
            easy = pc.if_else(pa.array(joined), "", texts)
            ids, lengths = self._encode(easy)
            parts = np.split(ids, np.cumsum(lengths)[:-1])
            for row, found in zip(np.flatnonzero(joined), self._plain(texts.filter(pa.array(joined)).to_pylist())):
                parts[row] = np.frombuffer(found, np.uint32)
            yield np.concatenate(parts), np.array([len(part) for part in parts])


@lru_cache(maxsize=1)
def encoder(path: str, special_tokens: bool = True) -> WordEncoder:
    """The encoder of this process, kept from task to task."""
    return WordEncoder(path, special_tokens)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after those of every text, and the new lengths."""
    ended = np.full(len(ids) + len(lengths), end_id, np.uint32)
    inner = np.ones(len(ended), bool)
    lengths = lengths + 1
    inner[np.cumsum(lengths) - 1] = False
    ended[inner] = ids
    return ended, lengths
