"""Benchmark items inside documents, found with a budget of edits.

An item of a few hundred characters may reappear with some characters
inserted, deleted or replaced.  With a budget of ``k`` edits, splitting the item
into ``k + 1`` pieces leaves at least one piece untouched.  All pieces of all
items are searched at once in each whole text; around each hit, a bit-parallel
edit distance decides whether the item is there within its budget.

Both sides are compared in lower case with white space runs as one space.
NULL and empty texts hold nothing, and a NULL or empty item is nowhere.  An
item too short for an edit is found if it occurs as it is.  Such items occur by
chance, so they are reported but cost no document its place.  Items are sent to
the tasks in blocks of bounded size, one pass over the documents for each block.
Rows that repeat an id are searched each on its own, and repeated items are all
reported.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed for every hundred characters of an item.
EDIT_PERCENT = 5
#: Characters of the shortest item for whose sake a document is dropped.
LEAST_CHARS = 20
#: Characters of items that one pass searches.
BLOCK_CHARS = 4_000_000


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_distance_within(item: str, text: str, places: dict[str, int] | None = None) -> int:
    """The fewest edits that turn ``item`` into some substring of ``text`` (Myers' bit vectors)."""
    places = letter_places(item) if places is None else places
    ones, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rise, fall, score = ones, 0, len(item)
    best = score
    for letter in text:
        equal = places.get(letter, 0)
        diagonal = (((equal & rise) + rise) ^ rise) | equal | fall
        up, down = fall | (ones & ~(diagonal | rise)), rise & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = (up << 1) & ones, (down << 1) & ones
        vertical = equal | fall
        rise, fall = down | (ones & ~(vertical | up)), up & vertical
    return best


def letter_places(item: str) -> dict[str, int]:
    """For each letter, the bits of the positions that hold it."""
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    return places


class ItemSearch:
    """Finds items of at least ``least_chars`` characters in texts: ``items`` are ``(item_id, text)``."""

    def __init__(self, items: Iterable[tuple[int, str | None]], least_chars: int = 1):
        import ahocorasick

        by_text: dict[str, list[int]] = {}
        for item_id, text in items:
            by_text.setdefault(normalised(text), []).append(item_id)
        self.items = [(text, ids) for text, ids in by_text.items() if len(text) >= least_chars]
        self.budgets = [len(text) * EDIT_PERCENT // 100 for text, _ in self.items]
        self.places: dict[int, dict[str, int]] = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, ((text, _), budget) in enumerate(zip(self.items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, homes in pieces.items():
            self.pieces.add_word(piece, homes)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, tuple[int, int]]:
        """``item_id: (edits, about where it starts)`` of the items in ``text``."""
        text, found, tried = normalised(text), {}, set()
        if not self.items:
            return {}
        for end, homes in self.pieces.iter(text):
            for number, piece_end in homes:
                start = end + 1 - piece_end
                if (number, start) in tried or found.get(number, (1, 0))[0] == 0:
                    continue
                tried.add((number, start))
                item, budget = self.items[number][0], self.budgets[number]
                edits = 0 if text.startswith(item, max(0, start)) else edit_distance_within(
                    item, text[max(0, start - budget):max(0, start + len(item) + budget)],
                    self.places.setdefault(number, letter_places(item)))
                if edits <= min(budget, found.get(number, (budget, 0))[0]):
                    found[number] = (edits, max(0, start))
        return {item_id: place for number, place in found.items() for item_id in self.items[number][1]}


@lru_cache(maxsize=1)
def _search(block: tuple[tuple[int, str | None], ...], least_chars: int) -> ItemSearch:
    """The search of this process, kept from task to task."""
    return ItemSearch(block, least_chars)


def _blocks(items: DataFrame) -> Iterator[tuple[tuple[int, str | None], ...]]:
    """The items (``item_id, text``) in blocks of about ``BLOCK_CHARS`` characters."""
    known = items.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = 1 + (known.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        yield tuple(tuple(row) for row in known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect())


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, start`` for every item found in a document;
    ``start`` counts characters of the normalised text."""

    def search(block: tuple) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searched = _search(block, 1)
            for batch in batches:
                rows = [(doc_id, item_id, edits, start)
                        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item_id, (edits, start) in searched.find(text.as_py()).items()]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] if rows
                                                 else [pa.array([], pa.int64())] * 4,
                                                 ["doc_id", "item_id", "edits", "start"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            scan, "doc_id long, item_id long, edits long, start long")

    found = None
    for block in _blocks(items):
        found = search(block) if found is None else found.union(search(block))
    return found


def keep_unleaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item of ``LEAST_CHARS`` or more, with all their columns as they are."""
    place = docs.columns.index("text")

    def clean(rows: DataFrame, block: tuple) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searched = _search(block, LEAST_CHARS)
            for batch in batches:
                yield batch.filter(pa.array([not searched.find(text.as_py()) for text in batch.column(place)], pa.bool_()))

        return rows.mapInArrow(scan, docs.schema)

    for block in _blocks(items):
        docs = clean(docs, block)
    return docs
