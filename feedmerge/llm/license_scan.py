"""License texts in documents, by an exact set-similarity join with templates.

A template is a license's notice or text.  A block of a document matches if it
has as many words as the template and holds at least the threshold share of the
template's distinct words.  Every matching block is found, but few are counted:

* prefix: tokens are ordered by how often they occur in the whole corpus; a
  match must hold one of the template's rarest tokens.  An index leads from
  these to their templates, so a document is compared only with templates
  whose rare tokens it holds;
* length: a text with fewer words than a match needs is skipped;
* position: only tokens within a block's reach of a rare one are counted, and
  only if they are enough for a match.

Words are runs of ASCII letters and digits and of non-ASCII characters,
without regard to ASCII case.  NULL and empty texts have no words and match
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm import license_texts
from feedmerge.llm.text import ALNUM, hashed_words, slices


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    #: Share of the template's distinct words, in percent, that a block must hold.
    percent: int = 90
    #: A phrase matches only where its words stand next to each other in order.
    phrase: bool = False


#: Short names by which licenses are mentioned.
PHRASES = [
    Template("gpl", "gnu general public license", 100, True),
    Template("apache", "apache license", 100, True),
    Template("cc-by", "cc by", 100, True),
    Template("mit", "mit license", 100, True),
]

#: Opening or customary notices of common licenses, and longer texts that may have been edited.
NOTICES = [
    Template("gpl-2.0", "this work is licensed under the gnu general public license version 2", 95),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3", 95),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("cc-by-4.0", "licensed under cc by 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mit", license_texts.MIT, 80),
    Template("bsd", license_texts.BSD, 80),
    Template("isc", license_texts.ISC, 85),
    Template("apache-2.0", license_texts.APACHE_2, 80),
    # Versions differ in one word only, which an edited text may lack.
    Template("gpl-2.0", license_texts.GPL.format(version=2), 100),
    Template("gpl-3.0", license_texts.GPL.format(version=3), 100),
]

MATCHES = "array<struct<template: int, start: long, last: long, words: int, share: double>>"


def _vocabulary(templates: list[Template]) -> np.ndarray:
    column = pa.array([template.text for template in templates], pa.string())
    return np.unique(hashed_words(column, ALNUM)[0])


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """For each word its number in the vocabulary, or -1."""
    place = np.searchsorted(vocabulary, hashes) % len(vocabulary)
    return np.where(vocabulary[place] == hashes, place, -1)


def word_frequencies(docs: DataFrame, templates: list[Template]) -> np.ndarray:
    """How often each word of the templates occurs in all texts."""
    vocabulary = _vocabulary(templates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for start, end in slices(batch.column(0)):
                found = _known(hashed_words(batch.column(0).slice(start, end - start), ALNUM)[0], vocabulary)
                total += np.bincount(found[found >= 0], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    counted = np.zeros(len(vocabulary), np.int64)
    for row in docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long") \
            .groupBy("word").agg(F.sum("n").alias("n")).collect():
        counted[row["word"]] = row["n"]
    return counted


class _Search:
    """One template, its distinct words ordered from the rarest to the most frequent."""

    def __init__(self, template: Template, vocabulary: np.ndarray, frequencies: np.ndarray):
        self.sequence = _known(hashed_words(pa.array([template.text]), ALNUM)[0], vocabulary)
        words = sorted(set(self.sequence.tolist()), key=lambda word: (frequencies[word], word))
        self.size, self.phrase = len(words), template.phrase
        self.least = -(-self.size * template.percent // 100)
        self.prefix = words[:self.size - self.least + 1]
        self.own, self.rare = np.zeros((2, len(vocabulary)), bool)
        self.own[words], self.rare[self.prefix] = True, True

    def matches(self, places: np.ndarray, found: np.ndarray, length: int) -> list[tuple[int, int, float]]:
        """``(start, last, share)`` of the matching blocks in a text of ``length`` words, whose
        template words ``found`` stand at ``places``: a block from every word from ``start`` to
        ``last`` matches, the best of them with ``share``.  Phrases are listed one by one."""
        width = len(self.sequence)
        if length < self.least:
            return []
        if self.phrase:
            at = np.arange(max(len(found) - width + 1, 0))
            at = at[places[at + width - 1] - places[at] == width - 1]
            for i, word in enumerate(self.sequence):
                at = at[found[at + i] == word]
            return [(start, start, 1.0) for start in places[at].tolist()]
        rare = places[self.rare[found]]
        places, found = places[self.own[found]], found[self.own[found]]
        after = np.searchsorted(rare, places)
        reach = np.minimum(np.abs(places - rare[np.maximum(after - 1, 0)]), np.abs(rare[np.minimum(after, len(rare) - 1)] - places))
        places, found = places[reach < width], found[reach < width]
        if len(places) < self.least:
            return []
        # A word counts once for each block that it is the first of its kind in.
        order = np.lexsort((places, found))
        place, word = places[order], found[order]
        earlier = np.concatenate([[0], np.where(word[1:] == word[:-1], place[:-1] + 1, 0)])
        first = np.maximum(earlier, np.maximum(place - width + 1, 0))
        edges, at = np.unique(np.concatenate([first, place + 1]), return_inverse=True)
        change = np.bincount(at, np.repeat([1, -1], len(place)), len(edges))
        held = np.rint(np.cumsum(change)).astype(int)
        enough = np.concatenate([[False], held >= self.least, [False]])
        begins, ends = np.flatnonzero(enough[1:] & ~enough[:-1]), np.flatnonzero(~enough[1:] & enough[:-1])
        return [(int(edges[i]), int(edges[j]) - 1, int(held[i:j].max()) / self.size) for i, j in zip(begins, ends)]


def scan(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """``doc_id, n_words, matches`` of every document.

    ``matches`` lists the matching blocks by template: its number in
    ``templates``, the first word (from 0) of the first and the last of blocks
    that follow each other word by word, the number of words of a block, and
    the largest share of the template's words that one holds.  Rows that repeat
    an id are scanned each; an empty table gives an empty result.
    """
    vocabulary, frequencies = _vocabulary(templates), word_frequencies(docs, templates)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [_Search(template, vocabulary, frequencies) for template in templates]
        users: dict[int, list[int]] = {}
        for i, one in enumerate(searches):
            for word in one.prefix:
                users.setdefault(word, []).append(i)
        rare = np.zeros(len(vocabulary), bool)
        rare[list(users)] = True
        for batch in batches:
            counts, matches = [], []
            for start, end in slices(batch.column(1)):
                hashes, first = hashed_words(batch.column(1).slice(start, end - start), ALNUM)
                found = _known(hashes, vocabulary)
                at = np.flatnonzero(found >= 0)
                bounds = np.searchsorted(at, first)
                hits = np.diff(np.concatenate([[0], np.cumsum(rare[found[at]])])[bounds])
                counts += np.diff(first).tolist()
                for row in range(end - start):
                    if not hits[row]:
                        matches.append([])
                        continue
                    own = at[bounds[row]:bounds[row + 1]]
                    places, seen = own - first[row], found[own]
                    tried = sorted({i for word in np.unique(seen[rare[seen]]).tolist() for i in users[word]})
                    matches.append([
                        {"template": i, "start": begin, "last": last, "words": len(searches[i].sequence), "share": share}
                        for i in tried
                        for begin, last, share in searches[i].matches(places, seen, int(first[row + 1] - first[row]))])
            kind = pa.list_(pa.struct([("template", pa.int32()), ("start", pa.int64()), ("last", pa.int64()),
                                       ("words", pa.int32()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, kind)],
                                             ["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, f"doc_id long, n_words long, matches {MATCHES}")
