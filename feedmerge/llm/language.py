"""Language identification by error-correcting output codes.

Every language gets a codeword, and for each bit a binary classifier over
hashed letter trigrams learns to tell the languages with a one from those with
a zero.  A text takes the language whose codeword has the smallest weighted
loss against the bit margins, so a few wrong bits are corrected by the others;
reliable bits weigh more.  If two codewords come out almost equally close,
the text is flagged as ambiguous.

The classifiers are log-odds of trigram counts.  Spark counts the trigrams
where the texts lie, so only one number per language and trigram slot reaches
the driver.  Texts that are NULL or hold no letter get ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import product
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.text import buffers, slices

UNDETERMINED = "und"
#: Labelled documents of each language that training reads (expected number).
TRAINING_ROWS = 20_000
#: Trigram slots; a power of two.
SLOTS = 1 << 15
#: Two languages whose scores differ by less than this make a text ambiguous.
AMBIGUOUS_GAP = 0.1
#: Trigrams that count as independent evidence; longer texts add no more certainty.
EVIDENCE = 60.0


def _symbols() -> np.ndarray:
    codes = np.zeros(256, np.uint32)
    codes[ord("a"):ord("z") + 1] = codes[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    codes[128:] = np.arange(27, 155)
    return codes


SYMBOLS = _symbols()


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The slot of the three letters ending at each byte; slot 0 where a word has not begun."""
    last = SYMBOLS[data]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    middle = np.concatenate([last[:1], last[:-1]])
    middle[begins] = 0
    first = np.concatenate([middle[:1], middle[:-1]])
    first[begins] = 0
    packed = (first * np.uint32(155) + middle) * np.uint32(155) + last
    slots = (packed * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)
    slots[(last == 0) & (middle == 0)] = 0
    return slots


def codewords(languages: int) -> np.ndarray:
    """A matrix of -1 and 1 with a row per language.

    Up to six languages take every distinct split into two groups; more take
    the random matrix with the largest smallest distance among 200.
    """
    if languages < 2:
        return np.ones((languages, 0), np.int8)
    if languages <= 6:
        rest = np.array([bits for bits in product((1, -1), repeat=languages - 1) if -1 in bits], np.int8).T
        return np.vstack([np.ones((1, rest.shape[1]), np.int8), rest])
    source, best, distance = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = source.choice(np.array([-1, 1], np.int8), (languages, int(np.ceil(10 * np.log2(languages)))))
        code = code[:, np.abs(code.sum(0)) < languages]
        apart = (code.shape[1] - code.astype(int) @ code.T) / 2 + np.eye(languages) * code.shape[1]
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    odds: np.ndarray
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and ambiguity of every row of a string column."""
        names, scores, unsure = [], [], []
        for start, end in slices(column, 1 << 20):
            some = column.slice(start, end - start)
            data, offsets = buffers(some)
            sizes = np.diff(offsets)
            found = trigrams(data, offsets)
            sums = np.zeros((len(sizes), self.odds.shape[1]))
            if len(data):
                full = np.flatnonzero(sizes)
                sums[full] = np.add.reduceat(self.odds[found], offsets[full], axis=0, dtype=np.float32)
                counts = np.zeros(len(sizes))
                counts[full] = np.add.reduceat(found != 0, offsets[full], dtype=np.int64)
                sums /= np.maximum(1, counts / EVIDENCE)[:, None]
            loss = np.stack([(np.logaddexp(0, -sums * word) * self.weights).sum(1) for word in self.code], 1) \
                if self.languages else np.zeros((len(sizes), 1))
            near = np.exp(loss.min(1, keepdims=True) - loss)
            near /= near.sum(1, keepdims=True)
            top = np.sort(near, 1)
            gap = top[:, -1] - top[:, -2] if top.shape[1] > 1 else np.ones(len(sizes))
            readable = _has_letter(some, data, offsets) if self.languages else np.zeros(len(sizes), bool)
            best = near.argmax(1)
            names += [self.languages[i] if ok else UNDETERMINED for i, ok in zip(best, readable)]
            scores.append(np.where(readable, top[:, -1], 0.0))
            unsure.append(readable & (gap < AMBIGUOUS_GAP))
        return names, np.concatenate(scores or [np.zeros(0)]), np.concatenate(unsure or [np.zeros(0, bool)])


def _has_letter(column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    plain = np.concatenate([[0], np.cumsum((SYMBOLS[data] > 0) & (data < 128))])[offsets]
    known = np.diff(plain) > 0
    for row in np.flatnonzero(~known & (np.diff(offsets) > 0)):
        known[row] = any(map(str.isalpha, column[int(row)].as_py() or ""))
    return known


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled documents.

    Reads about ``rows`` documents of each language, chosen by a hash of the
    text; rows without text or language teach nothing.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect() if row["lang"] is not None}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows / n))]) \
        if sizes else F.create_map(F.lit(""), F.lit(1.0))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for start, end in slices(batch.column(1)):
                data, offsets = buffers(batch.column(1).slice(start, end - start))
                found = trigrams(data, offsets)
                row = np.repeat(np.arange(end - start), np.diff(offsets))
                langs = batch.column(0).slice(start, end - start).dictionary_encode()
                of = np.asarray(langs.indices)[row]
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    totals[lang] = totals.get(lang, 0) + np.bincount(found[of == i], minlength=SLOTS)
        for lang, seen in totals.items():
            slots = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots), pa.string()), pa.array(slots.astype(np.int32)), pa.array(seen[slots])],
                ["lang", "slot", "n"])

    counted = sample.mapInArrow(count, "lang string, slot int, n long") \
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counted["lang"].to_pylist()))
    seen = np.zeros((len(names), SLOTS))
    if names:
        place = {name: i for i, name in enumerate(names)}
        seen[[place[name] for name in counted["lang"].to_pylist()], counted["slot"].to_numpy()] = counted["n"].to_numpy()
    return fit(names, seen)


def fit(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """The bit classifiers and their weights from trigram counts, a row per language."""
    code = codewords(len(languages))
    counts = counts.copy()
    counts[:, 0] = 0
    shares = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * SLOTS)
    odds = np.zeros((SLOTS, code.shape[1]), np.float32)
    weights = np.zeros(code.shape[1])
    for bit in range(code.shape[1]):
        ones = code[:, bit] > 0
        odds[:, bit] = np.log(shares[ones].mean(0)) - np.log(shares[~ones].mean(0))
        odds[0, bit] = 0
        # How far the least separable language lies on its side, in standard deviations of one trigram.
        mean = shares @ odds[:, bit]
        spread = np.sqrt(np.maximum(shares @ odds[:, bit] ** 2 - mean ** 2, 1e-9))
        weights[bit] = max(1e-3, (mean * code[:, bit] / spread).min())
    return LanguageModel(languages, code, odds, weights / weights.sum() if len(weights) else weights)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` of every document."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, unsure = model.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        label, "doc_id long, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, wanted: Collection[str] | None = None) -> DataFrame:
    """The documents in the ``wanted`` languages, with all their columns as they are.

    By default all learned languages are wanted.  A text without any letter
    has no language and is dropped.  An ambiguous text stays whatever language
    was found: a short or mixed one may be in a wanted one and still be good.
    """
    place = docs.columns.index("text")
    kept = None if wanted is None else frozenset(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _, ambiguous = model.predict(batch.column(place))
            yield batch.filter(pa.array([name != UNDETERMINED and (kept is None or name in kept or bool(unsure))
                                         for name, unsure in zip(names, ambiguous)], pa.bool_()))

    return docs.mapInArrow(pick, docs.schema)
