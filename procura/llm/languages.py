"""Language identification with bitmask n-gram filters.

One Bloom filter serves all languages: each of its rows holds a bit per language,
so that the bitwise AND of an n-gram's rows names every language that has the
n-gram at once.  A text's language is the one that has most of the text's
n-grams, after taking off the hits that a filter as full as that language's
gives by chance.

A text that is null or has no letter gets ``und`` and score 0; ties go to the
language that comes first in the alphabet.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.text import WORD, character_blocks, character_ngrams, mix, owners, slices

UNKNOWN = "und"
#: Documents that the filters are learned from at most, shared evenly by the languages.
MAX_ROWS = 20_000


@dataclass
class LanguageFilter:
    languages: list[str]
    size: int
    #: One row of 64-bit words per slot; bit ``k % 64`` of word ``k // 64`` is language ``k``'s.
    rows: np.ndarray
    hashes: int = 3

    def slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        spread = mix(grams)
        for k in range(self.hashes):
            yield ((spread + WORD(k) * (grams | WORD(1))) >> WORD(20)) & WORD(len(self.rows) - 1)

    def add(self, language: int, grams: np.ndarray) -> None:
        for slot in self.slots(grams):
            self.rows[slot, language // 64] |= WORD(1 << language % 64)

    def holding(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of all languages that have it."""
        first, *others = self.slots(grams)
        bits = self.rows[first]
        for slot in others:
            bits &= self.rows[slot]
        return bits

    def chance(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that seem to be its own."""
        return np.array([np.mean(self.rows[:, k // 64] >> WORD(k % 64) & WORD(1)) for k in range(len(self.languages))]) ** self.hashes

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of all languages' corrected hits."""
        n, texts = len(texts), [(t or "").lower() for t in texts]
        total, hits = np.zeros(n), np.zeros((n, len(self.languages)))
        for codes, edges in character_blocks(texts, self.size):
            for _, grams in character_ngrams(codes, [self.size]):
                inside, text = owners(np.arange(len(grams)), edges, self.size)
                bits, text = self.holding(grams[inside]), text[inside]
                first = np.flatnonzero(np.diff(text, prepend=-1))
                if len(first):
                    total[text[first]] += np.diff(first, append=len(text))
                    for k in range(len(self.languages)):
                        own = (bits[:, k // 64] >> WORD(k % 64) & WORD(1)).astype(np.int64)
                        hits[text[first], k] += np.add.reduceat(own, first)
        chance = np.minimum(self.chance(), 0.99)
        own = np.maximum(hits - total[:, None] * chance, 0) / (1 - chance)
        written = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        if not self.languages:
            return [UNKNOWN] * n, np.zeros(n)
        best, sums = own.argmax(1), own.sum(1)
        share = np.where(sums > 0, own.max(1) / np.where(sums > 0, sums, 1), 1 / len(self.languages))
        return [self.languages[k] if w else UNKNOWN for k, w in zip(best, written, strict=True)], np.where(written, share, 0.0)


def learn(texts: Sequence[str | None], languages: Sequence[str], size: int = 4, most: int = 20_000, within: float = 3.0) -> LanguageFilter:
    """Filters from texts of known language.

    A language has an n-gram if that is among its ``most`` frequent ones and no
    other language uses it over ``within`` times as often.
    """
    names = sorted(set(languages))
    by_language: dict[str, list[str]] = {name: [] for name in names}
    for text, name in zip(texts, languages, strict=True):
        by_language[name].append((text or "").lower())
    common: list[tuple[np.ndarray, np.ndarray]] = []
    for name in names:
        grams, counts = np.empty(0, WORD), np.empty(0, np.int64)
        for first in range(0, len(by_language[name]), 500):
            found = [grams]
            for codes, edges in character_blocks(by_language[name][first : first + 500], size):
                found += [g[owners(np.arange(len(g)), edges, size)[0]] for _, g in character_ngrams(codes, [size])]
            grams, place = np.unique(np.concatenate(found), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, np.ones(len(place) - len(counts), np.int64)]), len(grams))
        best = np.sort(np.argsort(-counts, kind="stable")[:most])
        common.append((grams[best], counts[best] / max(counts.sum(), 1)))
    every = np.unique(np.concatenate([np.empty(0, WORD), *(g for g, _ in common)]))
    highest = np.zeros(len(every))
    for grams, rates in common:
        at = np.searchsorted(every, grams)
        highest[at] = np.maximum(highest[at], rates)
    slots = 1 << int(np.ceil(np.log2(8 * max([1, *(len(g) for g, _ in common)]))))
    filters = LanguageFilter(names, size, np.zeros((slots, -(-len(names) // 64)), WORD))
    for k, (grams, rates) in enumerate(common):
        filters.add(k, grams[rates * within >= highest[np.searchsorted(every, grams)]])
    return filters


def fit(documents: DataFrame, max_rows: int = MAX_ROWS) -> LanguageFilter:
    """Learn from ``(doc_id, text, lang)``, in one task on ``max_rows`` documents at
    most; each language gives the documents whose ids have the lowest hashes."""
    known = documents.where(F.col("lang").isNotNull()).select("text", "lang", (F.xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw"))
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count("lang").alias("n")).collect()}
    if not sizes:
        return learn([], [])
    # On average, each language gives its even share of nine tenths of the bound.
    share = {name: 0.9 * max_rows / len(sizes) / n for name, n in sizes.items()}
    taken = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((t or "", name) for b in batches for t, name in zip(b["text"].to_pylist(), b["lang"].to_pylist(), strict=True))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(learn([r[0] for r in rows], [r[1] for r in rows]))]})

    sample = known.where(F.col("draw") < taken).select("text", "lang").limit(max_rows)
    row = sample.coalesce(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row["model"]) if row else learn([], [])


def language(filters: LanguageFilter, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for a text column."""

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [filters.predict(part) for part in slices(texts)]
            yield pa.StructArray.from_arrays(
                [pa.array([x for f in found for x in f[0]], pa.string()), pa.array(np.concatenate([np.empty(0), *(f[1] for f in found)]))],
                ["lang", "score"],
            )

    return predict(text)
