"""Linear text classifiers over character n-grams scaled by naive Bayes ratios.

An n-gram's value in a text is its log-count ratio if the text has it, else 0:
how much more often texts of class 1 have it than texts of class 0.  Telling
n-grams so start with large values, which a linear model then weighs against
each other.  ``fit_logistic`` and ``fit_hinge`` differ in the loss.

Models are fitted in one task on at most ``max_rows`` labelled documents, a
documented bound; scoring is a column function that runs wherever the text is.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.text import WORD, character_blocks, character_ngrams, code_points, owners, slices

#: Labelled documents that a model is fitted on at most.
MAX_ROWS = 20_000
BITS = 20


@dataclass
class NgramModel:
    """Scores texts between 0 and 1; higher means that class 1 is likelier."""

    sizes: tuple[int, ...]
    lower: bool
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def table(self) -> np.ndarray:
        """For each bucket, the feature's number from 1, or 0."""
        table = np.zeros(1 << BITS, np.int32)
        table[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return table

    def features(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of text and feature, ordered by text."""
        longest, width, pairs = max(self.sizes), len(self.buckets), [np.empty(0, np.int64)]
        for first in range(0, len(texts), 1000):
            some = [t.lower() if t and self.lower else t for t in texts[first : first + 1000]]
            has = np.zeros(len(some) * width, bool)
            for codes, edges in character_blocks(some, longest):
                for _, grams in character_ngrams(codes, self.sizes):
                    numbers = self.table[grams >> WORD(64 - BITS)]
                    at = np.flatnonzero(numbers)
                    inside, text = owners(at, edges, longest)
                    has[(text * width + numbers[at] - 1)[inside]] = True
            pairs.append(np.flatnonzero(has) + first * width)
        return np.divmod(np.concatenate(pairs), max(width, 1))

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        text, feature = self.features(texts)
        return sigmoid(np.bincount(text, (self.weights * self.ratios)[feature], len(texts)) + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_count_ratios(
    texts: Sequence[str | None], labels: np.ndarray, sizes: tuple[int, ...], lower: bool, features: int, least: int = 5
) -> NgramModel:
    """A model without weights: the n-grams whose shares of the two classes differ
    most surely, and the logarithms of those shares' ratios.

    An n-gram counts once per text.  Those in fewer than ``least`` texts are left out.
    """
    counts, seen = np.zeros((2, 1 << BITS)), np.zeros(1 << BITS, np.int64)
    for text, label in zip(texts, labels, strict=True):
        codes = code_points(text.lower() if text and lower else text, max(sizes))
        buckets = np.concatenate([g[: len(codes) - max(sizes)] >> WORD(64 - BITS) for _, g in character_ngrams(codes, sizes)])
        order = np.arange(len(buckets))
        seen[buckets] = order
        counts[label, buckets[seen[buckets] == order]] += 1
    zero, one = counts + 1
    ratios = np.log(one / (np.sum(labels == 1) + 2)) - np.log(zero / (np.sum(labels == 0) + 2))
    sure = np.abs(ratios) / np.sqrt(1 / one + 1 / zero)
    sure[counts.sum(0) < least] = 0
    best = np.sort(np.argsort(-sure, kind="stable")[:features])
    best = best[sure[best] > 2]
    return NgramModel(sizes, lower, best, ratios[best], np.zeros(len(best)), 0.0)


def fit_logistic(model: NgramModel, texts: Sequence[str | None], labels: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> NgramModel:
    """Weights of least logistic loss, by accelerated gradient steps."""
    text, feature = model.features(texts)
    values, n, m = model.ratios[feature], len(labels), len(model.buckets)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    w, bias = np.zeros(m), float(np.log(rate / (1 - rate)))
    if not m:
        return NgramModel(model.sizes, model.lower, model.buckets, model.ratios, w, bias)
    v = np.random.default_rng(0).random(m)
    for _ in range(20):  # the largest eigenvalue bounds the step
        v = np.bincount(feature, values * np.bincount(text, values * v[feature], n)[text], m)
        largest = np.linalg.norm(v)
        v = v / max(largest, 1e-12)
    step = 1 / (0.25 * largest / n + 0.25 + penalty)
    ahead, ahead_bias = w, bias
    for k in range(steps):
        error = sigmoid(np.bincount(text, values * ahead[feature], n) + ahead_bias) - labels
        new = ahead - step * (np.bincount(feature, values * error[text], m) / n + penalty * ahead)
        new_bias = ahead_bias - step * error.mean()
        ahead, ahead_bias = new + k / (k + 3) * (new - w), new_bias + k / (k + 3) * (new_bias - bias)
        w, bias = new, new_bias
    return NgramModel(model.sizes, model.lower, model.buckets, model.ratios, w, float(bias))


def fit_hinge(model: NgramModel, texts: Sequence[str | None], labels: np.ndarray, cost: float = 0.01, rounds: int = 10) -> NgramModel:
    """Weights of least hinge loss by dual coordinate descent.

    Each step solves the dual problem for one text's multiplier, between 0 and
    ``cost``, and moves the weights along that text.  Every fifth text is kept
    aside; on those, a logistic curve turns margins into probabilities.
    """
    text, feature = model.features(texts)
    values, n = model.ratios[feature], len(labels)
    edges = np.searchsorted(text, np.arange(n + 1))
    sign, aside = 2.0 * labels - 1, np.arange(n) % 5 == 4
    norms = np.bincount(text, values**2, n) + 1
    w, bias, dual = np.zeros(len(model.buckets)), 0.0, np.zeros(n)
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(np.flatnonzero(~aside)):
            columns, x = feature[edges[i] : edges[i + 1]], values[edges[i] : edges[i + 1]]
            slope = sign[i] * (w[columns] @ x + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost)
            if new != dual[i]:
                move = (new - dual[i]) * sign[i]
                w[columns] += move * x
                bias += move
                dual[i] = new
    margins = np.bincount(text, values * w[feature], n) + bias
    slope, shift = fit_curve(margins[aside], labels[aside])
    return NgramModel(model.sizes, model.lower, model.buckets, model.ratios, w * slope, float(bias * slope + shift))


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of label 1."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, at = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ at)
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target) + 1e-6 * at)
    return (float(at[0]), float(at[1])) if np.isfinite(at).all() and at[0] > 0 else (1.0, 0.0)


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents, in the order of
    a hash of their ids; null labels are left out."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    # At most max_rows pairs of an id and a label, so small enough to send to every task.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit(sample: DataFrame, fitter: Callable[[Sequence[str | None], np.ndarray], NgramModel]) -> NgramModel:
    """Fit a model in one task on a bounded sample of ``(text, label)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((t or "", y) for b in batches for t, y in zip(b["text"].to_pylist(), b["label"].to_pylist(), strict=True))
        order = np.random.default_rng(0).permutation(len(rows))
        model = fitter([rows[i][0] for i in order], np.array([rows[i][1] for i in order], np.int64))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    # All tasks look for the sample's texts; only what they find goes to the one that fits.
    row = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row["model"]) if row else NgramModel((1,), False, np.empty(0, np.int64), np.empty(0), np.empty(0), 0.0)


def score(model: NgramModel, text: Column) -> Column:
    """The model's score of a text column, as a double between 0 and 1."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.empty(0), *(model.scores(part) for part in slices(texts))]))

    return scores(text)


def fit_toxicity(texts: Sequence[str | None], labels: np.ndarray) -> NgramModel:
    """Toxic words show in n-grams of about a word's length, in any case."""
    return fit_logistic(log_count_ratios(texts, labels, (4, 5, 6), True, 10_000), texts, labels)


def fit_quality(texts: Sequence[str | None], labels: np.ndarray) -> NgramModel:
    """Junk shows in short n-grams of symbols, capitals and repeats."""
    return fit_hinge(log_count_ratios(texts, labels, (1, 2, 3, 4), False, 10_000), texts, labels)
