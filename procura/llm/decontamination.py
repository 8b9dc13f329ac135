"""Finds short benchmark items inside long documents.

A document contains an item if it has at least ``least`` of the item's distinct
five-word shingles (words in lower case, without punctuation).  Compared as a whole, a
long document is nothing like a short item it holds, so the search is partitioned by
size: for items of ``n`` to ``2n - 1`` shingles, documents are cut into overlapping
windows of ``4n``, long enough to hold any such item whole.  An item held by its window
then has a Jaccard similarity to it that is bounded from below, which says how many
MinHash values are needed for one of them to agree.  Pairs with a common value are
verified by counting the item's shingles in the whole document.

Documents are read once.  Fixed-size bitmaps of the items' values and shingles let
through only what can matter; the rest is joined.  Items of fewer than five words have
one shingle of all their words, which only a document of just these words has.  Null
or empty texts contain nothing and are contained in nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.text import MULTIPLIER, WORD, mix, powers, shingles, slices, word_hashes
from procura.session import materialize

LEAST = 0.8
#: An item of n shingles in a window of 4n, with LEAST of its shingles there.
SIMILARITY = LEAST / (5 - LEAST)
#: As many values as miss such a pair once in 100,000 times.
VALUES = ceil(log(1e-5) / log(1 - SIMILARITY))
FACTORS = [int(f) | 1 for f in mix(powers(MULTIPLIER, VALUES + 1)[1:])]
#: Sets the keys of different values apart.
OFFSETS = mix(np.arange(VALUES, dtype=WORD))
BITMAP_BITS = 25


def size_class(n_shingles: int) -> int:
    return n_shingles.bit_length() - 1


def keys_of(least: np.ndarray, offset: np.ndarray, size: int) -> np.ndarray:
    """Keys that agree if the smallest shingles, the MinHash value and the size class do."""
    return mix(least + offset + WORD(size))


def item_keys(own: np.ndarray) -> np.ndarray:
    """The keys of the MinHash values of an item, given its distinct shingles."""
    return keys_of(np.array([np.min(own * WORD(f)) for f in FACTORS]), OFFSETS, size_class(len(own)))


def window_keys(hashes: np.ndarray, counts: np.ndarray, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text, key)`` for the MinHash values of all windows of all texts.

    A window is two blocks next to each other; blocks of a size class are pairs of
    those of the class below.
    """
    texts = np.flatnonzero(counts)
    if not len(texts) or not sizes:
        return
    levels, owner, total = [], texts, counts[texts]
    width = 2 << min(sizes)
    for size in range(min(sizes), max(sizes) + 1):
        blocks = -(-total // width)
        before = np.cumsum(total) - total
        place = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        text = np.repeat(owner, blocks)
        levels.append((size, np.repeat(before, blocks) + place * width, text, text[1:] == text[:-1]))
        total, width = blocks, 2
    for k, factor in enumerate(FACTORS):
        least = hashes * WORD(factor)
        for size, starts, text, together in levels:
            least = np.minimum.reduceat(least, starts)
            if size in sizes:
                window = least.copy()
                np.minimum(window[:-1], least[1:], out=window[:-1], where=together)
                yield text, keys_of(window, OFFSETS[k], size)


def bitmap(values: DataFrame, bits: int = BITMAP_BITS) -> np.ndarray:
    """A map of ``2**bits`` bits with the bit of each value of the column ``value`` set.

    Its size doesn't depend on how many values there are.
    """
    bit = F.shiftrightunsigned("value", 64 - bits)
    one = F.expr(f"shiftleft(1L, cast(value >>> {64 - bits} & 63 as int))")
    found = values.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    out = np.zeros(1 << bits - 6, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(WORD)


def in_bitmap(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bit = values >> WORD(65 - 6 - len(bits).bit_length())
    return bits[bit >> WORD(6)] >> (bit & WORD(63)) & WORD(1) > 0


def described_items(items: DataFrame) -> DataFrame:
    """``(item_id, kind, value, n_shingles, size)``: MinHash keys have kind 0, shingles kind 1."""
    kind = items.schema["item_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for part in slices(b["text"]):
                hashes, counts = shingles(*word_hashes([t.lower() if t else t for t in part]))
                for i, own in enumerate(map(np.unique, np.split(hashes, np.cumsum(counts)[:-1]))):
                    if n := len(own):
                        values = np.concatenate([item_keys(own), own]).view(np.int64)
                        yield pa.RecordBatch.from_pydict({
                            "item_id": pa.concat_arrays([b["item_id"].slice(at + i, 1)] * len(values)),
                            "kind": np.repeat([0, 1], [VALUES, n]).astype(np.int32),
                            "value": values,
                            "n_shingles": np.full(len(values), n),
                            "size": np.full(len(values), size_class(n), np.int32),
                        })
                at += len(part)

    known = items.select("item_id", "text").where("item_id is not null and text is not null")
    return known.mapInArrow(run, f"item_id {kind}, kind int, value bigint, n_shingles bigint, size int")


def find_items(documents: DataFrame, items: DataFrame, least: float = LEAST) -> DataFrame:
    """``(doc_id, item_id, n_shingles, containment)`` for every document that contains an item.

    ``doc_id`` may be of any type, and need not be unique: rows that share it count as one
    document.
    """
    if least < LEAST:
        raise ValueError(f"the search is laid out for a containment of {LEAST} or more")
    kind = documents.schema["doc_id"].dataType.simpleString()
    wanted = materialize(described_items(items))
    sizes = sorted(r["size"] for r in wanted.select("size").distinct().collect())
    keys, parts = (bitmap(wanted.where(F.col("kind") == k)) for k in (0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for part in slices(b["text"]):
                hashes, counts = shingles(*word_hashes([t.lower() if t else t for t in part]))
                found = [(text[hit], key[hit]) for text, key in window_keys(hashes, counts, sizes) if (hit := in_bitmap(key, keys)).any()]
                if found:
                    text, value = (np.concatenate(x) for x in zip(*found, strict=True))
                    # Of texts with a hit, the shingles that an item may have.
                    owner = np.repeat(np.arange(len(part)), counts)
                    own = np.isin(owner, text) & in_bitmap(hashes, parts)
                    rows = np.concatenate([text, owner[own]])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": b["doc_id"].slice(at, len(part)).take(pa.array(rows)),
                        "kind": np.repeat([0, 1], [len(text), own.sum()]).astype(np.int32),
                        "value": np.concatenate([value, hashes[own]]).view(np.int64),
                    })
                at += len(part)

    known = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    seen = materialize(known.mapInArrow(run, f"doc_id {kind}, kind int, value bigint"))
    both = seen.distinct().join(wanted, ["kind", "value"])
    return (
        both.groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count_if(F.col("kind") == 0).alias("agreeing"), F.count_if(F.col("kind") == 1).alias("shared"))
        .where((F.col("agreeing") > 0) & (F.col("shared") >= least * F.col("n_shingles")))
        .select("doc_id", "item_id", "n_shingles", (F.col("shared") / F.col("n_shingles")).alias("containment"))
    )


def without_items(documents: DataFrame, items: DataFrame, least: float = LEAST) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    # Equal texts share a verdict, so documents need no id.
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_items(texts, items, least).select(F.col("doc_id").alias("found_text")).distinct()
    return documents.join(found, F.xxhash64(documents["text"]) == F.col("found_text"), "left_anti")
