"""Finds and removes passages that occur earlier in the corpus, byte by byte.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document with a smaller id, or further up in the same one.  Suffixes are sorted as far as
their first ``LENGTH`` bytes, by bucket-pointer refinement:

1. Every suffix falls into the bucket of a q-gram (``GRAM`` bytes) near its start: the one
   with the smallest hash among those in its first ``LENGTH`` bytes.  Neighbouring suffixes
   mostly share it, so a bucket holds runs of suffixes instead of single ones.  Suffixes
   of a bucket with one run are unique and drop out.
2. Runs are refined by what follows them.  Equal runs are copies: all but the first go.
3. First runs that share a bucket with a different one are cut out of their texts, and
   their suffixes are refined by longer and longer strings: first by ``CORE`` bytes that
   ``STEP`` neighbours have in common, then, if these aren't unique, each by the bucket of
   its own first q-gram and by that of the q-gram behind it, which are its first ``LENGTH``
   bytes.

Buckets are told apart by hashes of 64 bits, runs and suffixes by 128.  Of a bucket only the
smallest place is gathered, never its members, so a passage that most documents share is no
hot spot.  Which buckets are unique is passed on as a bitmap of fixed size; a bit set by
chance costs time, not correctness.

Null and empty texts have no bytes.  Rows that share an id are told apart by their texts;
if these are equal too, the rows are one document.  Rows without an id come first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.decontamination import bitmap, in_bitmap
from procura.llm.text import NEAR, TABLES, WORD, mix, slices
from procura.session import materialize, settle

GRAM = 50
LENGTH = 2 * GRAM
#: Q-grams that lie in the first LENGTH bytes of a suffix.
INSIDE = LENGTH - GRAM + 1
#: Suffixes that are refined together, and the bytes that all of them hold.
STEP = 8
CORE = LENGTH - STEP + 1
#: A place is the document's ``twin``, a run's start there and its number of suffixes in one number.
COUNT_BITS, PLACE_BITS = 6, 37
COUNT, START = (1 << COUNT_BITS) - 1, (1 << PLACE_BITS - COUNT_BITS) - 1
DOCUMENT = ("doc", "twin")
#: 16 MB, for some 100 million repeated buckets; with more, rows that aren't repeated are shuffled, too.
BITMAP_BITS = 27


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` values in a row."""
    step = 1
    while 2 * step <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (size - step)], values[size - step :]) if step < size else values


class Suffixes:
    """The suffixes that start in one stretch of several texts, and the runs that share a bucket."""

    def __init__(self, data: np.ndarray, whole: np.ndarray):
        """``whole`` marks the suffixes of at least LENGTH bytes; others are in no run."""
        total = np.cumsum((data.astype(WORD) + WORD(1)) * TABLES[0][: len(data)], dtype=WORD)
        self.total = np.concatenate([np.zeros(1, WORD), total])
        self.grams = mix((self.total[GRAM:] - self.total[:-GRAM]) * TABLES[1][: len(data) - GRAM + 1])
        least, n = smallest(self.grams, INSIDE), len(whole)
        new = np.ones(n, bool)
        # The smallest q-gram changes, or it was the first one and is left behind.
        new[1:] = (least[1:] != least[:-1]) | (self.grams[: n - 1] == least[:-1]) | (whole[1:] != whole[:-1])
        start = np.flatnonzero(new)
        size = np.diff(start, append=n)
        self.start, self.size = start[whole[start]], size[whole[start]]
        self.bucket = least[self.start]

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.total[start + length] - self.total[start]) * TABLES[1][start])

    def cores(self) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in runs, and a hash of CORE bytes that each shares with its neighbours.

        Where these bytes lie depends only on the q-gram that names the bucket, so equal
        suffixes have equal ones.
        """
        named = self.start + (self.grams[self.start[:, None] + np.arange(INSIDE)] == self.bucket[:, None]).argmax(1)
        before = np.cumsum(self.size) - self.size
        own = np.repeat(self.start - before, self.size) + np.arange(self.size.sum())
        ahead = np.repeat(named, self.size) - own
        return own, self.hashes(own + ahead % STEP, CORE) + (ahead // STEP).astype(WORD)


class Texts:
    """Several texts as one run of bytes."""

    def __init__(self, texts: list[str | bytes | None]):
        parts = [t if isinstance(t, bytes) else (t or "").encode("utf-8", "replace") for t in texts]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.ends = np.cumsum([len(p) for p in parts])
        self.begins = self.ends - np.diff(self.ends, prepend=0)

    def suffixes(self) -> Iterator[tuple[int, Suffixes]]:
        """All suffixes in stretches of bounded size, with the byte that each begins at."""
        short = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(short, np.maximum(self.begins, self.ends - LENGTH + 1), 1)
        np.add.at(short, self.ends, -1)
        whole = np.cumsum(short[:-1], dtype=np.int8) == 0
        for at in range(0, len(self.data) - LENGTH + 1, NEAR):
            stop = min(at + NEAR, len(self.data) - LENGTH + 1)
            yield at, Suffixes(self.data[at : stop + LENGTH - 1], whole[at:stop])


def several(texts: DataFrame, keys: Callable[[Suffixes], np.ndarray]) -> np.ndarray:
    """A bitmap of the keys that the texts have more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b["text"]):
                if found := [keys(s) for _, s in Texts(part).suffixes()]:
                    value, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"value": value.view(np.int64), "n": n})

    counted = texts.select("text").mapInArrow(run, "value bigint, n bigint")
    return bitmap(counted.groupBy("value").agg(F.sum("n").alias("n")).where("n > 1"), BITMAP_BITS)


def listed(texts: DataFrame, choose: Callable[[Suffixes], tuple[np.ndarray, ...]]) -> DataFrame:
    """``(doc, twin, parts)``: what ``choose`` picks out of each text.

    ``choose`` returns two keys, the start and the number of suffixes of each part.
    """
    kind = texts.schema["doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = 0
            for part in slices(b["text"]):
                rows, all_ = b.slice(done, len(part)), Texts(part)
                done += len(part)
                found = [(one, two, at + start, size) for at, s in all_.suffixes() for one, two, start, size in [choose(s)]]
                if not found:
                    continue
                one, two, start, size = (np.concatenate(x) for x in zip(*found, strict=True))
                text = np.searchsorted(all_.ends, start, "right")
                begin = start - all_.begins[text] + rows["begin"].to_numpy()[text]
                place = (rows["twin"].to_numpy()[text] << PLACE_BITS) + (begin << COUNT_BITS) + size
                owner, count = np.unique(text, return_counts=True)
                parts = pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in (one, two, place)], ["one", "two", "place"])
                parts = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *count]).astype(np.int32)), parts)
                own = rows.take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([own["doc"], own["twin"], parts], [*DOCUMENT, "parts"])

    return materialize(texts.mapInArrow(run, f"doc {kind}, twin bigint, parts array<struct<one:bigint,two:bigint,place:bigint>>"))


def first_places(found: DataFrame) -> DataFrame:
    """``(one, doc, place)``: the first place of each pair of keys."""
    each = found.select("doc", F.explode("parts").alias("part")).select("part.*", "doc")
    return materialize(each.groupBy("one", "two").agg(F.min(F.struct("doc", "place")).alias("first")).select("one", "first.*"))


def by_document(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy("doc", F.shiftright("place", PLACE_BITS).alias("twin")).agg(F.collect_list("place").alias(name))


def later_places(found: DataFrame, first: DataFrame) -> DataFrame:
    """``(doc, twin, places)``: each document's places without the first ones."""
    none = F.array().cast("array<bigint>")
    own = by_document(first, "own").select(*DOCUMENT, none.alias("places"), "own")
    both = found.select(*DOCUMENT, F.col("parts.place").alias("places"), none.alias("own")).unionByName(own)
    grouped = both.groupBy(*DOCUMENT).agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("places", "own")))
    return grouped.select(*DOCUMENT, F.array_except("places", "own").alias("places"))


def with_places(documents: DataFrame, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that may have places, with these or null, and those that have none.

    They are told apart by a bitmap of fixed size, so that texts without places aren't shuffled.
    """
    named = bitmap(places.select(F.xxhash64(*DOCUMENT).alias("value")))

    @F.arrow_udf("boolean")
    def may_have(value: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(value.to_numpy().view(WORD), named))

    own = places.toDF("of", "of_twin", "places")
    same = F.col("doc").eqNullSafe(F.col("of")) & (F.col("twin") == F.col("of_twin"))
    found = may_have(F.xxhash64(*DOCUMENT))
    return documents.where(found).join(own, same, "left").drop("of", "of_twin"), documents.where(~found)


def cut_out(documents: DataFrame) -> DataFrame:
    """``(doc, twin, begin, text)``: the bytes of each place, with the first LENGTH of every suffix."""
    kind = documents.schema["doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, (text, places) in enumerate(zip(b["text"], b["places"], strict=True)):
                data, places = (text.as_py() or "").encode("utf-8", "replace"), places.values.to_numpy()
                begins = places >> COUNT_BITS & START
                cut = [data[at : at + n + LENGTH - 1] for at, n in zip(begins.tolist(), (places & COUNT).tolist(), strict=True)]
                own = b.slice(i, 1).take(pa.array(np.zeros(len(cut), np.int64)))
                yield pa.RecordBatch.from_arrays([own["doc"], own["twin"], pa.array(begins), pa.array(cut, pa.binary())], [*DOCUMENT, "begin", "text"])

    return materialize(documents.select(*DOCUMENT, "text", "places").mapInArrow(run, f"doc {kind}, twin bigint, begin bigint, text binary"))


def repeated_places(documents: DataFrame) -> DataFrame:
    """``(doc, twin, places)``: the runs of suffixes whose first LENGTH bytes also start earlier."""
    buckets = several(documents, lambda s: s.bucket)

    def runs(s: Suffixes) -> tuple[np.ndarray, ...]:
        keep = in_bitmap(s.bucket, buckets)
        start, size = s.start[keep], s.size[keep]
        return s.bucket[keep], s.hashes(start, size + LENGTH - 1), start, size

    found = listed(documents, runs)
    first = first_places(found)
    mixed = first.groupBy("one").count().where("count > 1").select("one")
    opened = materialize(by_document(first.join(mixed, "one", "left_semi"), "places"))
    opened = cut_out(with_places(documents, opened)[0].where("places is not null"))

    def each_core(s: Suffixes) -> np.ndarray:
        own, core = s.cores()
        return core[np.isin(own, s.start) | (np.diff(core, prepend=core[:1]) != 0)]

    cores = several(opened, each_core)

    def suffixes(s: Suffixes) -> tuple[np.ndarray, ...]:
        own, core = s.cores()
        own = own[in_bitmap(core, cores)]
        return s.grams[own], s.grams[own + GRAM], own, np.ones(len(own), np.int64)

    parts = listed(opened, suffixes)
    later = later_places(found, first).unionByName(later_places(parts, first_places(parts)))
    return later.where(F.size("places") > 0).groupBy(*DOCUMENT).agg(F.flatten(F.collect_list("places")).alias("places"))


def removed(text: Column, places: Column) -> Column:
    """What is left of a text without the places: its bytes, and how many went in how many spans."""

    @F.arrow_udf("kept binary, n_removed bigint, n_spans bigint")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            rows = []
            for t, own in zip(texts, found, strict=True):
                data = (t.as_py() or "").encode("utf-8", "replace")
                out = np.zeros(0, bool)
                if own.is_valid:
                    place, edge = own.values.to_numpy(), np.zeros(len(data) + 1, np.int64)
                    start = place >> COUNT_BITS & START
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + (place & COUNT) + LENGTH - 1, -1)
                    out = np.cumsum(edge[:-1]) > 0
                    data = np.frombuffer(data, np.uint8)[~out].tobytes()
                rows.append((data, int(out.sum()), int(np.count_nonzero(np.diff(out, prepend=False) & out))))
            kept, n, spans = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()), pa.array(n, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"]
            )

    return run(text, places)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, kept, n_removed, n_spans)`` for each row.

    ``kept`` holds UTF-8 bytes, in which a cut may have parted a character.
    """
    twin = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)) % (1 << 63 - PLACE_BITS)
    documents = documents.select(F.col("doc_id").alias("doc"), twin.alias("twin"), F.lit(0).cast("bigint").alias("begin"), "text")
    found, others = with_places(documents, settle(lambda: repeated_places(documents)))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("kept")
    none = F.lit(0).cast("bigint")
    left = found.select(F.col("doc").alias("doc_id"), size, removed(F.col("text"), F.col("places")).alias("r")).select("doc_id", "n_bytes", "r.*")
    return left.unionByName(others.select(F.col("doc").alias("doc_id"), size, whole, none.alias("n_removed"), none.alias("n_spans")))
