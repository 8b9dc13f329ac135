"""Near-duplicate documents by ProbMinHash.

Two documents are linked if at least ``least`` of their five-word shingles, counted
once each, are in both (Jaccard similarity); a class holds all documents that links
connect.  Words are compared in lower case and without punctuation.

1. Documents with the same words are one text, found by a fingerprint.
2. Each text gets a signature.  Every shingle sends out arrivals at random times, each to
   a random slot; a slot keeps its first.  A shingle stops when its next arrival comes
   after the last slot's first.  All shingles weigh the same, however often a text
   repeats them, so slots agree with the probability that defines a link.
3. Signatures are cut into bands; texts that agree in a band share a bucket.
4. In each bucket every text is compared, by its shingles, with the one that meets the
   most others in all its buckets: of many edited copies, usually the original.
5. Texts that aren't linked to their centre can still be linked to each other.  They
   then differ from the centre alike, so some MinHash values of these differences bring
   them together, and each is compared with the shortest text it meets there.

Every step compares a text with a bounded number of others, never all pairs of a bucket.

A null text, and a document without an id, is alone in its class.  Texts without a
word are alike only if they are equal.  Rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.text import MULTIPLIER, WORD, mix, powers, shingles, slices, word_hashes
from procura.operators.graphs import connected_components
from procura.session import materialize

BANDS, ROWS = 32, 8
SLOTS = BANDS * ROWS
LEAST = 0.8
#: MinHash values of a text's differences from its centre.
MARKS = mix(np.arange(1, 65, dtype=WORD))
#: Up to this many ids (about 100 MB in an executor) are sent to the documents; more are
#: joined by a shuffle.
SENT_IDS = 4_000_000


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """ProbMinHash signatures, one row of ``SLOTS`` shingles for each text.

    ``hashes`` holds the shingles of all texts and ``counts`` how many each has.
    """
    texts = len(counts)
    # Distinct shingles of each text: 44 bits of the hash behind the text's number.
    keys = np.sort(np.repeat(np.arange(texts, dtype=WORD) << WORD(44), counts) | hashes >> WORD(20))
    keys = keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]
    text, shingle = (keys >> WORD(44)).astype(np.int64), keys & WORD((1 << 44) - 1)
    times, kept = np.full(texts * SLOTS, np.inf), np.zeros(texts * SLOTS, WORD)
    state, time = mix(shingle), np.zeros(len(shingle))
    while len(shingle):
        state = mix(state + WORD(MULTIPLIER))
        time = time - np.log(((state >> WORD(11)).astype(np.float64) + 0.5) * 2.0**-53)
        slot = text * SLOTS + (state & WORD(SLOTS - 1)).astype(np.int64)
        np.minimum.at(times, slot, time)
        won = time == times[slot]
        kept[slot[won]] = shingle[won]
        going = time < times.reshape(texts, SLOTS).max(1)[text]
        text, shingle, state, time = text[going], shingle[going], state[going], time[going]
    return kept.reshape(texts, SLOTS)


def describe(texts: Sequence[str | None]) -> dict[str, np.ndarray]:
    """Of each text: two fingerprint numbers, the keys of its bands, its number of words."""
    words, counts = word_hashes([t.lower() if t else t for t in texts])
    ends = np.cumsum(counts)
    place = np.arange(len(words)) - np.repeat(ends - counts, counts)
    total = np.cumsum(np.stack([mix(words + place.astype(WORD) * WORD(f)) for f in (MULTIPLIER, MULTIPLIER ^ 0xFFFF)]), 1, WORD)
    total = np.concatenate([np.zeros((2, 1), WORD), total], 1)
    prints = total[:, ends] - total[:, ends - counts]
    for i in np.flatnonzero(counts == 0):  # other characters only
        codes = np.frombuffer((texts[i] or "").encode("utf-32-le", "replace"), "<u4").astype(WORD)
        prints[:, i] = [np.sum(mix(codes + np.arange(len(codes), dtype=WORD) * WORD(f)), dtype=WORD) for f in (MULTIPLIER, 3)]
    signed = signatures(*shingles(words, counts))
    bands = mix(signed.reshape(-1, BANDS, ROWS) @ powers(MULTIPLIER, ROWS + 1)[1:] + np.arange(BANDS, dtype=WORD))
    return {"print": prints.view(np.int64), "bands": bands.view(np.int64), "words": counts}


def described(documents: DataFrame) -> DataFrame:
    """``(doc_id, print, other, bands, words)`` of documents with an id and a text."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for part in slices(b["text"]):
                d = describe(part)
                bands = pa.FixedSizeListArray.from_arrays(pa.array(d["bands"].ravel()), BANDS).cast(pa.list_(pa.int64()))
                columns = [b["doc_id"].slice(at, len(part)), *map(pa.array, d["print"]), bands, pa.array(d["words"])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "other", "bands", "words"])
                at += len(part)

    known = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return known.mapInArrow(run, f"doc_id {kind}, print bigint, other bigint, bands array<bigint>, words bigint")


def shingle_set(text: str) -> np.ndarray:
    return np.unique(shingles(*word_hashes([text.lower()]))[0])


def differences(one: Column, other: Column) -> Column:
    """Of two text columns: how similar they are, the other's number of shingles, and MinHash
    values of the shingles that only one of them has."""

    @F.arrow_udf("similarity double, size bigint, marks array<bigint>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        text, own = None, np.empty(0, WORD)
        for left, right in batches:
            out = []
            for a, b in zip(left, right, strict=True):
                if a.as_py() != text:  # rows of one centre come together
                    text = a.as_py()
                    own = shingle_set(text)
                found = shingle_set(b.as_py())
                only = np.setxor1d(found, own, assume_unique=True)
                parts = np.array_split(only, len(only) // 4096 + 1)  # long texts have many differences
                marks = np.min([mix(part[:, None] ^ MARKS).min(0) for part in parts], 0).view(np.int64) if len(only) else []
                union = (len(found) + len(own) + len(only)) // 2
                out.append({"similarity": 1 - len(only) / max(union, 1), "size": len(found), "marks": marks})
            yield pa.array(out, pa.struct([("similarity", pa.float64()), ("size", pa.int64()), ("marks", pa.list_(pa.int64()))]))

    return run(one, other)


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(src, dst)`` with their ``differences``."""
    both = pairs.join(texts.toDF("dst", "dst_text"), "dst").join(texts.toDF("src", "src_text"), "src")
    return materialize(both.select("src", "dst", differences(F.col("src_text"), F.col("dst_text")).alias("d")).select("src", "dst", "d.*"))


def link_classes(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``(node, label)`` for all texts that are linked to another; ``pairs`` holds each text
    with its centres."""
    linked = F.col("similarity") >= least
    compared = compare(pairs, texts)
    links = compared.where(linked).select("src", "dst")
    classes = connected_components(links)

    # Only centres that some text isn't linked to leave anything open.
    open_ = compared.join(compared.where(~linked).select("src").distinct(), "src", "left_semi")
    own = F.coalesce("label", "dst").alias("own")
    meeting = ["src", "pos", "col"]
    marked = open_.join(classes, F.col("dst") == F.col("node"), "left").select("src", "dst", own, "size", F.posexplode("marks"))
    marked = marked.repartition(*meeting)  # a centre may have a third of all texts
    mixed = (
        marked.groupBy(meeting).agg(F.min("own").alias("low"), F.max("own").alias("high"), F.min(F.struct("size", "dst", "own")).alias("first"))
        .where("low < high").select(*meeting, "first")
    )
    more = marked.join(mixed, meeting).where(F.col("own") != F.col("first.own")).select(F.col("first.dst").alias("src"), "dst").distinct()
    found = compare(more, texts).where(linked).select("src", "dst")
    return classes if found.isEmpty() else connected_components(links.unionByName(found))


def duplicate_classes(documents: DataFrame, least: float = LEAST) -> DataFrame:
    """``(doc_id, class_id)`` for each row; ``class_id`` is the smallest id of the class."""
    rows = materialize(described(documents))
    texts = rows.groupBy("print", "other").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.max("words").alias("words"))
    texts = materialize(texts)

    # Buckets of two texts or more, who is in them, and who meets the most others.
    banded = texts.where("words > 0").select("id", F.explode("bands").alias("bucket"))
    members = materialize(banded.join(banded.groupBy("bucket").count().where("count > 1"), "bucket"))
    company = members.groupBy("id").agg(F.sum("count").alias("company"))
    centres = members.join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", "id"))["id"].alias("src"))
    pairs = members.join(centres, "bucket").where("id != src").select("src", F.col("id").alias("dst")).distinct()

    # The texts of those documents only, each once.
    wanted = materialize(company.select("id"))
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    shown = documents.select(F.col("doc_id").alias("id"), "text").where(F.col("text").isNotNull())
    shown = materialize(shown.join(wanted, "id", "left_semi"))
    classes = link_classes(materialize(pairs), shown, least)

    found = texts.join(classes, F.col("id") == F.col("node"), "left").select("print", "other", F.coalesce("label", "id").alias("class_id"))
    known = rows.select("doc_id", "print", "other").join(found, ["print", "other"]).select("doc_id", "class_id")
    alone = documents.where(F.col("doc_id").isNull() | F.col("text").isNull()).select("doc_id", F.col("doc_id").alias("class_id"))
    return known.unionByName(alone)


def without_duplicates(documents: DataFrame, least: float = LEAST) -> DataFrame:
    """The first document of each class, with all its columns.

    Of rows that share an id one stays; rows without an id all stay.
    """
    first = duplicate_classes(documents, least).where("doc_id = class_id").select("doc_id").distinct()
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where(F.col("doc_id").isNull())).select(documents.columns)
