"""Finds phrases whose words belong together, by language, with stripes.

A stripe belongs to a phrase of up to three words and counts the words that follow it: an
element is the frequency of the phrase with its next word.  The stripe of no words counts
single words.

Only phrases with ``LEAST`` occurrences or more matter, and every part of such a phrase has as
many.  So phrases of two words are counted first; of three, only those whose parts were
frequent; then of four.  What is frequent is passed on as a bitmap of fixed size: a bit set by
chance adds a rare phrase to the stripes, whose exact counts then leave it out.

Words and phrases are 64-bit hashes until the best phrases are known; only their words are then
looked up in the texts.  A phrase's hash follows from that of the phrase before its last word
and that word, so the stripes tell which words a frequent phrase has.  Counts travel as arrays,
one for each part of the range of hashes, which takes a fraction of the space of single rows.

Words are runs of other characters than space and tab, in lower case (A-Z only); phrases don't
cross ``.,;:!?`` and line breaks.  Null texts have no words; a null language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.decontamination import bitmap, in_bitmap
from procura.llm.text import BLOCK, INVERSE, MULTIPLIER, TABLES, WORD, mix, powers, slices
from procura.session import materialize

LONGEST = 4
LEAST = 30
#: A longer phrase with this share of a phrase's occurrences (in percent) stands for it.
SUBSUMES = 80
FIRST = 2000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CUTS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
APART = CUTS | np.isin(np.arange(256), list(b" \t"))
#: Hashes are dealt by their first bits; those of stripes by fewer, as each length has its own parts.
PART_BITS, STRIPE_BITS = 10, 8
#: So many phrases are ranked within each of a language's groups before its best ones are.
GROUPS = 64


class Words:
    """The words of several texts: where they are, and hashes of the phrases that start there."""

    def __init__(self, texts: list[str | None], languages: list[str]):
        parts = [(t or "").encode("utf-8", "replace") for t in texts]
        self.data = LOWER[np.frombuffer(b"\n".join([*parts, b""]), np.uint8)]
        cuts = np.flatnonzero(CUTS[self.data]) + 1
        found, at, pieces = [], 0, 0
        while at < len(self.data):  # in blocks that end with a piece
            stop = cuts[max(np.searchsorted(cuts, at + BLOCK, "right") - 1, np.searchsorted(cuts, at, "right"))]
            start, end, piece, words = self._block(self.data[at:stop])
            found.append((start + at, end + at, piece + pieces, words))
            at, pieces = stop, pieces + stop - at
        self.start, self.end, self.piece, self.words = (np.concatenate(x) for x in zip(*found, strict=True))
        self.text = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), self.start, "right")
        salts = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in set(languages)}
        self.salt = np.array([salts[x] for x in languages], WORD)[self.text]

    @staticmethod
    def _block(data: np.ndarray) -> tuple[np.ndarray, ...]:
        up, down = TABLES if len(data) <= BLOCK else (powers(MULTIPLIER, len(data)), powers(INVERSE, len(data)))
        total = np.concatenate([np.zeros(1, WORD), np.cumsum((data.astype(WORD) + WORD(1)) * up[: len(data)], dtype=WORD)])
        edge = np.flatnonzero(np.diff(APART[data], prepend=True, append=True))
        start, end = edge[::2], edge[1::2]
        return start, end, np.cumsum(CUTS[data])[start], mix((total[end] - total[start]) * down[start])

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the ``size`` words from each word on, and whether there are as many in its piece."""
        n = len(self.words)
        total, there = self.salt.copy(), np.zeros(n, bool)
        for k in range(size):
            total = total << WORD(1) | total >> WORD(63)
            total[: max(n - k, 0)] ^= self.words[k:]
        if n >= size:
            there[: n - size + 1] = self.piece[size - 1 :] == self.piece[: n - size + 1]
        return total, there

    def strings(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The texts from one word to another, with single spaces."""
        start, size = self.start[first], self.end[last] - self.start[first]
        offsets = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
        found = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        return pc.replace_substring_regex(found, "[ \t]+", " ").cast(pa.string())


def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    for b in batches:
        done = 0
        for part in slices(b["text"]):
            languages = b["lang"].slice(done, len(part))
            done += len(part)
            found = Words(part, languages.to_pylist())
            if len(found.words):
                yield found, languages


def with_word(phrase: Column, word: Column) -> Column:
    """The hash of a phrase with one more word, as ``Words.phrases`` has it."""
    return F.shiftleft(phrase, 1).bitwiseOR(F.shiftrightunsigned(phrase, 63)).bitwiseXOR(word)


def in_parts(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each part, with arrays of its values; ``part`` ascends."""
    part, start = np.unique(part, return_index=True)
    offsets = pa.array(np.append(start, len(next(iter(columns.values())))).astype(np.int32))
    return pa.RecordBatch.from_pydict({"part": part.astype(np.int32)} | {c: pa.ListArray.from_arrays(offsets, pa.array(v)) for c, v in columns.items()})


def summed(parts: DataFrame, *keys: str) -> DataFrame:
    """``(part, *keys, n)``: the sums of ``n`` over what ``in_parts`` made."""
    first, *others = keys
    each = parts.repartition("part").select("part", *others, "n", F.posexplode(first).alias("at", first))
    return each.select("part", first, *[F.col(c)[F.col("at")].alias(c) for c in (*others, "n")]).groupBy("part", *keys).agg(F.sum("n").alias("n"))


def frequent(texts: DataFrame, size: int, known: np.ndarray | None, least: int) -> np.ndarray:
    """A bitmap of the frequent phrases of ``size`` words, given that of their parts; that of pairs
    holds single words, too.  Hashes are cut to the bits that a part and an integer hold."""
    rest = 64 - PART_BITS - 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in words_of(batches):
            value, there = words.phrases(size)
            if known is None:
                value = np.concatenate([value[there], words.phrases(1)[0]])
            else:
                part = in_bitmap(words.phrases(size - 1)[0], known)
                part[:-1] &= part[1:]
                value = value[there & part]
            value, n = np.unique(value >> WORD(rest), return_counts=True)
            yield in_parts(value >> WORD(32), value=value.astype(np.uint32).view(np.int32), n=n.astype(np.int32))

    counted = summed(texts.mapInArrow(run, "part int, value array<int>, n array<int>"), "value")
    value = F.shiftleft(F.col("part").cast("bigint"), 64 - PART_BITS).bitwiseOR(F.shiftleft(F.col("value").cast("bigint").bitwiseAND(0xFFFFFFFF), rest))
    return bitmap(counted.where(F.col("n") >= least).select(value.alias("value")))


def stripes(texts: DataFrame, least: int = LEAST) -> DataFrame:
    """``(size, before, word, n)``: the elements of all stripes with ``least`` occurrences or more.

    ``before`` is the hash of a phrase, ``word`` that of its next word and ``size`` the length of
    both together.
    """
    known: list[np.ndarray] = []
    for size in range(2, LONGEST + 1):
        known.append(frequent(texts, size, known[-1] if known else None, least))
    known = [known[0], *known]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in words_of(batches):
            before, own = words.salt, np.ones(len(words.words), bool)
            for size in range(1, LONGEST + 1):
                phrase, there = words.phrases(size)
                if size > 1:
                    own[:-1] &= own[1:]
                own &= there & in_bitmap(phrase, known[size - 1])
                at = np.flatnonzero(own)
                value, first, n = np.unique(phrase[at], return_index=True, return_counts=True)
                first = at[first]
                part = value >> WORD(64 - STRIPE_BITS) | WORD(size << STRIPE_BITS)
                yield in_parts(part, before=before[first].view(np.int64), word=words.words[first + size - 1].view(np.int64), n=n.astype(np.int32))
                before = phrase

    elements = texts.mapInArrow(run, "part int, before array<bigint>, word array<bigint>, n array<int>")
    found = summed(elements, "before", "word").where(F.col("n") >= least)
    return materialize(found.select(F.shiftright("part", STRIPE_BITS).alias("size"), "before", "word", "n"))


def frequent_phrases(elements: DataFrame) -> DataFrame:
    """``(language, phrase, a)``: all frequent phrases as arrays of hashed words, with their frequency."""
    key = with_word(F.col("before"), F.col("word")).alias("key")
    found = [elements.where("size = 1").select(F.col("before").alias("language"), F.array("word").alias("phrase"), F.col("n").alias("a"), key)]
    for size in range(2, LONGEST + 1):
        shorter = found[-1].select("language", "phrase", F.col("key").alias("before"))
        longer = elements.where(F.col("size") == size).join(shorter, "before")
        found.append(materialize(longer.select("language", F.array_append("phrase", F.col("word")).alias("phrase"), F.col("n").alias("a"), key)))
    return reduce(DataFrame.unionByName, found).drop("key")


def spelled(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(language, lang, word, spelling, n)``: how the hashed words ``wanted`` are spelled.

    The row of the null word has the number of all words of a language.
    """
    known = bitmap(wanted.select(F.col("word").alias("value")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, languages in words_of(batches):
            at = np.flatnonzero(in_bitmap(words.words, known))
            at = at[np.unique(words.phrases(1)[0][at], return_index=True)[1]]
            _, first, n = np.unique(words.salt, return_index=True, return_counts=True)
            for i, word, spelling, count in (
                (at, pa.array(words.words[at].view(np.int64)), words.strings(at, at), np.zeros(len(at), np.int64)),
                (first, pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.string()), n),
            ):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.salt[i].view(np.int64)), languages.take(pa.array(words.text[i])), word, spelling, pa.array(count)], ["language", "lang", "word", "spelling", "n"]
                )

    each = texts.mapInArrow(run, "language bigint, lang string, word bigint, spelling string, n bigint")
    return materialize(each.groupBy("language", "lang", "word", "spelling").agg(F.sum("n").alias("n")))


def phrases(documents: DataFrame, least: int = LEAST, first: int = FIRST) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``first`` phrases.

    ``a`` is a phrase's frequency, ``l`` and ``r`` those of the two parts that belong together
    least, ``n`` the language's number of words.  The score is 2,000,000 a / (l + r), rounded down.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = frequent_phrases(stripes(texts, least))
    length = F.size("phrase")
    found = parts.where(length > 1)

    # The most frequent phrase with one more word behind or before.
    shorter = F.array(F.slice("phrase", 1, length - 1), F.slice("phrase", 2, length - 1))
    longer = found.select("language", F.explode(shorter).alias("phrase"), F.col("a").alias("more"))
    longer = longer.groupBy("language", "phrase").agg(F.max("more").alias("more"))
    wide = "decimal(20,0)"
    kept = found.join(longer, ["language", "phrase"], "left").where(F.coalesce(F.col("more").cast(wide) * 100 < F.col("a").cast(wide) * SUBSUMES, F.lit(True)))

    cuts = kept.select("language", "phrase", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
    cuts = cuts.select("*", F.slice("phrase", 1, F.col("cut")).alias("left"), F.slice("phrase", F.col("cut") + 1, length - F.col("cut")).alias("right"))
    cuts = cuts.join(parts.toDF("language", "left", "l"), ["language", "left"]).join(parts.toDF("language", "right", "r"), ["language", "right"])
    score = F.expr(f"cast(a as {wide}) * 2000000 div (cast(l as {wide}) + r)").alias("score")
    scored = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("worst")).select("language", "phrase", "a", "worst.*")

    # Ties are settled by spelling, so all phrases that tie for the last place stay for now.
    best = scored.withColumn("group", F.pmod(F.hash("phrase"), F.lit(GROUPS)))
    for keys in (["language", "group"], ["language"]):
        best = best.withColumn("place", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a")))).where(F.col("place") <= first)
    best = materialize(best.drop("group", "place", "cut"))
    each = best.select("language", "phrase", F.posexplode("phrase").alias("at", "word"))
    words = spelled(texts, each)
    spelling = F.array_join(F.sort_array(F.collect_list(F.struct("at", "spelling"))).getField("spelling"), " ")
    named = each.join(words.drop("n"), ["language", "word"]).groupBy("language", "lang", "phrase").agg(spelling.alias("spelling"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "spelling")
    ranked = best.join(named, ["language", "phrase"]).withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= first)
    total = words.where("word is null").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", F.col("spelling").alias("phrase"), "a", "l", "r", "n", "score")
