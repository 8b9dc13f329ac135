"""Packs tokenized documents into training sequences of one length.

Each document is cut into whole sequences and a rest.  Rests are packed by minimum
bin slack: a sequence takes the longest rest that is left, then the set of further
rests that fills it best.  A subset-sum table finds that set: bit ``n`` of a number
says whether some rests add up to ``n`` tokens, and one shift adds a rest to all sums
at once; going back through the tables gives the rests.

Every task packs the documents it reads, so no text or token moves between tasks; a
task leaves one sequence or so with padding.  A null or empty text is its end token
alone.
"""

from __future__ import annotations

import struct
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from procura.llm.text import slices

PIECES = "doc_id {id}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
#: Words that a worker process keeps; each takes about 200 bytes.
KEPT_WORDS = 500_000
#: How the tokenizer file splits a word before it looks for tokens.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Marks of special tokens, and characters on which Python and the tokenizer disagree whether they are white space.
UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """The packed token ids of words.

    The tokenizer drops white space and never joins words, so a text's ids are those
    of its words; each word is encoded once and kept, up to ``KEPT_WORDS``.
    """

    def __init__(self, tokenizer: str, end: int) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.end = Tokenizer.from_str(tokenizer), pack_ids([end])
        self.visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            shown = part if part.isascii() and part.isprintable() else self.visible.pre_tokenize_str(part)[0][0]
            ids = pack_ids([t.id for t in self.tokenizer.model.tokenize(shown)])
            if len(self.parts) < KEPT_WORDS:
                self.parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        lower = word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        ids = self.part(lower) if lower.isalpha() else b"".join(map(self.part, SPLIT.findall(lower)))
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text and the end token, as little-endian 32-bit numbers."""
        text = text or ""
        if any(mark in text for mark in UNUSUAL):
            return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids) + self.end
        return b"".join([*map(self.__getitem__, text.split()), self.end])


@lru_cache(1)
def word_tokens(tokenizer: str, end: int) -> WordTokens:
    """One for each worker process, so that later tasks find the words of earlier ones."""
    return WordTokens(tokenizer, end)


def fill(lengths: Iterable[tuple[int, int]], room: int) -> dict[int, int]:
    """How many of each length, given as ``(length, count)``, add up closest to
    ``room`` without passing it."""
    sums, every, steps = 1, (1 << room + 1) - 1, []
    for length, count in lengths:
        for _ in range(min(count, room // length)):
            steps.append((length, sums))
            sums |= sums << length & every
            if sums >> room:
                break
        if sums >> room:
            break
    taken: dict[int, int] = defaultdict(int)
    total = sums.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += 1
            total -= length
    return taken


def pack_rests(lengths: list[int], size: int) -> Iterator[list[int]]:
    """Positions in ``lengths`` that share a sequence, until all are packed."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for i, length in enumerate(lengths):
        waiting[length].append(i)
    order = sorted(waiting, reverse=True)
    while order:
        longest = order[0]
        chosen = [waiting[longest].pop()]
        taken = fill(((n, len(waiting[n])) for n in order if waiting[n] and n <= size - longest), size - longest)
        for length, count in taken.items():
            chosen += [waiting[length].pop() for _ in range(count)]
        order = [n for n in order if waiting[n]] if not all(waiting[n] for n in {longest, *taken}) else order
        yield chosen


def pack(documents: DataFrame, tokenizer: str, size: int = 2048, end: int = 1) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``size`` tokens.

    ``tokenizer`` is the text of a tokenizer file whose pieces never cross white space.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rests = word_tokens(tokenizer, end), []
        task = TaskContext.get()
        sequence = (task.partitionId() if task else 0) << 32
        id_type = pa.null()

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            ids, *numbers = zip(*rows, strict=True)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *(pa.array(n, pa.int64()) for n in numbers)], names)

        for b in batches:
            id_type, at = b.schema.field("doc_id").type, 0
            for part in slices(b["text"]):
                whole = []
                for doc_id, text in zip(b["doc_id"].slice(at, len(part)).to_pylist(), part, strict=True):
                    ids = words.encode(text)
                    n = len(ids) // 4
                    for start in range(0, n, size):
                        piece = ids[4 * start : 4 * (start + size)]
                        row = (doc_id, start, len(piece) // 4, zlib.crc32(piece), n)
                        if len(piece) == 4 * size:
                            whole.append((*row, sequence, 0))
                            sequence += 1
                        else:
                            rests.append(row)
                at += len(part)
                if whole:
                    yield batch(whole)
        packed = []
        for chosen in pack_rests([r[2] for r in rests], size):
            offset = 0
            for i in chosen:
                packed.append((*rests[i], sequence, offset))
                offset += rests[i][2]
            sequence += 1
        if packed:
            yield batch(packed)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES.format(id=kind))
