"""Token counts under a unigram piece vocabulary.

A text's tokens are the likeliest split of each of its words into pieces.  The
forward scores of a word depend only on what lies before, so words are put in a trie
and each shared beginning is scored once: in sorted order a word starts from the
scores of the letters that it shares with the one before it.

Characters that no piece covers count as their UTF-8 bytes.  White space between
words isn't counted; null and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from math import inf, log
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.llm.text import slices

START = "▁"
#: Words that a worker process keeps with their counts; others are counted again.
KEPT_WORDS = 500_000


def load_pieces(model: bytes) -> dict[str, float]:
    """Pieces of a SentencePiece model with their log-probabilities.

    The model orders its pieces from the most to the least useful; by Zipf's law a
    piece's probability is taken to fall with its rank.
    """
    import sentencepiece

    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    usual = [i for i in range(known.vocab_size()) if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i))]
    usual.sort(key=lambda i: -known.get_score(i))
    total = log(sum(1 / (rank + 3) for rank in range(len(usual))))
    return {known.id_to_piece(i): -log(rank + 3) - total for rank, i in enumerate(usual)}


class WordCounts:
    """Counts the pieces of words, and keeps the counts of words seen before."""

    def __init__(self, pieces: dict[str, float]) -> None:
        #: Every beginning of a piece, with the piece's score if it is a whole one.
        self.table = {p[:end]: -inf for p in pieces for end in range(1, len(p))} | pieces
        self.byte = min(pieces.values(), default=0.0) - log(256)
        self.known: dict[str, int] = {}

    def split(self, words: Iterable[str]) -> dict[str, int]:
        """The number of pieces in the likeliest split of each distinct word; of equally
        likely splits, the one with fewer pieces."""
        table, found = self.table, {}
        # By length of the beginning: the score and the size of its best split, and where pieces
        # may have started that go on beyond it.
        scores, sizes, open_, before = [0.0], [0], [()], ""
        for word in sorted({START + w for w in words}):
            shared = len(commonprefix((before, word)))
            del scores[shared + 1 :], sizes[shared + 1 :], open_[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best, size, going = -inf, 0, []
                for start in (*open_[-1], end - 1):
                    own = table.get(word[start:end])
                    if own is not None:
                        going.append(start)
                        own += scores[start]
                        if own > best or own == best and sizes[start] < size - 1:
                            best, size = own, sizes[start] + 1
                if best == -inf:
                    size = len(word[end - 1].encode("utf-8", "replace"))
                    best, size = scores[-1] + self.byte * size, sizes[-1] + size
                scores.append(best)
                sizes.append(size)
                open_.append(going)
            found[word[1:]] = sizes[-1]
            before = word
        return found

    def count(self, texts: Sequence[str | None]) -> list[tuple[int, int]]:
        """The words and the pieces of each text."""
        split = [(t or "").split() for t in texts]
        counts = self.split(set().union(*split).difference(self.known))
        if len(self.known) + len(counts) <= KEPT_WORDS:
            self.known |= counts
            counts = self.known
        else:
            counts = self.known | counts
        return [(len(words), sum(map(counts.__getitem__, words))) for words in split]


@lru_cache(1)
def word_counts(model: bytes) -> WordCounts:
    """One for each worker process, so that later tasks find the words of earlier ones."""
    return WordCounts(load_pieces(model))


def token_counts(text: Column, model: bytes) -> Column:
    """A struct of ``n_words`` and ``n_tokens`` for a text column.

    ``model`` is the content of a SentencePiece model file.
    """

    @F.arrow_udf("n_words bigint, n_tokens bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = word_counts(model)
        for texts in batches:
            rows = [row for part in slices(texts) for row in counts.count(part)]
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], ["n_words", "n_tokens"])

    return count(text)
