"""Vectorised hashing of words, shingles and character n-grams.

Every function works on a list of texts at once with numpy, in blocks of fixed
size, so that memory stays bounded for texts of any length.  Hashes depend only
on the text, never on the process or on neighbouring texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes and code points that are worked on at once; the second fits a core's own cache.
BLOCK, NEAR = 1 << 20, 1 << 15
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
WORD = np.uint64

#: Bytes that end a word: all of ASCII but digits and letters, and ASCII white space.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
WHITE_SPACE = np.array([b in b" \t\n\v\f\r" for b in range(256)])


def slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[list[str | None]]:
    """The texts in lists of about ``size`` bytes; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start).to_pylist()
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> WORD(32))) * WORD(0xD6E8FEB86659FD93)
    x = (x ^ (x >> WORD(32))) * WORD(0xD6E8FEB86659FD93)
    return x ^ (x >> WORD(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, WORD)
    out[0] = 1
    return np.cumprod(out, dtype=WORD)


TABLES = powers(MULTIPLIER, BLOCK), powers(INVERSE, BLOCK)


def word_hashes(texts: Sequence[str | None], ends_word: np.ndarray = PUNCTUATION) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words of each text (null: none).

    Words are runs of bytes that ``ends_word`` does not mark.  A word's hash is a
    difference of prefix sums of a polynomial over the bytes.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    found, begins, at = [np.empty(0, WORD)], [np.empty(0, np.int64)], 0
    while at < len(data):
        size = BLOCK
        while True:  # a block ends after a separator; a longer word takes a longer block
            block = data[at : at + size]
            apart = ends_word[block]
            if at + size >= len(data) or (last := int(apart[::-1].argmax())) or apart[-1]:
                break
            size *= 2
        if at + size < len(data):
            block, apart = block[: len(block) - last], apart[: len(apart) - last]
        up, down = TABLES if len(block) <= BLOCK else (powers(MULTIPLIER, len(block)), powers(INVERSE, len(block)))
        total = np.cumsum((block.astype(WORD) + WORD(1)) * up[: len(block)], dtype=WORD)
        edge = np.flatnonzero(np.diff(apart, prepend=True, append=True))
        start, end = edge[::2], edge[1::2]
        sums = total[end - 1] - np.where(start > 0, total[start - 1], WORD(0))
        found.append(mix(sums * down[start]))
        begins.append(start + at)
        at += len(block)
    bounds = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return np.concatenate(found), np.diff(np.searchsorted(np.concatenate(begins), bounds))


def shingles(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A text of fewer words has one shingle of all its words; one without words
    has none.
    """
    padded = np.concatenate([words, np.zeros(size - 1, WORD)])
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))  # words from here to the text's end
    first = np.zeros(len(words), bool)
    first[(ends - counts)[counts > 0]] = True
    total = np.zeros(len(words), WORD)
    for k, factor in enumerate(powers(MULTIPLIER, size + 1)[1:]):
        total += np.where(left > k, padded[k : k + len(words)], WORD(0)) * factor
    return mix(total[(left >= size) | first]), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)


def character_ngrams(codes: np.ndarray, sizes: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, a 64-bit hash of the n-gram starting at every code point
    that the longest size still fits after."""
    n = len(codes) - max(sizes) + 1
    wide, total = codes.astype(WORD), np.zeros(max(n, 0), WORD)
    for k, factor in enumerate(powers(INVERSE, max(sizes) + 1)[1:], 1):
        total = total + wide[k - 1 : k - 1 + len(total)] * factor
        if k in sizes:
            yield k, (total + WORD(k)) * WORD(MULTIPLIER)


def code_points(text: str | None, longest: int) -> np.ndarray:
    """The text's code points between a space and ``longest`` zeros."""
    return np.frombuffer(f" {text or ''} {chr(0) * longest}".encode("utf-32-le", "replace"), "<u4")


def character_blocks(texts: Sequence[str | None], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The code points of all texts in blocks, each with the starts of its texts.

    Yields ``(codes, edges)``: text ``i`` holds the positions from ``edges[i]`` to
    ``edges[i + 1] - longest``; behind them come ``longest`` zeros, so that no
    n-gram that starts in a text reaches into the next.
    """
    codes = np.concatenate([np.empty(0, "<u4"), *(code_points(t, longest) for t in texts)])
    edges = np.cumsum([0, *(len(t or "") + 2 + longest for t in texts)])
    for at in range(0, len(codes) - longest, NEAR):
        yield codes[at : at + NEAR + longest - 1], edges - at


def owners(positions: np.ndarray, edges: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the positions lie in a text, and in which."""
    text = np.searchsorted(edges, positions, "right") - 1
    return positions < edges[text + 1] - longest, text
