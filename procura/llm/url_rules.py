"""URL rules with wildcards, matched all at once by a bit-parallel automaton.

All patterns are packed into one row of bits, spread over as many 64-bit words as
they need: a bit for each character of each pattern.  One shift, AND and OR per
character of a URL moves every pattern on by that character (Shift-And); a wildcard
is a bit that stays set.

Patterns are held against a canonical form: a dot, the host in lower case, then the
path, without query and fragment.  ``*`` stands for any characters but ``/``, ``**``
for any at all.  A URL that is null or has no ``://`` has an empty host and path.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm import unwanted_hosts

WORD = np.uint64
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``name`` is reported; ``pattern`` is matched against canonical URLs."""

    name: str
    pattern: str
    verdict: str


def site_rule(name: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains, and for paths that start alike,
    written like ``example.org/news/``."""
    return Rule(name, f"*.{name}**", verdict)


def word_rules(word: str, verdict: str) -> list[Rule]:
    """Rules for hosts that have the word between dots and hyphens, or at their end."""
    inside = [f"*{before}{word}{after}**" for before in ".-" for after in ".-"]
    return [Rule(word, pattern, verdict) for pattern in [*inside, f"*.{word}", f"*.{word}/**", f"*.{word}:**"]]


def listed(lists: Mapping[str, str]) -> list[str]:
    return [word for words in lists.values() for word in words.split()]


#: Hosts named after what unwanted sites offer.  The first wildcard ends at the host's end.
UNWANTED = (
    *(Rule(stem, f"*{stem}**", "block") for stem in listed(unwanted_hosts.STEMS)),
    *(rule for word in listed(unwanted_hosts.WORDS) for rule in word_rules(word, "block")),
    *(Rule(name, f"*{name}**", "allow") for name in unwanted_hosts.HARMLESS.split()),
)


@dataclass
class Automaton:
    """``matches`` simulates all patterns over many URLs, one character at a time."""

    patterns: Sequence[str]
    steps: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Bit 0 of each pattern is its start; it is set before the first character only.
        symbols: list[str | None] = []
        starts, ends, stays, near = [], [], [], []
        for pattern in self.patterns:
            starts.append(len(symbols))
            symbols.append(None)
            at = 0
            while at < len(pattern):
                if pattern.startswith("*", at):
                    far = pattern.startswith("**", at)
                    (stays if far else near).append(len(symbols) - 1)
                    at += 1 + far
                else:
                    symbols.append(pattern[at])
                    at += 1
            ends.append(len(symbols) - 1)
        self.words = -(-max(len(symbols), 1) // 64)
        self.ends, self.first = np.array(ends, np.int64), self.mask(starts)
        self.stays, self.near = self.mask(stays), self.mask(near)
        for c in {s for s in symbols if s}:
            self.steps[ord(c)] = self.mask([i for i, s in enumerate(symbols) if s == c])

    def mask(self, bits: Sequence[int]) -> np.ndarray:
        out = np.zeros(self.words, WORD)
        for bit in bits:
            out[bit // 64] |= WORD(1 << bit % 64)
        return out

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Whether each text (row) matches each pattern (column) as a whole."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order], np.int64)
        codes = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le", "replace"), "<u4")
        letters = np.array(sorted(self.steps), np.int64)
        table = np.stack([*(self.steps[c] for c in letters), np.zeros(self.words, WORD)])
        starts, state = np.cumsum(sizes) - sizes, np.tile(self.first, (len(texts), 1))
        for at in range(sizes[0] if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -at, "left"))  # the longer texts come first
            c = codes[starts[:live] + at]
            place = np.searchsorted(letters, c)
            known = letters[np.minimum(place, len(letters) - 1)] == c if len(letters) else np.zeros(live, bool)
            now = state[:live]
            moved = now << WORD(1)
            moved[:, 1:] |= now[:, :-1] >> WORD(63)
            staying = np.where((c == ord("/"))[:, None], self.stays, self.stays | self.near)
            state[:live] = moved & table[np.where(known, place, len(letters))] | now & staying
        found = np.zeros((len(texts), len(self.patterns)), bool)
        found[order] = state[:, self.ends // 64] >> (self.ends % 64).astype(WORD) & WORD(1) > 0
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z in lower case, and the path up to a query or fragment."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def judge(pages: DataFrame, rules: Sequence[Rule], others: Sequence[Rule] = UNWANTED) -> DataFrame:
    """``(page_id, host, path, rule, other_rule, verdict)`` for each page.

    Of the ``rules`` that fit, the one with the longest name decides (then the first in
    order).  Where none fits, any of ``others`` that fits blocks or allows, again the
    longest; with none of either, a page is allowed.
    """
    every = sorted(rules, key=lambda r: -len(r.name)) + sorted(others, key=lambda r: -len(r.name))

    @F.arrow_udf("int")
    def first_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton([r.pattern for r in every])
        for urls in batches:
            found = automaton.matches(urls.to_pylist())
            yield pa.array(np.where(found.any(1), found.argmax(1), -1).astype(np.int32) if every else np.full(len(urls), -1, np.int32))

    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = split.withColumn("match", first_match(F.concat(F.lit("."), "host", "path")))
    names = F.array(*[F.lit(r.name) for r in every]).cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in every]).cast("array<string>")
    at = F.col("match")
    return found.select(
        "page_id",
        "host",
        "path",
        F.when((at >= 0) & (at < len(rules)), F.get(names, at)).alias("rule"),
        F.when(at >= len(rules), F.get(names, at)).alias("other_rule"),
        F.coalesce(F.when(at >= 0, F.get(verdicts, at)), F.lit("allow")).alias("verdict"),
    )
