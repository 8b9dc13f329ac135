"""Finds secrets in texts, and masks them.

Three kinds have a fixed form: ``assign`` (a value assigned to a name such as
``password``), ``access`` (access key ids) and ``hex`` (long hexadecimal runs).
The fourth, ``guess``, is a value in the context of a credential whatever its
form, if it would take long to guess: ``guess_cost`` splits it into words, dates,
repeats, keyboard walks and single characters so that trying such a split costs
least.  Placeholders such as ``changeme`` or ``xxxxxxxx`` are cheap and so left out; with a
``Dictionary`` of usual words, so is prose such as ``token: expired``.

A null or empty text has no secrets.  Spans count code points, from 0, and exclude
their end.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.llm.text import slices

KINDS = ("assign", "access", "hex", "guess")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,cost:double>>"

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")

#: What stands before a credential, and the value after it.
CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private)[_-]?key|credentials?|authorization)"""
    r"""["']?[ \t]*[:=]>?[ \t]*(?:(?i:basic|bearer)[ \t]+)?["'`]?([^\s"'`<>,;]{6,})""",
    re.A,
)
CONTEXT_NAMES = ("pass", "pwd", "secret", "token", "key", "credential", "authorization")

#: Words that people choose or that stand in for a value, most usual first.
WORDS = """
password admin test user secret token example changeme welcome letmein login root pass key
your here value insert replace with enter sample dummy default temp guest demo public private
love money master monkey dragon sunshine princess football baseball shadow superman batman
summer winter spring autumn hello world qwerty iloveyou trustno server system service account
database access api auth client code data my the this that is not none null true false
string number hidden required optional
""".split()
#: Keys and characters that follow one another.
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in ROWS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")

#: Each further part multiplies the guesses by ten.
PART = 1.0


class Dictionary:
    """What it takes to guess a word: the decimal logarithm of its place in a list.

    ``WORDS`` come first, then ``more``, most usual first.  Of these only words of five letters
    and more count, as random values contain many shorter ones.
    """

    def __init__(self, more: Iterable[str] = ()):
        listed = dict.fromkeys([*WORDS, *(w for w in map(str.lower, more) if len(w) >= 5 and w.isalpha())])
        self.costs = {word: log10(place + 2) for place, word in enumerate(listed)}
        self.longest = max(map(len, listed))

    @classmethod
    def from_tokenizer(cls, text: str) -> Dictionary:
        """The whole words of a tokenizer file whose pieces mark the ends of words.

        Its pieces stand in the order in which they were merged, most frequent first.
        """
        model = json.loads(text)["model"]
        end = model["end_of_word_suffix"]
        return cls(piece.removesuffix(end) for piece in sorted(model["vocab"], key=model["vocab"].get) if piece.endswith(end))


FEW_WORDS = Dictionary()


def guess_cost(value: str, words: Dictionary = FEW_WORDS) -> float:
    """The decimal logarithm of the guesses that the value's cheapest split takes."""
    lower, n = value.lower(), len(value)
    if len(lower) != n:
        lower = value
    best, brute = [0.0] + [float("inf")] * n, [float("inf")] * (n + 1)
    dates: dict[int, list[int]] = {}
    for start in range(n):
        if value[start].isdigit() and (m := DATE.match(value, start)):
            dates.setdefault(m.end(), []).append(start)
    # Who guesses single characters tries all letters and digits, in both cases if the value has both.
    letters = 36 if value in (lower, value.upper()) else 62
    same = walk = 0
    for end in range(1, n + 1):
        c = value[end - 1]
        if end > 1 and value[end - 2] != c:
            same = end - 1
        if end > 1 and (lower[end - 2], lower[end - 1]) not in STEPS:
            walk = end - 1
        size = letters if c.isalnum() else 33
        # Single characters next to each other make one part.
        brute[end] = min(best[end - 1] + PART, brute[end - 1]) + log10(size)
        options = [brute[end]]
        if c in "-_. ":  # between words
            options.append(best[end - 1] + PART + log10(4))
        for start in range(max(0, end - words.longest), end - 1):
            if (rank := words.costs.get(lower[start:end])) is not None:
                options.append(best[start] + PART + rank + (lower[start:end] != value[start:end]))
        options += [best[start] + PART + log10(36_500 if end - start > 4 else 200) for start in dates.pop(end, ())]
        if end - same >= 3:
            options.append(best[same] + PART + log10(size * (end - same)))
        if end - walk >= 3:
            options.append(best[walk] + PART + log10(len(STEPS) * (end - walk)))
        best[end] = min(options)
    return best[n]


def find_secrets(text: str | None, words: Dictionary = FEW_WORDS, least: float = 10.0) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, cost)`` by start and then kind; only ``guess`` has a cost,
    of ``least`` or more.  Spans of one kind don't overlap."""
    if not text:
        return []
    lower, found = text.lower(), []
    if any(name in lower for name in ASSIGN_NAMES):
        found += [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    if any(name in lower for name in CONTEXT_NAMES):
        costs = ((m.span(1), guess_cost(m[1], words)) for m in CONTEXT.finditer(text))
        found += [("guess", *span, cost) for span, cost in costs if cost >= least]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_secrets(text: str | None, words: Dictionary = FEW_WORDS, mask: str = "[SECRET]") -> str | None:
    """The text with ``mask`` for every span, or for spans that overlap together."""
    kept, at = [], 0
    for _, start, end, _ in find_secrets(text, words):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text


def secrets(text: Column, words: Dictionary = FEW_WORDS) -> Column:
    """The spans of a text column, as an array of structs."""

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cost", pa.float64())]))
        names = ("kind", "start", "end", "cost")
        for texts in batches:
            yield pa.array([[dict(zip(names, s)) for s in find_secrets(t, words)] for part in slices(texts) for t in part], kind)

    return find(text)


def masked(text: Column, words: Dictionary = FEW_WORDS) -> Column:
    """A text column with its secrets masked."""

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([mask_secrets(t, words) for part in slices(texts) for t in part], pa.string())

    return mask(text)
