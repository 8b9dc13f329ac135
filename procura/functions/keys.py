"""Name match keys.

A key is the lower-cased text with every character outside ``a-z0-9`` removed,
so case, spacing and punctuation variants of one name share a key.  Accented
letters are removed, not folded (``'Peña'`` gives ``'pea'``); ``folded_key``
is the accent- and entity-insensitive variant used to audit that rule.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLUMNS = ("EntityName", "Contractors", "Service", "ServiceGroup")


def key_column(name: str) -> str:
    return f"normalized_{name}"


def name_key(c: Column | str, first_run_only: bool = False) -> Column:
    """Match key of a name; NULL gives ``''``.

    ``first_run_only`` removes only the first run of other characters, which is
    how a regular-expression replace without a global flag behaves.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.lower(F.coalesce(c.cast("string"), F.lit("")))
    if first_run_only:
        return F.regexp_replace(text, r"^([0-9a-z]*)[^0-9a-z]+", "$1")
    return F.regexp_replace(text, r"[^0-9a-z]+", "")


def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters and the base letter of their canonical decomposition.

    Built from the Unicode database for the Latin-1 Supplement, Latin Extended-A/B
    and Latin Extended Additional blocks rather than listed by hand.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = "".join(b for b in unicodedata.normalize("NFD", ch) if not unicodedata.combining(b))
            if len(base) == 1 and base != ch and base.isascii():
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def strip_accents(c: Column | str) -> Column:
    """Replace precomposed accented Latin letters by their base letter."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, _ACCENTED, _BASE)


def folded_key(c: Column | str) -> Column:
    """Key after turning ``&amp;`` into ``&`` and dropping accents."""
    c = F.col(c) if isinstance(c, str) else c
    unescaped = F.replace(c, F.lit("&amp;"), F.lit("&"))
    return name_key(strip_accents(unescaped))
