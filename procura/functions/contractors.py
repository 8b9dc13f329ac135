"""Contractor list flattening.

The register stores contractors as JSON text: usually ``[{"Name": ...}]``, but
also bare objects, lower-case ``name`` keys, JSON strings, ``null`` items and
plain text.  ``flatten_contractors`` turns every form into ``"A; B"`` with
Spark's variant type (``try_parse_json``), so it runs inside the JVM.

The parsed value is bound once (``_let``) and reused, so the text is parsed a
single time per row and the expression stays small when later stages inline it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.functions.binding import let as _let

SEPARATOR = "; "

# The usual shape, one object with a non-empty plain name and at most one number behind it:
# [{"Name": "..."}] or [{"Name": "...", "ContractorId": 12}].
_PLAIN = r'[^"\\\x00-\x1f]++'
_NAME = rf'"Name"\s*+:\s*+"({_PLAIN})"'
_OBJECT = rf'\{{\s*+{_NAME}(?:\s*+,\s*+"(?!Name"){_PLAIN}"\s*+:\s*+[1-9][0-9]{{0,17}}+)?+\s*+\}}'
_SINGLE_NAME = rf"^\s*+\[\s*+{_OBJECT}\s*+\]\s*+$"
# Several such objects.
_NAMES = rf"^\s*+\[\s*+{_OBJECT}(?:\s*+,\s*+{_OBJECT})++\s*+\]\s*+$"


def _python_text(v: Column) -> Column:
    """Text of a JSON value as the register's tools print it: strings as
    themselves, ``null`` as ``None``, booleans as ``True``/``False``, numbers and
    nested values as JSON text."""

    def body(s: Column) -> Column:
        return (
            F.when(s.isNull(), F.lit("None"))
            .when(F.to_json(v).startswith('"'), s)
            .when(s == F.lit("true"), F.lit("True"))
            .when(s == F.lit("false"), F.lit("False"))
            .otherwise(s)
        )

    return _let(F.try_variant_get(v, "$", "string"), body)


def _object_name(obj: Column) -> Column:
    """``Name`` of an object, or ``name`` when ``Name`` is missing or falsy
    (null, empty text, 0, false, empty list or object); NULL when nameless."""

    def body(upper: Column) -> Column:
        upper_json = F.to_json(upper)
        truthy = upper.isNotNull() & ~upper_json.isin("null", '""', "false", "[]", "{}", "0") & ~F.coalesce(
            F.try_variant_get(upper, "$", "double") == F.lit(0.0), F.lit(False)
        )
        lower = F.try_variant_get(obj, "$.name", "variant")
        lower_text = F.when(lower.isNotNull() & (F.to_json(lower) != F.lit("null")), _python_text(lower))
        return F.when(truthy, _python_text(upper)).otherwise(lower_text)

    return _let(F.try_variant_get(obj, "$.Name", "variant"), body)


def _item_text(x: Column) -> Column:
    return F.when(F.to_json(x).startswith("{"), _object_name(x)).otherwise(_python_text(x))


def flatten_contractors(c: Column | str) -> Column:
    """Names joined by ``'; '`` in order, duplicates kept; NULL when there are none.

    Text that is not JSON stays unchanged (untrimmed).  A JSON string gives itself,
    an object its name, a list the names of its objects (nameless objects skipped)
    and the text of its other items.
    """
    c = F.col(c) if isinstance(c, str) else c

    def body(v: Column) -> Column:
        kind = F.substring(F.to_json(v), 1, 1)
        names = F.transform(F.try_variant_get(v, "$", "array<variant>"), _item_text)
        from_list = _let(names, lambda n: F.when(F.size(F.array_compact(n)) > 0, F.array_join(n, SEPARATOR)))
        return (
            F.when(v.isNull(), c)
            .when(kind == F.lit("["), from_list)
            .when(kind == F.lit("{"), _object_name(v))
            .otherwise(_python_text(v))
        )

    # Inside a list, text behind the value makes the whole list malformed.
    listed = F.try_parse_json(F.concat(F.lit("["), F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit("]")))
    alone = F.when(F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1, F.try_variant_get(listed, "$[0]", "variant"))
    general = _let(alone, body)
    return (
        F.when(c.rlike(_SINGLE_NAME), F.regexp_extract(c, _SINGLE_NAME, 1))
        .when(c.rlike(_NAMES), F.array_join(F.regexp_extract_all(c, F.lit(_NAME), 1), SEPARATOR))
        .otherwise(general)
    )
