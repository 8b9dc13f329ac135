"""Date expressions for register values.

The register sends dates in several shapes: ``/Date(ms)/`` with an optional zone
suffix, ``/Date(seconds)/``, ISO text, ``MM/dd/yyyy`` and ``dd/MM/yyyy``.  Every
function here builds a JVM-side ``Column`` expression (no Python UDF), so a
date rewrite fuses into the surrounding whole-stage-codegen projection.

Each expression references its input only a few times.  Catalyst inlines
projected columns into later filters and projections, so an expression that
repeats its input would grow multiplicatively when stages are stacked.

Timestamps are built as ``TIMESTAMP_NTZ`` from epoch arithmetic, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch values whose absolute size exceeds this are milliseconds, others seconds.
MILLIS_CUTOFF = 10**12

# Milliseconds of 0001-01-01T00:00:00 and of 9999-12-31T23:59:59.999 (UTC):
# the range a four-digit ISO year can print.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

# `/Date(` + leading signed integer + anything + `)/`; the suffix (zone offset) is ignored.
_EPOCH_PATTERN = r"(?s)^/Date\((-?[0-9]+).*\)/$"
# ISO date, optional time and fraction, optional zone designator (dropped).
_ISO_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?)"
    r"(?:Z|[+-][0-9]{2}:?[0-9]{2})?$"
)
_ISO_DATE_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
    r"(?:Z|[+-][0-9]{2}:?[0-9]{2})?$"
)
_ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MILLISECOND = "INTERVAL '0.001' SECOND"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(c: Column | str, cutoff: int = MILLIS_CUTOFF) -> Column:
    """Epoch milliseconds of a ``/Date(n...)/`` text, or NULL for any other text.

    ``n`` is milliseconds when ``|n| > cutoff``, otherwise seconds.
    """
    return _as_millis(F.regexp_extract(_col(c), _EPOCH_PATTERN, 1).try_cast("bigint"), cutoff)


def _as_millis(n: Column, cutoff: int) -> Column:
    return F.try_multiply(n, F.when((n > cutoff) | (n < -cutoff), F.lit(1)).otherwise(F.lit(1000)))


def millis_to_ntz(ms: Column) -> Column:
    """Zone-free timestamp (UTC wall clock) of epoch milliseconds; NULL outside years 1-9999."""
    in_range = F.abs(ms.cast("double") * 2 - F.lit(float(MIN_EPOCH_MILLIS + MAX_EPOCH_MILLIS))) <= F.lit(
        float(MAX_EPOCH_MILLIS - MIN_EPOCH_MILLIS)
    )
    return F.expr(_EPOCH_NTZ) + F.when(in_range, ms) * F.expr(_MILLISECOND)


def text_timestamp(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """Timestamp of ISO, ``MM/dd/yyyy`` or ``dd/MM/yyyy`` text, tried in that order.

    ``formats`` lists further Spark datetime patterns, tried after these in the order given;
    they are read in the session's time zone, which ``configure`` sets to UTC.
    ISO text keeps its local wall-clock time; a zone designator is dropped.
    Partial dates and anything else give NULL.
    """
    c = _col(c)
    iso = F.regexp_extract(c, _ISO_PATTERN, 1).try_cast("timestamp_ntz")
    mdy = F.try_to_date(c, "MM/dd/yyyy")
    dmy = F.try_to_date(c, "dd/MM/yyyy")
    further = [F.try_to_timestamp(c, F.lit(f)).cast("timestamp_ntz") for f in formats]
    return F.coalesce(iso, F.coalesce(mdy, dmy).cast("timestamp_ntz"), *further)


def register_timestamp(c: Column | str, cutoff: int = MILLIS_CUTOFF, formats: Sequence[str] = ()) -> Column:
    """Timestamp of any readable register date text, else NULL."""
    c = _col(c)
    return F.coalesce(millis_to_ntz(epoch_millis(c, cutoff)), text_timestamp(c, formats))


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` only when the fraction is non-zero."""
    return F.regexp_replace(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.000000$", "")


def normalize_date_text(c: Column | str, cutoff: int = MILLIS_CUTOFF, formats: Sequence[str] = ()) -> Column:
    """Readable dates become ISO text; unreadable text, empty text and NULL stay as they are."""
    c = _col(c)
    return F.coalesce(iso_text(register_timestamp(c, cutoff, formats)), c)


def epoch_number_text(c: Column | str, cutoff: int = MILLIS_CUTOFF) -> Column:
    """ISO text of a numeric column that counts as the number in ``/Date(n)/`` does.

    Fractions are dropped.  A number outside years 1-9999 stays, as plain digits.
    """
    c = _col(c)
    iso = iso_text(millis_to_ntz(_as_millis(c.try_cast("bigint"), cutoff)))
    return F.coalesce(iso, c.try_cast("decimal(38,0)").cast("string"), c.cast("string"))


def iso_date(c: Column | str) -> Column:
    """Calendar date of cleaned ISO date or timestamp text; NULL when unreadable."""
    return F.regexp_extract(_col(c), _ISO_DATE_PATTERN, 1).try_cast("date")


def register_date(c: Column | str, cutoff: int = MILLIS_CUTOFF) -> Column:
    """Calendar date (UTC) of a raw register date text; NULL when unreadable."""
    return F.to_date(register_timestamp(c, cutoff))


def is_iso_timestamp_text(c: Column | str) -> Column:
    """True for text already shaped ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction."""
    return _col(c).rlike(_ISO_TIMESTAMP_TEXT)


def ddmm_date(ddmm: Column | str, year: Column | str) -> Column:
    """Date of a ``DD/MM`` window bound in a year; NULL when malformed."""
    text = F.concat(F.trim(_col(ddmm)), F.lit("/"), _col(year).cast("string"))
    return F.try_to_date(text, "d/M/yyyy")
