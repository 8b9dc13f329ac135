from pyspark.sql import functions as F

from procura.functions.contractors import flatten_contractors
from procura.functions.dates import epoch_number_text, normalize_date_text, register_date, iso_date
from procura.functions.keys import folded_key, name_key


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_epoch_and_text_dates(spark):
    values = [
        "/Date(1735790400000)/",
        "/Date(1735790400000-0400)/",
        "/Date(1735790400)/",
        "/Date(1735790400123)/",
        "01/02/2025",
        "13/02/2025",
        "2021-12-30T00:00:00",
        "2021-12-30",
    ]
    assert _one(spark, values, normalize_date_text) == [
        "2025-01-02T04:00:00",
        "2025-01-02T04:00:00",
        "2025-01-02T04:00:00",
        "2025-01-02T04:00:00.123000",
        "2025-01-02T00:00:00",
        "2025-02-13T00:00:00",
        "2021-12-30T00:00:00",
        "2021-12-30T00:00:00",
    ]


def test_unreadable_dates_stay(spark):
    # /Date(946684800000)/ is below the millisecond cut, so it reads as seconds
    # and lands beyond year 9999: unchanged.
    values = ["/Date(946684800000)/", "/Date(x)/", "/Date()/", "junk", "", "N/A", "0000-00-00", "31/31/2020", "2025", None]
    assert _one(spark, values, normalize_date_text) == values


def test_register_and_iso_dates(spark):
    import datetime as dt

    assert _one(spark, ["/Date(1735790400000)/", "12/31/2024", "pendiente"], register_date) == [
        dt.date(2025, 1, 2),
        dt.date(2024, 12, 31),
        None,
    ]
    assert _one(spark, ["2025-01-02T04:00:00", "2025-01-02", "x", None], iso_date) == [
        dt.date(2025, 1, 2),
        dt.date(2025, 1, 2),
        None,
        None,
    ]


def test_flatten_contractors(spark):
    values = [
        '[{"Name":"A"},{"name":"b"},{"x":1}]',
        '{"Name":"","name":"x"}',
        '["c",7,null]',
        "[]",
        '{"Name":""}',
        None,
        "ACME",
        '"ACME"',
        '[{"Name": "Peña, Inc."}, {"Name": "Peña, Inc."}]',
        "  [{\"Name\": \"T\"}]  ",
        '[{"Name": "trunc',
        "[true, false]",
    ]
    assert _one(spark, values, flatten_contractors) == [
        "A; b",
        "x",
        "c; 7; None",
        None,
        None,
        None,
        "ACME",
        "ACME",
        "Peña, Inc.; Peña, Inc.",
        "T",
        '[{"Name": "trunc',
        "True; False",
    ]


def test_name_keys(spark):
    values = ["Acme Tools, Inc.", "Peña", None, "---", "A&amp;B"]
    assert _one(spark, values, name_key) == ["acmetoolsinc", "pea", "", "", "aampb"]
    first = _one(spark, values, lambda c: name_key(c, first_run_only=True))
    assert first[:4] == ["acmetools, inc.", "pea", "", ""]


def test_folded_key(spark):
    assert _one(spark, ["Peña SA", "PENA SA", "A &amp; B Ltd.", "Ñandú"], folded_key) == [
        "penasa",
        "penasa",
        "abltd",
        "nandu",
    ]


def test_extreme_epochs_and_trailing_text_stay(spark):
    from procura.functions.contractors import flatten_contractors
    from procura.functions.dates import epoch_millis

    texts = ["/Date(-9223372036854775808)/", "/Date(9223372036854775807)/", "/Date(5)/"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(epoch_millis("t")).collect()
    assert [r[0] for r in rows] == [-(2**63), 2**63 - 1, 5000]
    names = ['[{"Name":"A"}] x', '{"Name":"A"}{}', '1, 2', ' {"Name":"B"} ', '[{"Name":"A"},{"Name":"B"}]', "", None]
    rows = spark.createDataFrame([(t,) for t in names], "t string").select(flatten_contractors("t")).collect()
    assert [r[0] for r in rows] == [*names[:3], "B", "A; B", "", None]


def test_further_date_formats_come_after_the_usual_ones(spark):
    values = ["31.12.2024", "2024/12/31 08:30", "01/02/2025", "2021-12-30", "/Date(1735790400)/", "32.12.2024", "", None]
    formats = ("dd.MM.yyyy", "yyyy/MM/dd HH:mm", "dd/MM/yyyy")
    found = _one(spark, values, lambda c: normalize_date_text(c, formats=formats))
    assert found[:2] == ["2024-12-31T00:00:00", "2024-12-31T08:30:00"]
    assert found[2:] == _one(spark, values, normalize_date_text)[2:]


def test_numeric_dates(spark):
    values = [1735790400000, 1735790400, 1735790400123, 0, -1, 999_999_999_999_999, -(2**63), None]
    expected = [
        "2025-01-02T04:00:00", "2025-01-02T04:00:00", "2025-01-02T04:00:00.123000",
        "1970-01-01T00:00:00", "1969-12-31T23:59:59", "999999999999999", "-9223372036854775808", None,
    ]
    assert _one(spark, values, epoch_number_text, "bigint") == expected
    assert _one(spark, list(map(float, values[:6])), epoch_number_text, "double") == expected[:6]
    assert _one(spark, [float("nan"), 1e20], epoch_number_text, "double") == ["NaN", "100000000000000000000"]
