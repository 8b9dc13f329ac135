import pytest

from procura.plans import jobs

ROWS = [
    (1, "A", 100.0, None),
    (1, "A", 50.0, "2025-03-01T00:00:00"),
    (1, "B", 25.0, None),
    (2, "A", None, None),
    (3, None, 25.0, "2025-03-01"),
    (None, "C", 999.0, None),
    (4, "A", 5.0, "pendiente"),
]


@pytest.fixture(scope="module")
def clean(spark):
    data = [
        (cid, svc, amt, "2025-02-01T04:00:00" if cid != 4 else "N/A", canc, "X", "E")
        for cid, svc, amt, canc in ROWS
    ]
    return spark.createDataFrame(
        data,
        "ContractId bigint, Service string, AmountToPay double, DateOfGrant string, "
        "CancellationDate string, Contractors string, EntityName string",
    )


def test_reports_read_the_same_rows_without_other_columns(spark, small_root):
    columns = jobs.SPENDING_COLUMNS
    narrow, whole = jobs._clean(spark, small_root, columns), jobs._clean(spark, small_root)
    assert sorted(map(repr, narrow.collect())) == sorted(map(repr, whole.select(*columns).collect()))
    # Dates that no report on spending reads aren't carried along.
    assert "EffectiveDateTo" not in jobs._merged(spark, small_root, columns).columns
