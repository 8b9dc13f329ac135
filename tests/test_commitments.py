"""Contracts in force against a plain count over months."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from procura.operators.commitments import contracts_in_force
from procura.plans import cleaning
from procura.schema import KEYED_SCHEMA

DAYS = ("EffectiveDateFrom", "EffectiveDateTo", "CancellationDate")


def plain(rows):
    contracts = defaultdict(list)
    for r in rows:
        if r["ContractId"] is not None:
            contracts[r["EntityId"], r["ContractId"]].append(r)
    months = defaultdict(lambda: [0, 0.0])
    for (entity, _), own in contracts.items():
        days = {c: [d for r in own if (d := day(r[c]))] for c in DAYS}
        if not days["EffectiveDateFrom"] or not days["EffectiveDateTo"]:
            continue
        start, end = min(days["EffectiveDateFrom"]), min([max(days["EffectiveDateTo"]), *days["CancellationDate"]])
        if end < start:
            continue
        for month in range(start.year * 12 + start.month - 1, end.year * 12 + end.month):
            found = months[entity, dt.date(month // 12, month % 12 + 1, 1)]
            found[0] += 1
            found[1] += sum(r["AmountToPay"] or 0 for r in own)
    return {k: (n, round(v, 2)) for k, (n, v) in months.items()}


def day(text):
    try:
        return dt.date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contracts_in_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = spark.createDataFrame(cleaning.clean_contracts(cleaning.load_records(spark, root), []).collect(), KEYED_SCHEMA)
    found = {(r.EntityId, r.month): (r.contracts, round(r.amount, 2)) for r in contracts_in_force(rows).collect()}
    expected = plain([r.asDict() for r in rows.collect()])
    assert found.keys() == expected.keys()
    assert all(found[k][0] == expected[k][0] and abs(found[k][1] - expected[k][1]) < 0.02 for k in expected)


def test_spans(spark):
    rows = [
        (1, 1, "2024-01-31", "2024-03-01", None, 5.0),
        (1, 1, None, "2023-01-01", None, None),  # an amendment of the same contract
        (1, 2, "2024-02-01", "2024-12-31", "2024-02-01", 2.0),  # cancelled at once
        (1, 3, "2024-06-10", "2024-06-10", "2025-01-01", -1.0),
        (1, 4, "2024-05-02", "2024-05-01", None, 9.0),
        (1, None, "2024-01-01", "2024-12-31", None, 9.0),
        (2, 1, "2024-01-01", "junk", "2024-05-05", 9.0),
    ]
    frame = spark.createDataFrame(rows, "EntityId int, ContractId int, EffectiveDateFrom string, EffectiveDateTo string, CancellationDate string, AmountToPay double")
    found = sorted((str(r.month), r.contracts, r.amount) for r in contracts_in_force(frame).collect())
    assert found == [("2024-01-01", 1, 5.0), ("2024-02-01", 2, 7.0), ("2024-03-01", 1, 5.0), ("2024-06-01", 1, -1.0)]
