"""Engagements and the spending breakdown against plain versions."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from procura.operators import commitments
from procura.plans import cleaning
from procura.schema import KEYED_SCHEMA
from procura.sources.tables import read_table


def day(text):
    try:
        return dt.date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def register(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    rows = cleaning.clean_contracts(cleaning.load_records(spark, root), []).collect()
    return spark.createDataFrame(rows, KEYED_SCHEMA), [r.asDict() for r in rows], read_table(spark, root, "terms")


def test_engagements(register):
    frame, rows, _ = register
    contracts, spans, expected = defaultdict(list), defaultdict(list), {}
    for r in rows:
        if r["ContractId"] is not None and r["normalized_Contractors"]:
            contracts[r["EntityId"], r["normalized_Contractors"], r["ContractId"]].append(r)
    for (*who, _), own in contracts.items():
        starts, ends, cancelled = ([d for r in own if (d := day(r[c]))] for c in ("EffectiveDateFrom", "EffectiveDateTo", "CancellationDate"))
        if starts and ends and min(starts) <= (end := min([max(ends), *cancelled])):
            spans[tuple(who)].append((min(starts), end, sum(r["AmountToPay"] or 0 for r in own)))
    for who, own in spans.items():
        current = None
        for start, end, value in sorted(own):
            if current is None or (start - current[1]).days > 1:
                current = expected[(*who, start)] = [start, end, 0, 0.0]
            current[1:] = max(current[1], end), current[2] + 1, current[3] + value
    found = commitments.contractor_engagements(frame).collect()
    assert len(found) == len(expected) and any(n > 1 for _, _, n, _ in expected.values())
    for r in found:
        _, end, n, value = expected[r.EntityId, r.normalized_Contractors, r.date_from]
        assert (r.date_to, r.contracts) == (end, n) and abs(r.amount - value) < 0.02
