"""Contractor and date rewriting over every distinct value of the tables,
compared with direct Python versions of the same rules."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from procura.functions.contractors import flatten_contractors
from procura.functions.dates import normalize_date_text


def _text(v):
    if v is None:
        return "None"
    if v is True:
        return "True"
    if v is False:
        return "False"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v)


def _name(obj):
    name = obj.get("Name") or obj.get("name")
    return None if name is None else _text(name)


def flatten(text):
    if text is None:
        return None
    try:
        data = json.loads(text.strip())
    except ValueError:
        return text
    if isinstance(data, dict):
        names = [n for n in [_name(data)] if n is not None]
    elif isinstance(data, list):
        names = []
        for item in data:
            if isinstance(item, dict):
                n = _name(item)
                if n is not None:
                    names.append(n)
            else:
                names.append(_text(item))
    else:
        return _text(data)
    return "; ".join(names) if names else None


def rewrite_date(text):
    if text is None:
        return None
    m = re.match(r"^/Date\((-?\d+).*\)/$", text, re.S)
    ts = None
    if m:
        n = int(m.group(1))
        ms = n if abs(n) > 10**12 else n * 1000
        if -62135596800000 <= ms <= 253402300799999:
            ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    elif re.match(r"^\d{4}-\d{2}-\d{2}$", text):
        try:
            ts = dt.datetime.strptime(text, "%Y-%m-%d")
        except ValueError:
            ts = None
    elif re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", text):
        try:
            ts = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            ts = None
    elif re.match(r"^\d{2}/\d{2}/\d{4}$", text):
        for fmt in ("%m/%d/%Y", "%d/%m/%Y"):
            try:
                ts = dt.datetime.strptime(text, fmt)
                break
            except ValueError:
                pass
    return ts.isoformat() if ts is not None else text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_contractor_value(spark, data_root, folder):
    df = spark.read.parquet(os.path.join(data_root, folder, "contract_records.parquet")).select("Contractors").distinct()
    rows = df.select("Contractors", flatten_contractors(F.col("Contractors")).alias("out")).collect()
    bad = [(r["Contractors"], r["out"], flatten(r["Contractors"])) for r in rows if r["out"] != flatten(r["Contractors"])]
    assert not bad[:5]
    assert len(rows) > 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_date_value(spark, data_root, folder):
    df = spark.read.parquet(os.path.join(data_root, folder, "contract_records.parquet"))
    values = df.select(F.explode(F.array("DateOfGrant", "EffectiveDateFrom", "EffectiveDateTo", "CancellationDate")).alias("v")).distinct()
    rows = values.select("v", normalize_date_text(F.col("v")).alias("out")).collect()
    bad = [(r["v"], r["out"], rewrite_date(r["v"])) for r in rows if r["out"] != rewrite_date(r["v"])]
    assert not bad[:5]
    assert len(rows) > 100
