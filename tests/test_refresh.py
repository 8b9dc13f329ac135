"""The daily reload and cleaning, also when it stops on the way."""

import os
import tempfile

import pytest

from procura.plans import cleaning, jobs
from procura.schema import CONTRACT_SCHEMA, RELOAD_SCHEMA
from procura.sources import reload
from procura.sources.tables import conform


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def register(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    raw, batches = (
        conform(spark.read.parquet(os.path.join(root, f"{name}.parquet")), schema)
        for name, schema in (("contract_records", CONTRACT_SCHEMA), ("reload_batches", RELOAD_SCHEMA))
    )
    rules = cleaning.load_rules(spark, root)
    refreshed = raw.where("year <> 2026").unionByName(reload.apply_batches(raw.where("year = 2026"), batches))
    return root, raw, batches, rules, rows(cleaning.clean_contracts(refreshed, rules))


def test_refreshed_register_is_the_cleaned_reloaded_register(spark, register):
    root, *_, expected = register
    assert rows(jobs.refresh_register(spark, root)) == expected


class Stopped(Exception):
    pass
