"""From landed pages to the corrected register in one job, also when it stops on the way."""

import os
import tempfile

import pytest

from procura.plans import build
from procura.schema import RESULT_PAGES_SCHEMA
from procura.sources.tables import conform, read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def landed(spark, root):
    return conform(read_table(spark, root, "result_pages"), RESULT_PAGES_SCHEMA)


def test_no_pages(spark):
    found = build.build_register(spark.createDataFrame([], RESULT_PAGES_SCHEMA), [], tempfile.mkdtemp(prefix="build-"))
    assert found.count() == 0 and "normalized_Service" in found.columns
