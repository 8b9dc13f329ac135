"""Queries compared with reference SQL run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from procura.operators import normalize, profiles
from procura.plans import jobs
from procura.streaming import jobs as streams

TABLES = ("contract_records", "fix_rules", "terms", "result_pages", "reload_batches", "reviews")

CASES = [
    ("duplicate_rows_report", jobs.duplicate_rows_report, profiles.DUPLICATE_ROWS_SQL),
    ("contract_id_conflicts", jobs.contract_id_conflicts, profiles.CONTRACT_ID_CONFLICTS_SQL),
    ("sampled_audit_by_entity", jobs.sampled_audit_by_entity, profiles.SAMPLED_AUDIT_SQL),
    ("entity_name_variants_by_id", jobs.entity_name_variants_by_id, profiles.ENTITY_NAME_VARIANTS_SQL),
    ("service_group_conflicts", jobs.service_group_conflicts, profiles.SERVICE_GROUP_CONFLICTS_SQL),
    ("stream_entity_spend", jobs.stream_entity_spend, streams.ENTITY_SPEND_SQL),
    ("misfiled_year_rows", jobs.misfiled_year_rows, normalize.MISFILED_ROWS_SQL),
    ("unreadable_dates_report", jobs.unreadable_dates_report, normalize.UNREADABLE_DATES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, query, sql):
    root = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = query(spark, root).select(*cols).collect()
    assert _rows(got) == _rows(expected)
