"""Reports over cleaned rows against plain Python and reference SQL on the same rows."""

import os
import tempfile
from collections import defaultdict
from statistics import median

import duckdb
import pytest
from procura.plans import cleaning


def _norm(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module")
def clean_path(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    clean = cleaning.clean_contracts(cleaning.load_records(spark, root), cleaning.load_rules(spark, root))
    path = os.path.join(tempfile.mkdtemp(prefix="clean-"), "clean")
    clean.write.parquet(path)
    return path


def _contracts(rows):
    """Per contract id: its amount, and whether any of its rows is cancelled."""
    found = defaultdict(lambda: [0.0, False])
    for r in rows:
        if r.ContractId is not None:
            found[str(r.ContractId)][0] += r.AmountToPay or 0.0
            found[str(r.ContractId)][1] |= r.CancellationDate is not None and r.CancellationDate[:4].isdigit()
    return found


def test_period_counts_match_sql(spark, data_root, clean_path):
    from procura.operators import periods
    from procura.sources.tables import read_table

    root = os.path.join(data_root, "sf0.01")
    terms = read_table(spark, root, "terms")
    got = periods.period_counts(spark.read.parquet(clean_path), terms).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW clean_rows AS SELECT * FROM read_parquet('{clean_path}/*.parquet')")
    con.execute(f"CREATE VIEW terms AS SELECT * FROM read_parquet('{root}/terms.parquet')")
    expected = con.execute(periods.PERIOD_COUNTS_SQL).fetchall()
    norm = lambda rows: sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
    assert norm(got) == norm(expected)


@pytest.mark.parametrize("name", ["contractor_spend_by_year", "entity_spend_by_year"])
def test_yearly_spend_matches_sql(spark, clean_path, name):
    from procura.operators import profiles

    query = getattr(profiles, name)
    sql = getattr(profiles, name.upper() + "_SQL")
    got = query(spark.read.parquet(clean_path))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW clean_rows AS SELECT * FROM read_parquet('{clean_path}/*.parquet')")
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    norm = lambda rows: sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
    assert norm(got.select(*cols).collect()) == norm(expected)


@pytest.mark.parametrize("name,sql_name", [("amount_bands_by_period", "AMOUNT_BANDS_SQL"), ("cancellation_rate_by_entity", "CANCELLATION_RATE_SQL")])
def test_term_reports_match_sql(spark, data_root, clean_path, name, sql_name):
    from procura.operators import periods
    from procura.sources.tables import read_table

    root = os.path.join(data_root, "sf0.01")
    got = getattr(periods, name)(spark.read.parquet(clean_path), read_table(spark, root, "terms"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW clean_rows AS SELECT * FROM read_parquet('{clean_path}/*.parquet')")
    con.execute(f"CREATE VIEW terms AS SELECT * FROM read_parquet('{root}/terms.parquet')")
    expected = con.execute(getattr(periods, sql_name)).fetchall()
    cols = [d[0] for d in con.description]
    norm = lambda rows: sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
    assert norm(got.select(*cols).collect()) == norm(expected)
