"""Reports do costly work once for each row and shuffle no more rows than they need."""

from procura.functions.contractors import flatten_contractors
from procura.operators import periods, profiles
from procura.plans import jobs
from procura.schema import KEYED_SCHEMA
from procura.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(spark, *rows):
    """Cleaned rows made up for the test; columns not named are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in KEYED_SCHEMA) for r in rows], KEYED_SCHEMA)


def test_lists_of_plain_names(spark):
    names = [f"Name {i}" for i in range(5000)]
    texts = {
        '[{"Name": "A", "ContractorId": 12}]': "A",
        '[{"Name": "A", "ContractorId": 12}, {"Name":"B"}]': "A; B",
        '[{"Name": "A", "name": 5}]': "A",
        '[{"Name": "A", "Name": "B"}, {"Name": "C"}]': '[{"Name": "A", "Name": "B"}, {"Name": "C"}]',
        '[{"Name": "A"}, {"name": "b"}]': "A; b",
        "[" + ", ".join(f'{{"Name": "{n}"}}' for n in names) + "]": "; ".join(names),
    }
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", flatten_contractors("t")).collect()
    assert dict(map(tuple, found)) == texts


def test_rollup_counts_without_copies_of_rows(spark):
    rows = [dict(ContractId=1, EntityId=e, year=y) for e, y in ((5, 2020), (5, 2021), (6, 2021))]
    found = profiles.contract_rollup(_rows(spark, *rows))
    assert "Expand" not in _plan(found)
    assert [(r.rows, r.entity_ids, r.years) for r in found.collect()] == [(3, 2, 2)]


def test_dates_are_parsed_once_for_lags(spark):
    rows = [dict(EntityId=1, DateOfGrant="2020-01-01", EffectiveDateFrom=d) for d in ("2020-01-03", "2019-12-31", "x")]
    found = profiles.start_lag_by_entity(_rows(spark, *rows))
    assert "regexp_extract" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 0.5, 1, 2)]


def test_top_contractors_share_of_all_rows(spark, small_root):
    row = dict(EntityId=1, DateOfGrant="2022-01-01")
    rows = [dict(row, ContractId=i, Contractors=c, AmountToPay=a) for i, c, a in ((1, "A", 30.0), (2, "B", 20.0), (3, None, 50.0))]
    found = periods.top_contractors_per_entity(_rows(spark, *rows), read_table(spark, small_root, "terms"))
    assert "regexp_extract" not in _plan(found)
    assert sorted((r.contractor_rank, r.contractor, r.share_pct) for r in found.collect()) == [(1, "A", 30.0), (2, "B", 20.0)]


def test_new_contractors_meet_the_join_once_per_term(spark, small_root):
    rows = [dict(ContractId=i, DateOfGrant=d, normalized_Contractors=c, AmountToPay=1.0) for i, (c, d) in enumerate([("a", "2018-01-01"), ("a", "2022-01-01"), ("b", "2022-01-01"), ("b", "2022-05-01")])]
    found = periods.new_contractors_per_period(_rows(spark, *rows), read_table(spark, small_root, "terms"))
    got = {r.period: (r.active, r.new_contractors, r.new_amount) for r in found.collect() if r.active}
    assert got == {"term_2017": (1, 1, 1.0), "term_2021": (2, 1, 2.0)}


def test_amendments_keep_what_they_read(spark, small_root, monkeypatch):
    kept = []
    monkeypatch.setattr(jobs, "materialize", lambda df: kept.append(df.columns) or df)
    jobs.amendment_sequence(spark, small_root)
    assert kept[-1] == ["ContractId", "ContractNumber", "DateOfGrant", "AmountToPay"]
    assert not any("EffectiveDateTo" in columns for columns in kept)
