"""Merging names and the jobs that read merged rows several times."""
from procura.plans import jobs, refresh


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_impact_of_corrections_merges_names_once(spark, small_root):
    plan = jobs.correction_impact_on_shares(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "__m_canonical" not in plan


def test_refresh_reads_staged_rows_when_it_merges_names(spark, small_root, tmp_path, monkeypatch):
    plans = []
    publish = refresh.YearlyTable.publish

    def kept(self, rows, *args, **notes):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return publish(self, rows, *args, **notes)

    monkeypatch.setattr(refresh.YearlyTable, "publish", kept)
    jobs.refresh_register(spark, small_root, str(tmp_path / "register"))
    assert "/Date" not in plans[-1]
