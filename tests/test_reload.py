import datetime as dt
import random

from pyspark.sql import functions as F

from procura.schema import CONTRACT_COLUMNS, RELOAD_SCHEMA, CONTRACT_SCHEMA
from procura.sources import reload


def _ms(d):
    return f"/Date({int(dt.datetime(d.year, d.month, d.day, 4).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)})/"


def _record(cid, day, amount):
    d = dt.date(2026, 1, 1) + dt.timedelta(days=day)
    return (cid, f"N{cid}", "[]", _ms(d), None, None, amount, "S", "G", 1, "E", None)


def _brute(start, batches):
    """Apply batches one at a time, as the reload job defines it."""
    state = list(start)
    for bid in sorted({b[0] for b in batches}):
        rows = [b for b in batches if b[0] == bid]
        lo = dt.datetime.strptime(rows[0][3] + "/2026", "%d/%m/%Y").date()
        hi = dt.datetime.strptime(rows[0][4] + "/2026", "%d/%m/%Y").date()

        def grant(r):
            text = r[3]
            if text and text.startswith("/Date("):
                return dt.datetime.fromtimestamp(int(text[6:-2]) / 1000, dt.timezone.utc).date()
            return None

        state = [r for r in state if grant(r) is None or not (lo <= grant(r) <= hi)]
        seen = []
        for b in rows:
            rec = tuple(b[5:]) + (2026,)
            g = grant(rec)
            if g is not None and lo <= g <= hi and rec not in seen:
                seen.append(rec)
        state += seen
    return sorted(state, key=repr)


def test_closed_form_matches_batch_by_batch(spark):
    rng = random.Random(5)
    # Made-up register rows and reloads for the test.
    start = [_record(c, rng.randint(0, 200), float(rng.randint(1, 5))) + (2026,) for c in range(40)]
    start.append((999, "N999", "[]", "junk", None, None, 1.0, "S", "G", 1, "E", None, 2026))
    start.append(start[0])
    batches = []
    for bid in range(1, 9):
        day = 100 + 5 * bid
        frm = (dt.date(2026, 1, 1) + dt.timedelta(days=day)).strftime("%d/%m")
        for c in rng.sample(range(60), 15):
            rec = _record(c, rng.randint(day - 3, 240), float(rng.randint(1, 3)))
            batches.append((bid, dt.datetime(2026, 5, bid), 2026, frm, "31/12") + rec)
            if rng.random() < 0.2:
                batches.append((bid, dt.datetime(2026, 5, bid), 2026, frm, "31/12") + rec)
    current = spark.createDataFrame(start, CONTRACT_SCHEMA)
    b = spark.createDataFrame(batches, RELOAD_SCHEMA)
    got = sorted((tuple(r) for r in reload.apply_batches(current, b).select(*CONTRACT_COLUMNS).collect()), key=repr)
    assert got == _brute(start, batches)
    # Applying the same batches again changes nothing.
    again = reload.apply_batches(spark.createDataFrame(got, CONTRACT_SCHEMA), b)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == got
    log = reload.reload_change_log(current, b).collect()
    assert [r["batch_id"] for r in sorted(log, key=lambda r: r["batch_id"])] == list(range(1, 9))
    versions = reload.contract_versions(current, b)
    assert versions.where(F.col("valid_to_batch").isNull()).select("ContractId").distinct().count() == len(
        {r[0] for r in got}
    )


def test_next_cover_of_a_day(spark):
    # Made-up windows for the test; the second one covers nothing, as it ends before it begins.
    windows = [(1, "01/03", "03/03"), (2, "05/03", "04/03"), (3, "02/03", "02/03"), (4, "02/03", "04/03")]
    batches = spark.createDataFrame([(b, None, 2026, f, t, *[None] * 12) for b, f, t in windows], RELOAD_SCHEMA)
    found = {(r.grant_date.day, r.source): r.next_cover for r in reload.next_covers(batches).collect()}
    assert found == {
        (1, 0): 1, (1, 1): None,
        (2, 0): 1, (2, 1): 3, (2, 3): 4, (2, 4): None,
        (3, 0): 1, (3, 1): 4, (3, 4): None,
        (4, 0): 4, (4, 4): None,
    }


def _reloads(spark):
    """Made-up register rows and reloads for the test, and the year's rows after each batch."""
    rng = random.Random(7)
    start = [_record(c, rng.randint(90, 200), float(rng.randint(1, 2))) + (2026,) for c in range(30)]
    batches = []
    for bid in range(1, 7):
        day = 100 + 5 * bid
        window = [(dt.date(2026, 1, 1) + dt.timedelta(days=d)).strftime("%d/%m") for d in (day, day + 60)]
        for c in rng.sample(range(45), 20):
            batches.append((bid, dt.datetime(2026, 5, bid), 2026, *window) + _record(c, rng.randint(day - 3, 200), float(rng.randint(1, 2))))
    states = [_brute(start, [b for b in batches if b[0] <= bid]) for bid in range(7)]
    return spark.createDataFrame(start, CONTRACT_SCHEMA), spark.createDataFrame(batches, RELOAD_SCHEMA), batches, states


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _by_contract(rows):
    found = {}
    for r in rows:
        found.setdefault(r[0], set()).add(r)
    return found


def test_change_log_equals_a_comparison_batch_by_batch(spark):
    current, b, batches, states = _reloads(spark)
    expected = {}
    for bid in range(1, 7):
        lo, hi = next((dt.datetime.strptime(f"{f}/2026", "%d/%m/%Y").date() for f in x[3:5]) for x in batches if x[0] == bid)
        inside = [r for r in (_by_contract(r for r in s if lo <= dt.datetime.fromtimestamp(int(r[3][6:-2]) / 1000, dt.timezone.utc).date() <= hi) for s in states[bid - 1 : bid + 1])]
        before, after = inside
        both = before.keys() & after.keys()
        changed = sum(before[c] != after[c] for c in both)
        expected[bid] = (len(after.keys() - before), len(before.keys() - after), changed, len(both) - changed)
    log = reload.reload_change_log(current, b)
    assert {r.batch_id: (r.added, r.removed, r.changed, r.unchanged) for r in log.collect()} == expected
    # No row searches the list of batches.
    assert "lambda" not in _plan(log)


def test_versions_equal_the_states_after_each_batch(spark):
    current, b, _, states = _reloads(spark)
    expected, held = set(), [_by_contract(s) for s in states]
    for c in {c for s in held for c in s}:
        runs = []
        for moment, state in enumerate(s.get(c) for s in held):
            if not runs or runs[-1][1] != state:
                runs.append((moment, state))
        ends = [moment for moment, _ in runs[1:]] + [None]
        full = [(moment, end, len(state), sum(r[6] for r in state)) for (moment, state), end in zip(runs, ends) if state]
        expected |= {(c, i, *x) for i, x in enumerate(full, 1)}
    versions = reload.contract_versions(current, b)
    assert {tuple(r) for r in versions.collect()} == expected
    # No row searches the list of batches.
    assert "lambda" not in _plan(versions)
