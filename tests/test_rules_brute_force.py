"""Correction rules on real rows against a plain sequential application in pandas."""

import json
import os

import pandas as pd

from procura.operators import corrections
from procura.plans import cleaning
from procura.sources.tables import read_table


def _cast(series, value):
    if value is None:
        return None
    if pd.api.types.is_numeric_dtype(series.dtype):
        try:
            return float(value)
        except (TypeError, ValueError):
            return None
    return str(value)


def _sequential(pdf, rules):
    cols = {c.lower(): c for c in pdf.columns}
    alive = pd.Series(True, index=pdf.index)
    effects = {}
    for section in ("Drop", "Fix"):
        for rule_id, obj in rules[section]:
            conds = [(cols[k.lower()], v) for k, v in obj.items() if section == "Drop" or not k.endswith("_new")]
            assigns = [(cols[k[:-4].lower()], v) for k, v in obj.items() if section == "Fix" and k.endswith("_new")]

            def meets():
                m = alive.copy()
                for c, v in conds:
                    cv = _cast(pdf[c], v)
                    m &= pdf[c].notna() & (pdf[c] == cv) if cv is not None else False
                return m

            if not obj or (section == "Fix" and not assigns):
                effects[rule_id] = (0, 0)
                continue
            if section == "Drop":
                m = meets()
                effects[rule_id] = (int(m.sum()), int(m.sum()))
                alive &= ~m
                continue
            matched = int(meets().sum())
            before = pdf[[c for c, _ in assigns]].copy()
            for c, v in assigns:
                m = meets()
                pdf.loc[m, c] = _cast(pdf[c], v) if v is not None else None
            after = pdf[[c for c, _ in assigns]]
            diff = ((before != after) & ~(before.isna() & after.isna())).any(axis=1) & alive
            effects[rule_id] = (matched, int(diff.sum()))
    return pdf[alive], effects


def test_rules_match_sequential_application(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    merged = cleaning.merged_rows(cleaning.load_records(spark, root))
    rules = cleaning.load_rules(spark, root)
    table = read_table(spark, root, "fix_rules").toPandas()
    table["section"] = table["section"].str.strip().str.capitalize()
    ordered = {
        s: [(r.rule_id, json.loads(r.rule)) for r in table[table.section == s].sort_values(["position", "rule_id"]).itertuples()]
        for s in ("Drop", "Fix")
    }
    pdf = merged.toPandas()
    kept, effects = _sequential(pdf.copy(), ordered)
    got = {r["rule_id"]: (r["matched"], r["changed"]) for r in corrections.rule_effects(merged, rules).collect()}
    assert got == effects
    fixed = corrections.apply_corrections(merged, rules).toPandas()
    assert len(fixed) == len(kept)
    assert abs(fixed["AmountToPay"].fillna(0).sum() - kept["AmountToPay"].fillna(0).sum()) < 1e-3
    assert sorted(fixed["Service"].fillna("")) == sorted(kept["Service"].fillna(""))
    assert sorted(fixed["EntityName"].fillna("")) == sorted(kept["EntityName"].fillna(""))
