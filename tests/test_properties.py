"""Properties on generated readings and saved results (made up for the
tests), with NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from drivestats.operators import failures, reconcile
from drivestats.schema import CURATED_SCHEMA, SAVED_VAULT_SCHEMA

readings_rows = st.lists(
    st.tuples(
        st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]),
        st.sampled_from(["S1", "S2", "S3", None]),
        st.sampled_from(["A", "A ", "B,C", "b", None]),
        st.sampled_from([0, 1, 1, 2, -1, None]),
        st.sampled_from([1, 2, 3, 4]),
    ),
    min_size=0,
    max_size=60,
)


def _brute_rankings(rows, k):
    pdf = pd.DataFrame(rows, columns=["date", "serial_number", "model", "failure", "vault_id"])
    models, vaults = [], []
    for model, group in pdf.groupby("model", dropna=False):
        vals = group["failure"].dropna()
        models.append((None if isinstance(model, float) else model, int(vals.sum()) if len(vals) else None))
    for vault, group in pdf.groupby("vault_id"):
        vals = group["failure"].dropna()
        failed = sorted({m for m, f in zip(group["model"], group["failure"]) if m is not None and f == f and f > 0})
        vaults.append((int(vault), int(vals.sum()) if len(vals) else None, ",".join(failed)))

    def order(total, key):
        return (total is None, -(total or 0), key is not None, key or "")

    models.sort(key=lambda r: order(r[1], r[0]))
    vaults.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    return models[:k], vaults[:k]


@settings(max_examples=8, deadline=None)
@given(readings_rows, st.integers(1, 4))
def test_rankings_match_brute_force(spark, rows, k):
    df = spark.createDataFrame(rows, CURATED_SCHEMA)
    models, vaults = _brute_rankings(rows, k)
    assert [tuple(r) for r in failures.top_failed_models(df, k).collect()] == models
    assert [tuple(r) for r in failures.top_failed_vaults(df, k).collect()] == vaults
    daily = {}
    for d, _, _, f, v in rows:
        if f is not None:
            daily[(d, v)] = daily.get((d, v), 0) + f
    expected = sorted(
        ((d, v, c) for (d, v), c in daily.items() if c in (2, 3, 4)),
        key=lambda r: (-r[2], r[0] is not None, r[0] or dt.date.min, r[1]),
    )
    assert [tuple(r) for r in failures.daily_vault_failures(df).collect()] == expected


saved_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2]),
        st.sampled_from([10, 11, 12, None]),
        st.sampled_from([1, 2, None]),
        st.sampled_from(["", "A", "A,B", "B,A", "A,,B"]),
    ),
    min_size=0,
    max_size=20,
)


@settings(max_examples=8, deadline=None)
@given(saved_rows)
def test_reconcile_is_symmetric(spark, rows):
    docs = spark.createDataFrame(
        [(f"d{i}", run, vault, count, models) for i, (run, vault, count, models) in enumerate(rows)], SAVED_VAULT_SCHEMA
    )
    flip = {"left_only": "right_only", "right_only": "left_only", "match": "match", "changed": "changed"}
    ab = {r["vault_id"]: r for r in reconcile.reconcile_vault_rankings(docs, 1, 2).collect()}
    ba = {r["vault_id"]: r for r in reconcile.reconcile_vault_rankings(docs, 2, 1).collect()}
    assert set(ab) == set(ba)
    for key, r in ab.items():
        s = ba[key]
        assert flip[r["status"]] == s["status"]
        assert (r["left_count"], r["left_models"]) == (s["right_count"], s["right_models"])
    same = {r["vault_id"]: r["status"] for r in reconcile.reconcile_vault_rankings(docs, 1, 1).collect()}
    run1 = [row for row in rows if row[0] == 1]
    for key, status in same.items():
        sides = {(c, ",".join(sorted({m for m in models.split(",") if m}))) for _, v, c, models in run1 if v == key}
        assert status == ("match" if len(sides) == 1 else "changed")
