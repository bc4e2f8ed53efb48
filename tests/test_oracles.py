"""Jobs against independent DuckDB statements and the brute-force rules."""

import os

import pandas as pd
import pytest

import brute_force
import compare
from panelprep.plans import model_jobs, panel_jobs


def _raw(small):
    raw = pd.read_parquet(f"{small}/credit_months.parquet")
    return raw.astype(object).where(raw.notna(), None)


def test_clean_matches_brute_force(spark, small):
    expected = brute_force.clean(_raw(small))
    got = panel_jobs.clean_with_order(spark, small).toPandas()
    cols = list(got.columns)
    assert compare.mismatches(got, expected[cols].astype(object)) == []


def test_fill_counts_are_consistent(spark, small):
    counts = panel_jobs.cleaning_fill_counts(spark, small).toPandas().set_index("column")
    n = pd.read_parquet(f"{small}/credit_months.parquet").shape[0]
    assert len(counts) == 21
    assert (counts["n_filled"] <= counts["n_missing_before"]).all()
    assert (counts["n_missing_after"] <= n).all()
    dirty = panel_jobs.dirty_cell_counts(spark, small).toPandas().set_index("column")
    for c in counts.index:
        assert counts.loc[c, "n_missing_before"] == dirty.loc[c, "n_null"] + dirty.loc[c, "n_invalid"]


def test_scaled_columns_in_unit_range(spark, small):
    df = model_jobs.min_max_scale_columns(spark, small).toPandas()
    for c in model_jobs.SCALED:
        s = df[c].dropna()
        assert s.min() >= 0 and s.max() <= 1


def test_largest_customers_match_counts(spark, small):
    raw = pd.read_parquet(f"{small}/credit_months.parquet")
    counts = raw.groupby("Customer_ID").size().sort_values(ascending=False)
    got = panel_jobs.largest_customers(spark, small, top=5).toPandas()
    assert got["n_rows"].tolist() == counts.head(5).tolist()
    assert got["n_ids"].tolist() == [raw.loc[raw["Customer_ID"] == c, "ID"].nunique() for c in got["Customer_ID"]]
    assert got["share"].iloc[0] == pytest.approx(counts.iloc[0] / len(raw))
    assert not got["hot"].any()


def test_feature_vectors_match_one_hot_slots(spark, small):
    feats = {r["_c0"]: r for r in model_jobs.assemble_feature_vectors(spark, small).collect()}
    onehot = model_jobs.one_hot_categories(spark, small).toPandas()
    sizes = onehot.groupby("feature")["n_levels"].first()
    offsets, total = {}, 0
    for c in model_jobs.CATEGORICAL:
        offsets[c] = total
        total += int(sizes[c])
    assert {len(r["features"]) for r in feats.values()} == {total}
    assert all(sum(r["features"]) == 13 for r in feats.values())
    for r in onehot.head(300).itertuples():
        assert feats[r._1]["features"][offsets[r.feature] + r.slot] == 1.0
    levels = onehot.groupby("feature")["level"].apply(lambda s: sorted(set(s)))
    for r in onehot.head(300).itertuples():
        assert levels[r.feature].index(r.level) == r.slot
