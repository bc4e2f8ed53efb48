"""Per-customer modes and medians, encoded labels and written predictions."""

import os

import pandas as pd
import pytest

import brute_force
from panelprep.plans import panel_jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables beside the test data")
    return path


def parsed(folder):
    raw = pd.read_parquet(f"{folder}/credit_months.parquet")
    return brute_force.parse(raw.astype(object).where(raw.notna(), None))


def values_of(rows, column):
    return [v for v in rows[column] if v is not None and v == v]


def named(key):
    return None if key is None or key != key else key


def test_customer_modes(spark, folder):
    groups = parsed(folder).groupby("Customer_ID", dropna=False)
    expected = {named(k): tuple(sorted(brute_force.modes(values_of(g, c))) for c in ("Num_of_Delayed_Payment", "Payment_Behaviour")) for k, g in groups}
    got = panel_jobs.customer_modes(spark, folder).collect()
    assert {r.Customer_ID: (r.delayed_modes, r.behaviour_modes) for r in got} == expected
    assert len(got) == len(expected)


def test_approximate_medians_are_near_the_middle(spark, folder):
    columns = {"interest_rate_median": "Interest_Rate", "invested_median": "Amount_invested_monthly", "balance_median": "Monthly_Balance"}
    groups = {named(k): g for k, g in parsed(folder).groupby("Customer_ID", dropna=False)}
    got = panel_jobs.approx_customer_medians(spark, folder).collect()
    assert {r.Customer_ID: r.n_rows for r in got} == {k: len(g) for k, g in groups.items()}
    for r in got:
        for name, column in columns.items():
            values = sorted(map(float, values_of(groups[r.Customer_ID], column)))
            if not values:
                assert r[name] is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - r[name]) <= 1e-9 * abs(v)]
            assert ranks and min(abs(i - len(values) / 2) for i in ranks) <= 0.01 * len(values) + 1


def test_encoded_labels(spark, folder):
    classes = ["Good", "Poor", "Standard"]
    rows = panel_jobs.encode_credit_label(spark, folder).collect()
    assert len(rows) == len(pd.read_parquet(f"{folder}/credit_months.parquet"))
    for r in rows:
        at = classes.index(r.Credit_Score) if r.Credit_Score in classes else None
        assert r.label_index == at
        assert r.label_onehot == (None if at is None else [float(i == at) for i in range(3)])
