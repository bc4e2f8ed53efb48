"""Per-customer repairs on small hand-made panels, with and without the
segmented path for large customers."""

import re

import pytest

from panelprep.config import ScaleConfig
from panelprep.operators.entity import by_size, exact_medians, with_statistics
from panelprep.plans import credit as C

DEFAULTS = {
    "Month": "January", "Name": "Ann Example", "Age": "30", "SSN": "000-00-0000", "Occupation": "Baker",
    "Annual_Income": "1200", "Monthly_Inhand_Salary": "100", "Num_Bank_Accounts": "3", "Num_Credit_Card": "4",
    "Interest_Rate": "7", "Num_of_Loan": "1", "Type_of_Loan": "Auto Loan", "Delay_from_due_date": "3",
    "Num_of_Delayed_Payment": "2", "Changed_Credit_Limit": "1.5", "Num_Credit_Inquiries": "2.0",
    "Credit_Mix": "Good", "Outstanding_Debt": "100.5", "Credit_Utilization_Ratio": "30.5",
    "Credit_History_Age": "1 Years and 1 Months", "Payment_of_Min_Amount": "Yes", "Total_EMI_per_month": "50",
    "Amount_invested_monthly": "20", "Payment_Behaviour": "Low_spend_Small_payments", "Monthly_Balance": "300",
    "Credit_Score": "Good",
}
HOT = ScaleConfig(hot_rows=3, chunk_rows=2, quantile_accuracy=50)
CONFIGS = [ScaleConfig(), HOT]


def panel(spark, customers: dict[str, dict[str, list]]):
    """Raw text panel: each customer's columns given as lists, in order."""
    rows, pos = [], 0
    for cust, cols in customers.items():
        n = max(len(v) for v in cols.values())
        for i in range(n):
            row = dict(DEFAULTS)
            row.update({k: v[i] for k, v in cols.items()})
            row["ID"] = f"R{pos:04d}"
            row["Customer_ID"] = cust
            row["_c0"] = pos
            rows.append(row)
            pos += 1
    cols = ["_c0", *C.RAW_COLUMNS]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} {'long' if c == '_c0' else 'string'}" for c in cols))


def cleaned(spark, customers, cfg):
    out = C.clean_panel(panel(spark, customers), "_c0", (), cfg).orderBy("_c0").collect()
    by = {}
    for r in out:
        by.setdefault(r["Customer_ID"], []).append(r)
    return by


def column(by, cust, col):
    return [r[col] for r in by[cust]]


VECTORS = {
    "ffill": {"Occupation": [None, None, "Baker", None, "Pilot", None]},
    "accounts": {"Num_Bank_Accounts": ["1", "2", "3", "4", "100"]},
    "delayed_tie": {"Num_of_Delayed_Payment": ["1", "1", "4", "4", "9", None]},
    "delayed_neg": {"Num_of_Delayed_Payment": ["-1", "-1", "-2", "-2", None]},
    "delayed_one": {"Num_of_Delayed_Payment": ["3", "3", "5", None]},
    "limit_tie": {"Changed_Credit_Limit": ["1", "1", "4", "4", "9", None]},
    "limit_one": {"Changed_Credit_Limit": ["2", "2", "7", "_"]},
    "behaviour_one": {"Payment_Behaviour": ["a", "a", "b", None]},
    "behaviour_tie": {"Payment_Behaviour": [None, "a", "b", None]},
    "history_gaps": {"Credit_History_Age": [None, "22 Years and 2 Months", None, "22 Years and 4 Months", "22 Years and 5 Months", None, "22 Years and 7 Months", "22 Years and 8 Months"]},
    "history_min": {"Credit_History_Age": ["25 Years and 0 Months", "22 Years and 2 Months", "22 Years and 3 Months", "22 Years and 4 Months"]},
    "minpay_no": {"Payment_of_Min_Amount": ["Yes", "No", "NM", "maybe"]},
    "minpay_yes": {"Payment_of_Min_Amount": ["Yes", "Yes", "No", "NM"]},
    "income": {"Annual_Income": ["120", "120", "9999", "777", "240", "240"], "Monthly_Inhand_Salary": ["10", "10", "10", None, "20", "20"]},
    "balance": {"Monthly_Balance": ["10", "__-3__", "30", "1e5"]},
    "rate": {"Interest_Rate": ["3", "3", "4", "5000"]},
    "invested": {"Amount_invested_monthly": ["1", None, "2", "10", "20"]},
    "mix": {"Credit_Mix": ["_", "Good", "_", "Bad"]},
    "loans": {"Type_of_Loan": ["Auto Loan, and Home Loan", None, "No Loan", "Boat Loan"]},
}


@pytest.fixture(scope="module", params=CONFIGS, ids=["plain", "segmented"])
def repaired(request, spark):
    return cleaned(spark, VECTORS, request.param)


def test_forward_backward_fill(repaired):
    assert column(repaired, "ffill", "Occupation") == ["Baker", "Baker", "Baker", "Baker", "Pilot", "Pilot"]


def test_two_sided_mask_then_fill(repaired):
    assert column(repaired, "accounts", "Num_Bank_Accounts") == [1, 2, 3, 4, 4]


def test_delayed_payment_modes(repaired):
    assert column(repaired, "delayed_tie", "Num_of_Delayed_Payment")[-1] == 2
    assert column(repaired, "delayed_neg", "Num_of_Delayed_Payment")[-1] == -1
    assert column(repaired, "delayed_one", "Num_of_Delayed_Payment")[-1] == 3


def test_credit_limit_modes(repaired):
    assert column(repaired, "limit_tie", "Changed_Credit_Limit")[-1] == pytest.approx(2.5)
    assert column(repaired, "limit_one", "Changed_Credit_Limit")[-1] == pytest.approx(2.0)


def test_payment_behaviour(repaired):
    assert column(repaired, "behaviour_one", "Payment_Behaviour") == ["a", "a", "a", "a"]
    assert column(repaired, "behaviour_tie", "Payment_Behaviour") == ["a", "a", "b", "b"]


def test_history_ramp(repaired):
    assert column(repaired, "history_gaps", "Credit_History_Age") == list(range(265, 273))
    assert column(repaired, "history_min", "Credit_History_Age") == [265, 266, 267, 268]


def test_min_payment(repaired):
    assert column(repaired, "minpay_no", "Payment_of_Min_Amount") == ["Yes", "No", "No", "No"]
    assert column(repaired, "minpay_yes", "Payment_of_Min_Amount") == ["Yes", "Yes", "No", "Yes"]


def test_income_and_salary(repaired):
    assert column(repaired, "income", "Annual_Income") == [120, 120, 120, 120, 240, 240]
    assert column(repaired, "income", "Monthly_Inhand_Salary") == [10, 10, 10, 10, 20, 20]


def test_median_fills(repaired):
    assert column(repaired, "balance", "Monthly_Balance") == [10, 20, 30, 20]
    assert column(repaired, "rate", "Interest_Rate") == [3.5] * 4
    assert column(repaired, "invested", "Amount_invested_monthly") == [1, 6, 2, 10, 20]


def test_placeholder_fill(repaired):
    assert column(repaired, "mix", "Credit_Mix") == ["Good", "Good", "Good", "Bad"]


def test_loan_slots_fill_per_slot(repaired):
    assert column(repaired, "loans", "Last_Loan_1") == ["Home Loan", "Home Loan", "Home Loan", "Boat Loan"]
    assert column(repaired, "loans", "Last_Loan_2") == ["Auto Loan"] * 4
    assert column(repaired, "loans", "Num_of_Loan") == [2, 0, 1, 1]


@pytest.mark.parametrize("cfg", CONFIGS, ids=["plain", "segmented"])
def test_robust_age_scores_with_fallback(spark, cfg):
    # customers' MADs are 0 and 0.5, so the fallback divisor is 0.5
    customers = {
        "a": {"Age": ["4", "4", "4", "5", "90"]},
        "b": {"Age": ["5", "5", None, "5"]},
        "c": {"Age": ["1", "2"]},
    }
    df, ent = C.segmented_parse(panel(spark, customers), "_c0", (), cfg)
    rows = C.robust_scores(df, ent, ["Age"]).orderBy("_c0").select("Customer_ID", "_z_Age").collect()
    z = {}
    for r in rows:
        z.setdefault(r[0], []).append(r[1])
    assert z["a"] == [0, 0, 0, 2, 172]
    assert z["b"] == [0, 0, None, 0]
    assert z["c"] == [-1, 1]


def test_exact_medians_of_large_groups_match_sorting(spark):
    import random

    rnd = random.Random(7)
    data = []
    for g, n in (("big", 3001), ("even", 2000), ("ties", 1500)):
        for _ in range(n):
            v = float(rnd.randint(0, 3)) if g == "ties" else rnd.gauss(0, 10)
            data.append((g, v))
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: r["_med"] for r in exact_medians(df, ["g"], "v", accuracy=100).collect()}
    for g in ("big", "even", "ties"):
        vals = sorted(v for gg, v in data if gg == g)
        n = len(vals)
        want = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert got[g] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_null_keys_are_left_alone(spark):
    customers = {None: {"Occupation": [None, "Baker"], "Interest_Rate": ["3", "9"]}}
    out = C.clean_panel(panel(spark, customers), "_c0", (), ScaleConfig()).orderBy("_c0").collect()
    assert [r["Occupation"] for r in out] == [None, "Baker"]
    assert [r["Interest_Rate"] for r in out] == [3.0, 9.0]


def test_plan_has_no_python_and_partitioned_windows(spark, small):
    from panelprep.plans.panel_jobs import clean_with_order

    plan = clean_with_order(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        assert "], [], [" not in line


def test_filter_columns_reach_the_scan(spark, small):
    from panelprep.plans.panel_jobs import age_in_range

    plan = age_in_range(spark, small)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<_c0:bigint,Customer_ID:string,Age:string>" in scan


def test_large_customers_apart_from_others(spark, small):
    from panelprep.plans.panel_jobs import fill_occupation, robust_age_scores

    split = ScaleConfig(hot_rows=100, chunk_rows=40)
    for job in (fill_occupation, robust_age_scores):
        want, got = (sorted(map(tuple, job(spark, small, cfg).collect()), key=lambda r: r[0]) for cfg in (ScaleConfig(), split))
        assert got == want


def test_rows_of_large_customers_stay_spread_for_sketch_masks(spark, small):
    from panelprep.plans.panel_jobs import approx_robust_outlier_masks

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs = [approx_robust_outlier_masks(spark, small, cfg=cfg) for cfg in (ScaleConfig(), ScaleConfig(hot_rows=100, chunk_rows=40))]
        for job in jobs:
            plan = job._jdf.queryExecution().executedPlan().toString().splitlines()
            below = [b for a, b in zip(plan, plan[1:]) if re.search(r"Exchange hashpartitioning\(Customer_ID#\d+, \d+\)", a)]
            assert all("Aggregate" in b for b in below), below
        want, got = (sorted(map(tuple, job.collect()), key=lambda r: r[0]) for job in jobs)
        assert got == want and any(None in r[2:] for r in got)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_clean_of_some_columns_leaves_out_the_rest(spark, small):
    from panelprep.plans.panel_jobs import clean_with_order

    assert clean_with_order(spark, small, columns=["Customer_ID", "Age"]).columns == ["_c0", "Customer_ID", "Age"]


def test_large_tables_are_grouped_in_more_tasks(spark):
    rows = spark.range(100).selectExpr("id AS pos", "id DIV 4 AS customer")
    (df, _), = by_size(rows, ["customer"], "pos", ScaleConfig(task_rows=5))
    assert df.rdd.getNumPartitions() == 20


def test_statistics_of_a_customer_are_taken_at_once(spark):
    # each window step copies all rows of the table once more
    plan = C.clean_panel(panel(spark, VECTORS))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"^\W*Window ", plan, re.M)) <= 5


def test_statistics_with_ties_and_nulls(spark):
    values = {"a": [3.0, 1.0, 3.0, 1.0, 9.0, None], "b": [None], "c": [2.0, 8.0]}
    rows = [(k, i, v) for k, vs in values.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "customer string, pos int, v double")
    for cfg in (ScaleConfig(), ScaleConfig(hot_rows=0)):
        got = {}
        for part, ent in by_size(df, ["customer"], "pos", cfg):
            for r in with_statistics(part, ent, ["v"], ["v"], ["v"]).collect():
                got[r["customer"]] = [r[f"_{s}_v"] for s in ("m", "d", "e", "min", "mean", "mid")] + [r["_n_v"] or 0]
        assert got == {"a": [3, 2, 6, 1, 2, 2, 2], "b": [None] * 6 + [0], "c": [5, 3, 3, 2, 5, 5, 2]}
