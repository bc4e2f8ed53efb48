"""Jobs over the raw credit panel table ``credit_months``.

Each job takes a Spark session and the folder holding the tables, and
returns a DataFrame.  Row-level jobs are single projections; per-customer
jobs use the skew-aware operators; whole-table jobs are one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.config import DEFAULT, ScaleConfig
from panelprep.functions import duration_months, is_code, list_length, parse_dirty_number, read_number, to_long
from panelprep.operators.entity import Entity, with_group_stats
from panelprep.operators.robust import relative_deviation, robust_z
from panelprep.plans import credit as C
from panelprep.sources.tables import read_table

PANEL = "credit_months"
KEY = "Customer_ID"
POS = "_c0"


def panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PANEL)


# ---------------------------------------------------------------------------
# Cell rules, one row per panel row
# ---------------------------------------------------------------------------


def age_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Age parsed (underscores removed, truncated) and kept in (0, 100]."""
    return panel(spark, folder).select(POS, KEY, F.col("Age").alias("age_raw"), C.age_value("Age").alias("Age"))


def parse_dirty_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The six numeric columns that carry stray underscores, parsed."""
    df = panel(spark, folder)
    longs = ["Age", "Num_of_Loan", "Num_of_Delayed_Payment"]
    doubles = ["Annual_Income", "Outstanding_Debt", "Amount_invested_monthly"]
    cols = {c: to_long(parse_dirty_number(c)) for c in longs} | {c: parse_dirty_number(c) for c in doubles}
    order = ["Age", "Annual_Income", "Num_of_Loan", "Num_of_Delayed_Payment", "Outstanding_Debt", "Amount_invested_monthly"]
    return df.select(POS, KEY, *[cols[c].alias(c) for c in order])


def null_placeholder_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation, Credit_Mix and Changed_Credit_Limit without placeholders."""
    df = panel(spark, folder)
    return df.select(
        POS,
        KEY,
        C.null_sentinels("Occupation", [C.OCCUPATION_PLACEHOLDER]).alias("Occupation"),
        C.null_sentinels("Credit_Mix", [C.UNDERSCORE_PLACEHOLDER]).alias("Credit_Mix"),
        read_number(C.null_sentinels("Changed_Credit_Limit", [C.UNDERSCORE_PLACEHOLDER])).alias("Changed_Credit_Limit"),
    )


def bank_accounts_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    """Bank-account count read as a number, negatives blanked."""
    return panel(spark, folder).select(POS, KEY, C.accounts_value("Num_Bank_Accounts").alias("Num_Bank_Accounts"))


def check_payment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Payment_Behaviour kept only when made of ASCII letters and underscores."""
    return panel(spark, folder).select(POS, KEY, C.behaviour_code("Payment_Behaviour").alias("Payment_Behaviour"))


def check_monthly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly_Balance kept only when written as a plain decimal."""
    return panel(spark, folder).select(POS, KEY, C.plain_decimal("Monthly_Balance").alias("Monthly_Balance"))


def recode_min_payment_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Payment_of_Min_Amount as 1 (Yes), 0 (No) or null."""
    return panel(spark, folder).select(POS, KEY, C.min_payment_flag("Payment_of_Min_Amount").cast("int").alias("min_payment"))


def count_loan_types(spark: SparkSession, folder: str) -> DataFrame:
    """Num_of_Loan replaced by the number of listed loan kinds."""
    return panel(spark, folder).select(POS, KEY, list_length("Type_of_Loan", ", ").alias("Num_of_Loan"))


def spread_loan_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The loan list over nine right-aligned slots (Last_Loan_1 = last)."""
    items = C.loan_items("Type_of_Loan")
    return panel(spark, folder).select(POS, KEY, *[F.try_element_at(items, F.lit(-i)).alias(s) for i, s in enumerate(C.SLOTS, 1)])


def credit_history_months(spark: SparkSession, folder: str) -> DataFrame:
    """Credit_History_Age text as a number of months."""
    return panel(spark, folder).select(POS, KEY, duration_months("Credit_History_Age").alias("history_months"))


def encode_credit_label(spark: SparkSession, folder: str) -> DataFrame:
    """Credit score as class index and one-hot vector (Good, Poor, Standard)."""
    from panelprep.operators.metrics import onehot

    df = panel(spark, folder)
    return df.select(POS, "Credit_Score", C.label_index("Credit_Score").alias("label_index"), onehot(F.col("Credit_Score"), C.CLASSES).alias("label_onehot"))


# ---------------------------------------------------------------------------
# Whole-table figures
# ---------------------------------------------------------------------------


def panel_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and column count once the saved index is dropped."""
    df = panel(spark, folder)
    n_columns = len([c for c in df.columns if c != POS])
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).withColumn("n_columns", F.lit(n_columns).cast("int"))


def largest_customers(spark: SparkSession, folder: str, top: int = 20, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """The customer codes with the most rows: a report on the skew that the
    per-customer repairs must absorb (catch-all codes, repeated records).

    One row per reported code, largest first: Customer_ID, n_rows,
    share (of all panel rows), n_ids (distinct record IDs), and hot and
    n_segments, how the repairs would split it under ``cfg``.  Record IDs
    are counted for the reported codes alone.
    """
    df = panel(spark, folder)
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    sizes = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    largest = sizes.orderBy(F.desc("n_rows"), KEY).limit(top)
    same = F.col(KEY).eqNullSafe(F.col("_key"))
    ids = df.join(F.broadcast(largest.select(F.col(KEY).alias("_key"))), same).groupBy("_key").agg(F.countDistinct("ID").alias("_ids"))
    ranked = largest.join(F.broadcast(ids), same).crossJoin(F.broadcast(total)).orderBy(F.desc("n_rows"), KEY)
    hot = F.col("n_rows") > cfg.hot_rows
    segments = F.when(hot, F.least(F.lit(cfg.max_segments), F.ceil(F.col("n_rows") / cfg.chunk_rows))).otherwise(F.lit(1))
    return ranked.select(
        KEY,
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") / F.col("_total")).alias("share"),
        F.col("_ids").cast("long").alias("n_ids"),
        hot.alias("hot"),
        segments.cast("long").alias("n_segments"),
    )


def max_loan_list_length(spark: SparkSession, folder: str) -> DataFrame:
    """The longest loan list and how many rows reach it."""
    n = list_length("Type_of_Loan", ", ")
    per = panel(spark, folder).groupBy(n.alias("_n")).agg(F.count(F.lit(1)).alias("_c"))
    return per.agg(F.max("_n").cast("long").alias("max_items"), F.max_by("_c", "_n").cast("long").alias("n_rows_at_max"))


def _raw_readings() -> dict[str, tuple[Column, Column]]:
    """Per raw column: (the plain reading of the cell, is the cell invalid)."""
    dirty = ["Age", "Annual_Income", "Num_of_Loan", "Num_of_Delayed_Payment", "Outstanding_Debt", "Amount_invested_monthly"]
    numeric = [
        "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate", "Delay_from_due_date",
        "Num_Credit_Inquiries", "Credit_Utilization_Ratio", "Total_EMI_per_month",
    ]
    out: dict[str, tuple[Column, Column]] = {}
    for c in dirty:
        r = parse_dirty_number(c)
        out[c] = (r, r.isNull())
    for c in numeric:
        r = read_number(c)
        out[c] = (r, r.isNull())
    occ = F.col("Occupation")
    out["Occupation"] = (occ, occ == C.OCCUPATION_PLACEHOLDER)
    mix = F.col("Credit_Mix")
    out["Credit_Mix"] = (mix, mix == C.UNDERSCORE_PLACEHOLDER)
    ccl = read_number(C.null_sentinels("Changed_Credit_Limit", [C.UNDERSCORE_PLACEHOLDER]))
    out["Changed_Credit_Limit"] = (ccl, ccl.isNull())
    out["Payment_Behaviour"] = (F.col("Payment_Behaviour"), ~is_code("Payment_Behaviour"))
    bal = C.plain_decimal("Monthly_Balance")
    out["Monthly_Balance"] = (bal, bal.isNull())
    hist = duration_months("Credit_History_Age")
    out["Credit_History_Age"] = (hist, hist.isNull())
    pay = F.col("Payment_of_Min_Amount")
    out["Payment_of_Min_Amount"] = (pay, ~pay.isin("Yes", "No"))
    return out


def _unpivot(row: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """One row per name from a one-row table with ``<field>_<name>`` columns."""
    items = [F.struct(F.lit(n).alias("column"), *[F.col(f"{f}__{n}").alias(f) for f in fields]) for n in names]
    return row.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def dirty_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column, the null cells and the cells the cleaning rejects."""
    df = panel(spark, folder)
    readings = _raw_readings()
    aggs = []
    for c in C.RAW_COLUMNS:
        raw = F.col(c)
        invalid = readings[c][1] if c in readings else F.lit(False)
        aggs.append(F.count(F.when(raw.isNull(), 1)).cast("long").alias(f"n_null__{c}"))
        aggs.append(F.count(F.when(raw.isNotNull() & invalid, 1)).cast("long").alias(f"n_invalid__{c}"))
    return _unpivot(df.agg(*aggs), C.RAW_COLUMNS, ["n_null", "n_invalid"])


FILL_COUNT_COLUMNS = [c for c in C.CLEAN_COLUMNS if c in C.RAW_COLUMNS and c not in ("ID", "Customer_ID", "Credit_Score")]


def cleaning_fill_counts(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """Per cleaned column: cells missing before, filled, changed, missing after.

    The raw readings are a narrow projection of the panel joined to the
    cleaned rows by the row position, then one aggregate counts all
    columns.  Each reading is null exactly when the raw cell counts as
    missing (null or invalid).
    """
    raw = panel(spark, folder)
    readings = _raw_readings()
    extra = {}
    for c in FILL_COUNT_COLUMNS:
        plain, invalid = readings[c]
        extra[f"plain__{c}"] = F.when(F.col(c).isNotNull() & ~F.coalesce(invalid, F.lit(False)), plain)
    side = raw.select(POS, *[v.alias(k) for k, v in extra.items()])
    clean = C.clean_panel(raw, POS, (), cfg).join(side, POS)
    aggs = []
    for c in FILL_COUNT_COLUMNS:
        plain, after = F.col(f"plain__{c}"), F.col(c)
        before_missing = plain.isNull()
        if clean.schema[c].dataType.typeName() in ("double", "long", "integer"):
            a, b = after.cast("double"), plain.cast("double")
            differs = after.isNull() | (F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
        else:
            differs = after.isNull() | (after.cast("string") != plain.cast("string"))
        aggs += [
            F.count(F.when(before_missing, 1)).cast("long").alias(f"n_missing_before__{c}"),
            F.count(F.when(before_missing & after.isNotNull(), 1)).cast("long").alias(f"n_filled__{c}"),
            F.count(F.when(~before_missing & differs, 1)).cast("long").alias(f"n_changed__{c}"),
            F.count(F.when(after.isNull(), 1)).cast("long").alias(f"n_missing_after__{c}"),
        ]
    return _unpivot(clean.agg(*aggs), FILL_COUNT_COLUMNS, ["n_missing_before", "n_filled", "n_changed", "n_missing_after"])


# ---------------------------------------------------------------------------
# Per-customer statistics
# ---------------------------------------------------------------------------


def _one_per_customer(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(KEY).agg(F.count(F.lit(1)).cast("long").alias("n_rows"), *[F.first(c, True).alias(c) for c in cols])


def customer_medians(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """Exact per-customer medians of interest rate, investment and balance."""
    meds = {
        "interest_rate_median": F.col("Interest_Rate"),
        "invested_median": F.col("Amount_invested_monthly"),
        "balance_median": F.col("Monthly_Balance"),
    }
    df = C.per_customer(panel(spark, folder), lambda df, ent: with_group_stats(df, ent, medians=meds), POS, cfg)
    return _one_per_customer(df, list(meds))


def approx_customer_medians(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per-customer medians from mergeable quantile sketches (rank error
    below 1/accuracy of the customer's values), with exact row counts."""
    df = C.parse_panel(panel(spark, folder))
    cols = {"interest_rate_median": "Interest_Rate", "invested_median": "Amount_invested_monthly", "balance_median": "Monthly_Balance"}
    return df.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *[F.percentile_approx(c, 0.5, accuracy).cast("double").alias(n) for n, c in cols.items()],
    )


MAD_INPUTS = {"age": "Age", "accounts": "Num_Bank_Accounts", "cards": "Num_Credit_Card", "emi": "Total_EMI_per_month"}


def _mads(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    def deviations(df: DataFrame, ent: Entity) -> DataFrame:
        df = with_group_stats(df, ent, medians={f"_m_{n}": F.col(c).cast("double") for n, c in MAD_INPUTS.items()})
        away = {f"{n}_mad": F.abs(F.col(c).cast("double") - F.col(f"_m_{n}")) for n, c in MAD_INPUTS.items()}
        return with_group_stats(df, ent, medians=away)

    return C.per_customer(panel(spark, folder), deviations, POS, cfg)


def customer_mads(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """Per-customer median absolute deviation of the four masked columns."""
    df = _mads(spark, folder, cfg)
    cols = [f"{n}_mad" for n in MAD_INPUTS]
    return df.groupBy(KEY).agg(*[F.first(c, True).alias(c) for c in cols])


def max_customer_mad(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """The largest customer MAD of each masked column (fallback divisors)."""
    df = _mads(spark, folder, cfg)
    return df.agg(*[F.max(f"{n}_mad").alias(f"{n}_fallback") for n in MAD_INPUTS])


def customer_modes(spark: SparkSession, folder: str) -> DataFrame:
    """All most frequent delayed-payment values and behaviour codes.

    Both columns are counted together.  Values with equal counts are gathered,
    and each customer keeps those with the highest count; rows without a
    customer form a group of their own.
    """
    delayed, behaviour = F.col("Num_of_Delayed_Payment").cast("double"), F.col("Payment_Behaviour")
    none = lambda kind: F.lit(None).cast(kind)
    cells = F.array(F.struct(delayed.alias("delayed"), none("string").alias("behaviour")), F.struct(none("double").alias("delayed"), behaviour.alias("behaviour")))
    counts = C.parse_panel(panel(spark, folder)).select(KEY, F.explode(cells).alias("cell")).select(KEY, "cell.*").groupBy(KEY, "delayed", "behaviour").agg(F.count(F.lit(1)).alias("n"))
    ties = counts.groupBy(KEY, "n").agg(F.collect_list("delayed").alias("delayed"), F.collect_list("behaviour").alias("behaviour"))

    def modes(values: str, kind: str) -> Column:
        top = F.max_by(values, F.when(F.size(values) > 0, F.col("n")))
        return F.coalesce(F.array_sort(top), F.array().cast(f"array<{kind}>"))

    return ties.groupBy(KEY).agg(modes("delayed", "double").alias("delayed_modes"), modes("behaviour", "string").alias("behaviour_modes"))


def income_min_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest most frequent income per (customer, monthly salary)."""
    df = C.parse_panel(panel(spark, folder)).where(F.col("Monthly_Inhand_Salary").isNotNull())
    sal, inc = "Monthly_Inhand_Salary", "Annual_Income"
    counts = df.groupBy(KEY, sal, inc).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(KEY, sal).agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.max(F.when(F.col(inc).isNotNull(), F.struct(F.col("_c").alias("c"), (-F.col(inc)).alias("neg")))).alias("_b"),
    )
    return best.select(KEY, F.col(sal).alias("salary"), "n_rows", (-F.col("_b.neg")).alias("income_mode"))


def robust_age_scores(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """Per-customer robust z-score of age with the global fallback."""
    parts = C.parsed_by_size(panel(spark, folder), POS, (), cfg)
    fallback = C.common_fallbacks(parts, ["Age"]) if len(parts) > 1 else None
    df = reduce(DataFrame.unionByName, [C.robust_scores(part, ent, ["Age"], fallback) for part, ent in parts])
    return df.select(POS, KEY, "Age", F.col("_z_Age").alias("age_z"))


def income_relative_deviation(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """Relative deviation of parsed income from the customer's median."""
    df = C.per_customer(panel(spark, folder), lambda df, ent: with_group_stats(df, ent, medians={"_m": F.col("Annual_Income")}), POS, cfg)
    dev = relative_deviation(F.col("Annual_Income"), F.col("_m"))
    return df.select(POS, KEY, F.col("Annual_Income").alias("income"), dev.alias("deviation"), F.coalesce(dev > C.INCOME_SPIKE_RATIO, F.lit(False)).alias("spike"))


def approx_robust_outlier_masks(spark: SparkSession, folder: str, accuracy: int = 10_000, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """Outlier masks of age, accounts, cards and instalments from sketch
    medians and MADs, for customers too large for exact medians.

    Statistics are per-customer aggregates of mergeable sketches.  Those of
    large customers are combined across tasks and sent to all rows, which
    stay spread over segments; only ordinary customers are kept together.
    """
    names = list(C.MASKED)
    median = lambda x, out: F.percentile_approx(x, 0.5, accuracy).alias(out)
    dev = {c: F.abs(F.col(c).cast("double") - F.col(f"_m_{c}")) for c in names}
    parts = []
    for df, ent in C.parsed_by_size(panel(spark, folder), POS, (), cfg):
        keys, sent = ([KEY], F.broadcast) if ent.has_hot else ([KEY, ent.seg], lambda stats: stats)
        df = df.join(sent(df.groupBy(*keys).agg(*[median(F.col(c).cast("double"), f"_m_{c}") for c in names])), keys, "left")
        mads = df.groupBy(*keys).agg(*[median(dev[c], f"_d_{c}") for c in names], *[F.max(dev[c]).alias(f"_e_{c}") for c in names])
        parts.append((df.join(sent(mads), keys, "left"), mads.select(*[f"_d_{c}" for c in names])))
    fallback = reduce(DataFrame.unionByName, [mads for _, mads in parts]).agg(*[F.max(f"_d_{c}").alias(f"_F_{c}") for c in names])
    df = reduce(DataFrame.unionByName, [df for df, _ in parts]).crossJoin(F.broadcast(fallback))
    out = {}
    for c in names:
        z = robust_z(F.col(c).cast("double"), F.col(f"_m_{c}"), F.col(f"_d_{c}"), F.col(f"_e_{c}") == 0, F.col(f"_F_{c}"))
        out[c] = C.mask_where(F.col(c), z, *C.MASKED[c])
    return df.select(POS, KEY, *[out[c].alias(c) for c in names])


# ---------------------------------------------------------------------------
# Repairs (each equal to its column of the full clean)
# ---------------------------------------------------------------------------


def clean_with_order(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT, columns=C.CLEAN_COLUMNS) -> DataFrame:
    """The clean of ``columns`` keyed by the saved row position."""
    return C.clean_panel(panel(spark, folder), POS, (), cfg, columns=columns)


def _columns(*cols):
    def job(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
        return clean_with_order(spark, folder, cfg, [KEY, *cols])

    return job


repair_age = _columns("Age")
repair_bank_accounts = _columns("Num_Bank_Accounts")
repair_credit_cards = _columns("Num_Credit_Card")
mask_emi_outliers = _columns("Total_EMI_per_month")
repair_income_salary = _columns("Annual_Income", "Monthly_Inhand_Salary")
fill_occupation = _columns("Occupation")
fill_credit_mix = _columns("Credit_Mix")
fill_credit_inquiries = _columns("Num_Credit_Inquiries")
repair_loan_slots = _columns(*C.SLOTS)
repair_delayed_payments = _columns("Num_of_Delayed_Payment")
repair_credit_limit_change = _columns("Changed_Credit_Limit")
repair_amount_invested = _columns("Amount_invested_monthly")
repair_monthly_balance = _columns("Monthly_Balance")
repair_interest_rate = _columns("Interest_Rate")
repair_payment_behaviour = _columns("Payment_Behaviour")
repair_credit_history_age = _columns("Credit_History_Age")
repair_min_payment = _columns("Payment_of_Min_Amount")

_DOCS = {
    "repair_age": "Age parsed, range-checked, robust outliers masked, gaps filled per customer.",
    "repair_bank_accounts": "Bank accounts: negatives dropped, two-sided outliers masked, gaps filled.",
    "repair_credit_cards": "Credit cards: two-sided outliers masked, gaps filled per customer.",
    "mask_emi_outliers": "Monthly instalments: extreme high outliers blanked, not refilled.",
    "repair_income_salary": "Income from the salary group's mode, spikes removed, both filled.",
    "fill_occupation": "Occupation placeholders filled from the customer's neighbouring months.",
    "fill_credit_mix": "Credit mix placeholders filled from the customer's neighbouring months.",
    "fill_credit_inquiries": "Credit inquiries filled from neighbouring months, as integers.",
    "repair_loan_slots": "Nine loan slots, 'No Loan' blanked, each filled per customer.",
    "repair_delayed_payments": "Delayed payments filled with the mode or truncated median of modes.",
    "repair_credit_limit_change": "Credit-limit change filled with the mode or mean of modes.",
    "repair_amount_invested": "Monthly investment gaps filled with the customer's median.",
    "repair_monthly_balance": "Malformed balances blanked and filled with the customer's median.",
    "repair_interest_rate": "Interest rate overwritten with the customer's median.",
    "repair_payment_behaviour": "Payment behaviour: the single mode, or neighbouring months on ties.",
    "repair_credit_history_age": "Credit-history months rebuilt as a one-month-per-row ramp.",
    "repair_min_payment": "Minimum-payment flag filled with the customer's majority, No on ties.",
}
for _name, _doc in _DOCS.items():
    globals()[_name].__doc__ = _doc
    globals()[_name].__name__ = _name


def clean_credit_panel(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """The 33-column clean table of the panel, one row per panel row."""
    return C.clean_credit_panel(panel(spark, folder), cfg)
