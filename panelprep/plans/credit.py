"""The credit-panel preset: raw monthly customer records to a clean table.

The raw panel holds one row per customer and month, every field as text,
plus an order column (the saved row position).  ``parse_panel`` reads each
field with the cell rules; the ``repair_*`` steps repair each customer's
months; ``clean_credit_panel`` chains them into the 33-column clean table.

Every step keeps one output row per input row.  Customers are grouped by
exact ``Customer_ID``; "earlier" means a smaller order value.  Skewed
customers (a catch-all code may hold a large share of all rows) are handled
by ``panelprep.operators.entity``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelprep.config import DEFAULT, ScaleConfig
from panelprep.functions import (
    decimal_or_null,
    duration_months,
    finite,
    in_range,
    is_code,
    list_length,
    null_sentinels,
    parse_dirty_number,
    read_number,
    read_plain_decimal,
    split_list,
    strip_prefix,
    to_long,
)
from panelprep.operators.entity import (
    HOT,
    SEG,
    Entity,
    by_size,
    fill_forward_backward,
    segment,
    settled,
    with_group_stats,
    with_positions,
    with_statistics,
)
from panelprep.operators.robust import fallback_row, mask_where, relative_deviation, robust_z, with_robust_scores
from panelprep.operators.stage import checkpoint

# The 28 panel columns of a raw export, in export order.
RAW_COLUMNS = [
    "ID", "Customer_ID", "Month", "Name", "Age", "SSN", "Occupation", "Annual_Income",
    "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate", "Num_of_Loan",
    "Type_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly",
    "Payment_Behaviour", "Monthly_Balance", "Credit_Score",
]

N_SLOTS = 9
SLOTS = [f"Last_Loan_{i}" for i in range(1, N_SLOTS + 1)]

# The 33 columns of the clean table, in output order.
CLEAN_COLUMNS = [
    "ID", "Customer_ID", "Age", "Occupation", "Annual_Income", "Monthly_Inhand_Salary",
    "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix",
    "Outstanding_Debt", "Credit_Utilization_Ratio", "Credit_History_Age", "Payment_of_Min_Amount",
    "Total_EMI_per_month", "Amount_invested_monthly", "Payment_Behaviour", "Monthly_Balance",
    *reversed(SLOTS), "Credit_Score",
]

# Placeholder tokens that stand for a missing value in a column.
OCCUPATION_PLACEHOLDER = "_______"
UNDERSCORE_PLACEHOLDER = "_"
NO_LOAN = "No Loan"
# Credit-score classes, in label order.
CLASSES = ["Good", "Poor", "Standard"]

# Outlier rules: robust-score threshold and whether both tails count.
AGE_RULE = (80.0, False)
ACCOUNTS_RULE = (2.0, True)
CARDS_RULE = (2.0, True)
EMI_RULE = (10000.0, False)
INCOME_SPIKE_RATIO = 500.0
AGE_RANGE = dict(lo=0, hi=100, lo_open=True)


# ---------------------------------------------------------------------------
# Cell rules
# ---------------------------------------------------------------------------


def age_value(c) -> Column:
    """Age text: underscores removed, truncated, kept in (0, 100]."""
    return in_range(to_long(parse_dirty_number(c)), **AGE_RANGE)


def accounts_value(c) -> Column:
    """Bank-account count: a number truncated toward zero, negatives null."""
    return in_range(to_long(read_number(c)), lo=0)


def plain_decimal(c) -> Column:
    """A plain decimal (no exponent, no white space) read as double."""
    return read_plain_decimal(c)


def behaviour_code(c) -> Column:
    """A payment-behaviour code of ASCII letters and underscores, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_code(c), c)


def min_payment_flag(c) -> Column:
    """1 for exactly 'Yes', 0 for exactly 'No', anything else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0))


def loan_items(c) -> Column:
    """Loan kinds listed in a ``Type_of_Loan`` text, 'and ' prefixes removed."""
    return strip_prefix(split_list(c, ", "), "and ")


def label_index(c) -> Column:
    """Class index of a credit-score label (exact match), else null."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for i, name in enumerate(CLASSES):
        out = F.when(c == name, F.lit(i)) if out is None else out.when(c == name, F.lit(i))
    return out.cast("int")


# Numeric fields and how their text is read: "dirty" removes underscores
# first, "plain" accepts plain decimals only, "number" any decimal.
_NUMERIC_READS = {
    "Age": "dirty",
    "Annual_Income": "dirty",
    "Monthly_Inhand_Salary": "number",
    "Num_Bank_Accounts": "number",
    "Num_Credit_Card": "number",
    "Interest_Rate": "number",
    "Delay_from_due_date": "number",
    "Num_of_Delayed_Payment": "dirty",
    "Changed_Credit_Limit": "number",
    "Num_Credit_Inquiries": "number",
    "Outstanding_Debt": "dirty",
    "Credit_Utilization_Ratio": "number",
    "Total_EMI_per_month": "number",
    "Amount_invested_monthly": "dirty",
}
_LONGS = {"Age", "Num_Bank_Accounts", "Num_Credit_Card", "Delay_from_due_date"}


def parse_panel(raw: DataFrame, pos: str = "_c0", keep: tuple[str, ...] = ()) -> DataFrame:
    """Read every raw field with its cell rule (no cross-row logic).

    Keeps ``pos`` and the columns in ``keep`` unchanged; loan slots are the
    list spread over nine right-aligned slots with 'No Loan' blanked.  The
    reading runs in three projections so that each cell is cast once and
    the range checks reuse the cast value instead of repeating it.
    """
    carried = [F.col(pos), *[F.col(k) for k in keep]]
    reads = {}
    for name, how in _NUMERIC_READS.items():
        text = F.col(name)
        if name == "Changed_Credit_Limit":
            text = null_sentinels(text, [UNDERSCORE_PLACEHOLDER])
        if how == "dirty":
            text = F.replace(text, F.lit("_"), F.lit(""))
        reads[f"_r_{name}"] = decimal_or_null(text)
    first = raw.select(
        *carried,
        F.col("ID").cast("string").alias("ID"),
        F.col("Customer_ID").cast("string").alias("Customer_ID"),
        null_sentinels("Occupation", [OCCUPATION_PLACEHOLDER]).alias("Occupation"),
        list_length("Type_of_Loan", ", ").alias("Num_of_Loan"),
        null_sentinels("Credit_Mix", [UNDERSCORE_PLACEHOLDER]).alias("Credit_Mix"),
        duration_months("Credit_History_Age").alias("Credit_History_Age"),
        min_payment_flag("Payment_of_Min_Amount").alias("Payment_of_Min_Amount"),
        behaviour_code("Payment_Behaviour").alias("Payment_Behaviour"),
        read_plain_decimal("Monthly_Balance").alias("Monthly_Balance"),
        loan_items("Type_of_Loan").alias("_items"),
        F.col("Credit_Score").cast("string").alias("Credit_Score"),
        *[c.alias(n) for n, c in reads.items()],
    )
    second = first.select(
        *[c for c in first.columns if not c.startswith("_r_") and c != "_items"],
        *[
            (to_long(finite(F.col(f"_r_{n}"))) if n in _LONGS else finite(F.col(f"_r_{n}"))).alias(n)
            for n in _NUMERIC_READS
        ],
        *[F.try_element_at(F.col("_items"), F.lit(-i)).alias(f"_s_{name}") for i, name in enumerate(SLOTS, start=1)],
    )
    third = second.withColumns(
        {
            "Age": in_range(F.col("Age"), **AGE_RANGE),
            "Num_Bank_Accounts": in_range(F.col("Num_Bank_Accounts"), lo=0),
            **{name: null_sentinels(F.col(f"_s_{name}"), [NO_LOAN]) for name in SLOTS},
        }
    ).drop(*[f"_s_{name}" for name in SLOTS])
    order = [
        "ID", "Customer_ID", "Age", "Occupation", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
        "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
        "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt", "Credit_Utilization_Ratio",
        "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly",
        "Payment_Behaviour", "Monthly_Balance", "Credit_Score", *SLOTS,
    ]
    return third.select(*carried, *order)


def segmented(parsed: DataFrame, pos: str = "_c0", cfg: ScaleConfig = DEFAULT) -> tuple[DataFrame, Entity]:
    """Group the parsed panel by customer, ordered by ``pos``."""
    return segment(parsed, ["Customer_ID"], pos, cfg)


# ---------------------------------------------------------------------------
# Repairs, each on the parsed, segmented panel
# ---------------------------------------------------------------------------

MASKED = {
    "Age": AGE_RULE,
    "Num_Bank_Accounts": ACCOUNTS_RULE,
    "Num_Credit_Card": CARDS_RULE,
    "Total_EMI_per_month": EMI_RULE,
}


def robust_scores(df: DataFrame, ent: Entity, names, fallback: DataFrame | None = None) -> DataFrame:
    """Add ``_z_<name>`` for the masked columns in ``names``."""
    return with_robust_scores(df, ent, {n: F.col(n) for n in names}, fallback)


def mask_outliers(df: DataFrame, names, fallback: DataFrame) -> DataFrame:
    """Blank robust outliers of the masked columns (no fill), by their statistics in ``df``."""
    df = df.crossJoin(F.broadcast(fallback.select(*[f"_F_{n}" for n in names])))
    z = {n: robust_z(F.col(n).cast("double"), *[F.col(f"_{s}_{n}") for s in "md"], F.col(f"_e_{n}") == 0, F.col(f"_F_{n}")) for n in names}
    return df.withColumns({n: mask_where(F.col(n), z[n], *MASKED[n]) for n in names})


def with_sub_min_mode(df: DataFrame, ent: Entity, sub: str, value: str, out: str) -> DataFrame:
    """Smallest most frequent non-null ``value`` within (entity, ``sub``).

    For hot entities the (entity, sub) groups can be as many as their rows,
    so their table is joined by a plain equi-join that adaptive execution
    broadcasts when small and shuffles otherwise.
    """
    if not ent.has_hot:
        return df.withColumn(out, F.mode(value, True).over(ent.sub(sub)))
    v, keys = F.col(value), list(ent.keys)
    counts = df.where(F.col(sub).isNotNull() & v.isNotNull()).groupBy(*keys, sub, value).agg(F.count(F.lit(1)).alias("_smm_n"))
    best = counts.groupBy(*keys, sub).agg(F.max(F.struct(F.col("_smm_n").alias("n"), (-v).alias("neg"))).alias("_smm_b"))
    return df.join(best.select(*keys, sub, (-F.col("_smm_b.neg")).alias(out)), keys + [sub], "left")


def fill_within(df: DataFrame, ent: Entity, sub: str, value: str) -> DataFrame:
    """Forward-backward fill of ``value`` within (entity, ``sub``), in order.

    Hot entities use a carry table per (entity, sub, segment), joined by a
    plain equi-join that adaptive execution sizes at run time.
    """
    w = ent.sub(F.col(sub)).orderBy(ent.pos)
    past = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = F.coalesce(F.last(value, True).over(past), F.first(value, True).over(whole))
    if not ent.has_hot:
        return df.withColumn(value, local)
    keys = list(ent.keys)
    df = settled(df, ent)
    df = df.withColumn("_fw_l", F.last(value, True).over(past))
    pos = F.col(ent.pos)
    nonnull_pos = F.when(F.col(value).isNotNull(), pos)
    per_seg = (
        ent.hot_rows(df)
        .where(F.col(sub).isNotNull())
        .groupBy(*keys, sub, ent.seg)
        .agg(F.max_by(value, nonnull_pos).alias("_fw_last"), F.min_by(value, nonnull_pos).alias("_fw_first"))
    )
    sw = Window.partitionBy(*keys, sub).orderBy(ent.seg)
    carry = per_seg.select(
        *keys,
        sub,
        ent.seg,
        F.last("_fw_last", True).over(sw.rowsBetween(Window.unboundedPreceding, -1)).alias("_fw_c"),
        F.first("_fw_first", True).over(sw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_fw_h"),
    )
    df = df.join(carry, keys + [sub, ent.seg], "left")
    hot_value = F.coalesce("_fw_l", "_fw_c", "_fw_h")
    return df.withColumn(value, F.when(ent.is_hot, hot_value).otherwise(local)).drop("_fw_l", "_fw_c", "_fw_h")


def repair_salary(df: DataFrame, ent: Entity) -> DataFrame:
    """Fill salary within (customer, filled income); null where income is."""
    inc, sal = "Annual_Income", "Monthly_Inhand_Salary"
    df = fill_within(df, ent, inc, sal)
    return df.withColumn(sal, F.when(F.col(inc).isNotNull(), F.col(sal)))


def mode_fills(columns) -> dict[str, Column]:
    """Mode-based fills of those among ``columns``: delayed payments, credit-limit change, min payment."""
    delayed, limit, paid = "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Payment_of_Min_Amount"

    def filled(c: str, tied: Column) -> Column:
        return F.coalesce(c, F.when(F.col(f"_n_{c}") == 1, F.col(f"_min_{c}")).otherwise(tied))

    # the smaller flag, No, wins a tie
    flag = F.coalesce(paid, f"_min_{paid}")
    fills = {
        delayed: lambda: to_long(filled(delayed, to_long(F.col(f"_mid_{delayed}")).cast("double"))),
        limit: lambda: filled(limit, F.col(f"_mean_{limit}")),
        paid: lambda: F.when(flag == 1, F.lit("Yes")).when(flag == 0, F.lit("No")),
    }
    return {c: fill() for c, fill in fills.items() if c in columns}


def behaviour_result() -> Column:
    """Payment_Behaviour once filled: the single mode, else the fill."""
    return F.when(F.col("_n_Payment_Behaviour") == 1, F.col("_min_Payment_Behaviour")).otherwise(F.col("Payment_Behaviour"))


def median_fills(columns) -> dict[str, Column]:
    """Of those among ``columns``: interest rate becomes the customer's
    median; investment and balance gaps take the customer's median."""
    return {n: F.col(f"_m_{n}") if n == "Interest_Rate" else F.coalesce(n, f"_m_{n}") for n in MEDIAN_FILLED if n in columns}


def without_spikes() -> dict[str, Column]:
    """Income and salary, blank where the income is above 500 times the customer's median."""
    spike = F.coalesce(relative_deviation(F.col("Annual_Income"), F.col("_m_Annual_Income")) > INCOME_SPIKE_RATIO, F.lit(False))
    return {n: F.when(~spike, F.col(n)) for n in ("Annual_Income", "Monthly_Inhand_Salary")}


def repair_history(df: DataFrame, ent: Entity) -> DataFrame:
    """Credit-history months as a +1-per-row ramp through the customer's
    smallest stated value (earliest row on a tie)."""
    df = with_positions(df, ent, "_p")
    h = F.col("Credit_History_Age")
    df = with_group_stats(df, ent, aggs={"_anchor": F.min(F.when(h.isNotNull(), F.struct(h.alias("h"), F.col("_p").alias("p"))))})
    ramp = F.col("_anchor.h") + (F.col("_p") - F.col("_anchor.p"))
    return df.withColumn("Credit_History_Age", ramp.cast("long")).drop("_p", "_anchor")


FILLED = ["Occupation", "Credit_Mix", "Num_Credit_Inquiries", *SLOTS]
MEDIAN_FILLED = ["Interest_Rate", "Amount_invested_monthly", "Monthly_Balance"]
MODE_FILLED = ["Num_of_Delayed_Payment", "Changed_Credit_Limit", "Payment_of_Min_Amount", "Payment_Behaviour"]
INCOME = {"Annual_Income", "Monthly_Inhand_Salary"}


def clean_segmented(df: DataFrame, ent: Entity, fallback: DataFrame | None = None, columns=CLEAN_COLUMNS) -> DataFrame:
    """The repairs of ``columns`` on a parsed table of ``parsed_by_size`` (order column kept).

    ``fallback`` holds the whole panel's MAD fallbacks (see ``panel_fallbacks``);
    only the masked columns need it.  All statistics of a customer are taken
    at once, then the ordered repairs share one order of the rows.
    """
    wanted = set(columns) | (INCOME if INCOME & set(columns) else set())
    df = df.select(*[c for c in df.columns if c in wanted or c in ent.keys or c not in CLEAN_COLUMNS])
    if INCOME & wanted:
        df = with_sub_min_mode(df, ent, "Monthly_Inhand_Salary", "Annual_Income", "_inc_mode")
        df = df.withColumn("Annual_Income", F.when(F.col("Monthly_Inhand_Salary").isNotNull(), F.col("_inc_mode"))).drop("_inc_mode")
    df, ent = settled(df, ent), replace(ent, stored=True)
    parsed = df.columns
    masked = [n for n in MASKED if n in wanted]
    medians = [n for n in (*masked, *MEDIAN_FILLED, "Annual_Income") if n in wanted]
    df = with_statistics(df, ent, medians, masked, [n for n in MODE_FILLED if n in wanted])
    if masked:
        df = mask_outliers(df, masked, fallback)
    df = df.withColumns(median_fills(wanted) | mode_fills(wanted) | (without_spikes() if INCOME & wanted else {}))
    df = df.select(*parsed, *[c for c in df.columns if c.endswith("_Payment_Behaviour")])
    if "Credit_History_Age" in wanted:
        df = repair_history(df, ent)
    filled = ["Age", "Num_Bank_Accounts", "Num_Credit_Card", "Annual_Income", "Payment_Behaviour", *FILLED]
    if fills := {n: F.col(n) for n in filled if n in wanted}:
        df = fill_forward_backward(df, ent, fills)
    if "Payment_Behaviour" in wanted:
        df = df.withColumn("Payment_Behaviour", behaviour_result())
    if "Num_Credit_Inquiries" in wanted:
        df = df.withColumn("Num_Credit_Inquiries", to_long(F.col("Num_Credit_Inquiries")))
    return repair_salary(df, ent) if INCOME & wanted else df


def segmented_parse(raw: DataFrame, pos: str = "_c0", keep: tuple[str, ...] = (), cfg: ScaleConfig = DEFAULT):
    """Group raw rows by customer, then parse them after the exchange."""
    seg_raw, ent = segment(raw.select(F.col(pos), *[F.col(k) for k in keep], *RAW_COLUMNS), ["Customer_ID"], pos, cfg)
    return parse_panel(seg_raw, pos, (*keep, SEG, HOT)), ent


def parsed_by_size(raw: DataFrame, pos: str = "_c0", keep: tuple[str, ...] = (), cfg: ScaleConfig = DEFAULT) -> list[tuple[DataFrame, Entity]]:
    """The parsed rows of ordinary customers and, if there are any, of large ones."""
    rows = raw.select(F.col(pos), *[F.col(k) for k in keep], *RAW_COLUMNS)
    return [(parse_panel(df, pos, (*keep, SEG, HOT)), ent) for df, ent in by_size(rows, ["Customer_ID"], pos, cfg)]


def per_customer(raw: DataFrame, work: Callable[[DataFrame, Entity], DataFrame], pos: str = "_c0", cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """``work`` on the parsed rows of ordinary and of large customers, as one table."""
    return reduce(DataFrame.unionByName, [work(df, ent) for df, ent in parsed_by_size(raw, pos, (), cfg)])


def common_fallbacks(parts: list[tuple[DataFrame, Entity]], names=tuple(MASKED)) -> DataFrame:
    """One row: the MAD fallback divisors of ``names`` over all parts of a panel."""
    rows = reduce(DataFrame.unionByName, [fallback_row(df, ent, names) for df, ent in parts])
    return rows.agg(*[F.max(f"_F_{n}").alias(f"_F_{n}") for n in names])


def panel_fallbacks(raw: DataFrame, pos: str = "_c0", cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """One row: the MAD fallback divisors of the masked columns over a raw
    panel, the only statistic of the clean that spans customers."""
    return common_fallbacks(parsed_by_size(raw, pos, (), cfg))


def clean_panel(
    raw: DataFrame,
    pos: str = "_c0",
    keep: tuple[str, ...] = (),
    cfg: ScaleConfig = DEFAULT,
    fallback: DataFrame | None = None,
    columns=CLEAN_COLUMNS,
) -> DataFrame:
    """Parse and repair ``columns`` of a raw panel; keeps ``pos`` and ``keep`` columns.

    Every repair depends only on the customer's own rows except the outlier
    masks' fallback divisors; pass ``fallback`` (from ``panel_fallbacks`` of
    the whole panel) to clean a subset of customers exactly as the whole.
    Large customers are repaired apart from the others.
    """
    parts = parsed_by_size(raw, pos, keep, cfg)
    masked = [n for n in MASKED if n in columns]
    if fallback is None and masked:
        fallback = common_fallbacks(parts, masked)
        fallback = checkpoint(fallback) if len(parts) > 1 else fallback
    clean = [clean_segmented(df, ent, fallback, columns) for df, ent in parts]
    return reduce(DataFrame.unionByName, [df.select(F.col(pos), *[F.col(k) for k in keep], *columns) for df in clean])


def clean_credit_panel(raw: DataFrame, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """The 33-column clean table of a raw panel with a ``_c0`` order column."""
    return clean_panel(raw, "_c0", (), cfg).drop("_c0")


__all__ = [
    "CLASSES",
    "CLEAN_COLUMNS",
    "RAW_COLUMNS",
    "SLOTS",
    "age_value",
    "accounts_value",
    "clean_credit_panel",
    "clean_panel",
    "clean_segmented",
    "label_index",
    "loan_items",
    "mask_outliers",
    "min_payment_flag",
    "parse_panel",
    "plain_decimal",
    "robust_scores",
    "segmented",
]
