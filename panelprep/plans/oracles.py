"""Independent DuckDB statements of what some jobs return, for testing.

Each statement reads the tables as views named after them and returns the
same columns as the job of the same name.  They are written from the rules,
not from the Spark code, and use DuckDB spellings: integer truncation is
explicit (DuckDB rounds when casting a double to an integer) and modes are
counted by hand (DuckDB's ``mode`` picks an arbitrary tie).
"""

from __future__ import annotations

DECIMAL_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
PLAIN_RE = r"^[-+]?([0-9]*\.)?[0-9]+$"


def num(x: str) -> str:
    """SQL: text read as a finite double when it is a decimal number."""
    v = f"TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({x}, '{DECIMAL_RE}') AND isfinite({v}) THEN {v} END)"


def dirty(x: str) -> str:
    """SQL: underscores removed, then read as a number."""
    return num(f"replace({x}, '_', '')")


def trunc_long(x: str) -> str:
    return f"TRY_CAST(trunc({x}) AS BIGINT)"


def plain(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{PLAIN_RE}') AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"


def months(x: str) -> str:
    y = f"TRY_CAST(regexp_extract({x}, '([0-9]+) Years and ([0-9]+) Months', 1) AS BIGINT)"
    m = f"TRY_CAST(regexp_extract({x}, '([0-9]+) Years and ([0-9]+) Months', 2) AS BIGINT)"
    return f"({y} * 12 + {m})"


def code(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[A-Za-z_]+$') THEN {x} END)"


AGE = f"(CASE WHEN {trunc_long(dirty('Age'))} > 0 AND {trunc_long(dirty('Age'))} <= 100 THEN {trunc_long(dirty('Age'))} END)"
ACCOUNTS = f"(CASE WHEN {trunc_long(num('Num_Bank_Accounts'))} >= 0 THEN {trunc_long(num('Num_Bank_Accounts'))} END)"

AGE_IN_RANGE_SQL = f"SELECT _c0, Customer_ID, Age AS age_raw, {AGE} AS Age FROM credit_months"

PARSE_DIRTY_NUMBERS_SQL = f"""
SELECT _c0, Customer_ID,
  {trunc_long(dirty('Age'))} AS Age,
  {dirty('Annual_Income')} AS Annual_Income,
  {trunc_long(dirty('Num_of_Loan'))} AS Num_of_Loan,
  {trunc_long(dirty('Num_of_Delayed_Payment'))} AS Num_of_Delayed_Payment,
  {dirty('Outstanding_Debt')} AS Outstanding_Debt,
  {dirty('Amount_invested_monthly')} AS Amount_invested_monthly
FROM credit_months
"""

NULL_PLACEHOLDER_TOKENS_SQL = f"""
SELECT _c0, Customer_ID,
  CASE WHEN Occupation = '_______' THEN NULL ELSE Occupation END AS Occupation,
  CASE WHEN Credit_Mix = '_' THEN NULL ELSE Credit_Mix END AS Credit_Mix,
  CASE WHEN Changed_Credit_Limit = '_' THEN NULL ELSE {num('Changed_Credit_Limit')} END AS Changed_Credit_Limit
FROM credit_months
"""

BANK_ACCOUNTS_NONNEGATIVE_SQL = f"SELECT _c0, Customer_ID, {ACCOUNTS} AS Num_Bank_Accounts FROM credit_months"

CHECK_PAYMENT_BEHAVIOUR_SQL = f"SELECT _c0, Customer_ID, {code('Payment_Behaviour')} AS Payment_Behaviour FROM credit_months"

CHECK_MONTHLY_BALANCE_SQL = f"SELECT _c0, Customer_ID, {plain('Monthly_Balance')} AS Monthly_Balance FROM credit_months"

RECODE_MIN_PAYMENT_FLAG_SQL = """
SELECT _c0, Customer_ID,
  CAST(CASE WHEN Payment_of_Min_Amount = 'Yes' THEN 1 WHEN Payment_of_Min_Amount = 'No' THEN 0 END AS INTEGER) AS min_payment
FROM credit_months
"""

COUNT_LOAN_TYPES_SQL = """
SELECT _c0, Customer_ID, CAST(coalesce(len(string_split(Type_of_Loan, ', ')), 0) AS BIGINT) AS Num_of_Loan
FROM credit_months
"""

SPREAD_LOAN_SLOTS_SQL = (
    "WITH t AS (SELECT _c0, Customer_ID, list_transform(string_split(Type_of_Loan, ', '), "
    "lambda x: CASE WHEN starts_with(x, 'and ') THEN x[5:] ELSE x END) AS it FROM credit_months) "
    "SELECT _c0, Customer_ID, "
    + ", ".join(f"CASE WHEN len(it) >= {i} THEN it[len(it) - {i - 1}] END AS Last_Loan_{i}" for i in range(1, 10))
    + " FROM t"
)

MAX_LOAN_LIST_LENGTH_SQL = """
WITH n AS (SELECT coalesce(len(string_split(Type_of_Loan, ', ')), 0) AS k FROM credit_months)
SELECT CAST(max(k) AS BIGINT) AS max_items, CAST(count(*) FILTER (WHERE k = (SELECT max(k) FROM n)) AS BIGINT) AS n_rows_at_max FROM n
"""

CREDIT_HISTORY_MONTHS_SQL = f"SELECT _c0, Customer_ID, {months('Credit_History_Age')} AS history_months FROM credit_months"

PANEL_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(28 AS INTEGER) AS n_columns FROM credit_months"

CUSTOMER_MEDIANS_SQL = f"""
SELECT Customer_ID, CAST(count(*) AS BIGINT) AS n_rows,
  median({num('Interest_Rate')}) AS interest_rate_median,
  median({dirty('Amount_invested_monthly')}) AS invested_median,
  median({plain('Monthly_Balance')}) AS balance_median
FROM credit_months GROUP BY Customer_ID
"""

_MAD_BASE = f"""
WITH v AS (
  SELECT Customer_ID, CAST({AGE} AS DOUBLE) AS age, CAST({ACCOUNTS} AS DOUBLE) AS accounts,
    CAST({trunc_long(num('Num_Credit_Card'))} AS DOUBLE) AS cards, {num('Total_EMI_per_month')} AS emi
  FROM credit_months),
m AS (SELECT Customer_ID, median(age) AS ma, median(accounts) AS mb, median(cards) AS mc, median(emi) AS me FROM v GROUP BY Customer_ID),
d AS (
  SELECT v.Customer_ID, median(abs(age - ma)) AS age_mad, median(abs(accounts - mb)) AS accounts_mad,
    median(abs(cards - mc)) AS cards_mad, median(abs(emi - me)) AS emi_mad
  FROM v JOIN m USING (Customer_ID) GROUP BY v.Customer_ID)
"""

CUSTOMER_MADS_SQL = _MAD_BASE + "SELECT Customer_ID, age_mad, accounts_mad, cards_mad, emi_mad FROM d"

MAX_CUSTOMER_MAD_SQL = _MAD_BASE + (
    "SELECT max(age_mad) AS age_fallback, max(accounts_mad) AS accounts_fallback, "
    "max(cards_mad) AS cards_fallback, max(emi_mad) AS emi_fallback FROM d"
)

INCOME_MIN_MODE_SQL = f"""
WITH v AS (SELECT Customer_ID, {num('Monthly_Inhand_Salary')} AS salary, {dirty('Annual_Income')} AS income FROM credit_months),
g AS (SELECT Customer_ID, salary, count(*) AS n_rows FROM v WHERE salary IS NOT NULL GROUP BY ALL),
c AS (SELECT Customer_ID, salary, income, count(*) AS k FROM v WHERE salary IS NOT NULL AND income IS NOT NULL GROUP BY ALL),
t AS (SELECT Customer_ID, salary, max(k) AS top FROM c GROUP BY ALL),
mm AS (SELECT c.Customer_ID, c.salary, min(c.income) AS income_mode FROM c JOIN t USING (Customer_ID, salary) WHERE c.k = t.top GROUP BY ALL)
SELECT g.Customer_ID, g.salary, CAST(g.n_rows AS BIGINT) AS n_rows, mm.income_mode FROM g LEFT JOIN mm USING (Customer_ID, salary)
"""

INCOME_RELATIVE_DEVIATION_SQL = f"""
WITH v AS (SELECT _c0, Customer_ID, {dirty('Annual_Income')} AS income FROM credit_months),
m AS (SELECT Customer_ID, median(income) AS m FROM v GROUP BY ALL),
d AS (SELECT _c0, Customer_ID, income,
  CASE WHEN income IS NULL OR m IS NULL THEN NULL
       WHEN m <> 0 THEN (income - m) / m
       WHEN income > m THEN 'Infinity'::DOUBLE WHEN income < m THEN '-Infinity'::DOUBLE END AS deviation
  FROM v JOIN m USING (Customer_ID))
SELECT _c0, Customer_ID, income, deviation, coalesce(deviation > 500, false) AS spike FROM d
"""

ROBUST_AGE_SCORES_SQL = f"""
WITH v AS (SELECT _c0, Customer_ID, {AGE} AS Age FROM credit_months),
m AS (SELECT Customer_ID, median(Age) AS m FROM v GROUP BY ALL),
d AS (SELECT v.Customer_ID, median(abs(Age - m)) AS d, max(abs(Age - m)) AS e FROM v JOIN m USING (Customer_ID) GROUP BY ALL),
f AS (SELECT max(d) AS f FROM d)
SELECT _c0, v.Customer_ID, Age,
  CASE WHEN Age IS NULL THEN NULL
       WHEN d.d > 0 THEN (Age - m) / d.d
       WHEN d.e = 0 THEN 0.0
       WHEN f.f > 0 THEN (Age - m) / f.f
       WHEN Age > m THEN 'Infinity'::DOUBLE WHEN Age < m THEN '-Infinity'::DOUBLE END AS age_z
FROM v JOIN m USING (Customer_ID) JOIN d USING (Customer_ID), f
"""

_DIRTY_RULES = {
    "Age": f"{dirty('Age')} IS NULL",
    "Annual_Income": f"{dirty('Annual_Income')} IS NULL",
    "Num_of_Loan": f"{dirty('Num_of_Loan')} IS NULL",
    "Num_of_Delayed_Payment": f"{dirty('Num_of_Delayed_Payment')} IS NULL",
    "Outstanding_Debt": f"{dirty('Outstanding_Debt')} IS NULL",
    "Amount_invested_monthly": f"{dirty('Amount_invested_monthly')} IS NULL",
    **{
        c: f"{num(c)} IS NULL"
        for c in [
            "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
            "Delay_from_due_date", "Num_Credit_Inquiries", "Credit_Utilization_Ratio", "Total_EMI_per_month",
        ]
    },
    "Occupation": "Occupation = '_______'",
    "Credit_Mix": "Credit_Mix = '_'",
    "Changed_Credit_Limit": f"(Changed_Credit_Limit = '_' OR {num('Changed_Credit_Limit')} IS NULL)",
    "Payment_Behaviour": f"{code('Payment_Behaviour')} IS NULL",
    "Monthly_Balance": f"{plain('Monthly_Balance')} IS NULL",
    "Credit_History_Age": f"{months('Credit_History_Age')} IS NULL",
    "Payment_of_Min_Amount": "Payment_of_Min_Amount NOT IN ('Yes', 'No')",
}
_RAW = [
    "ID", "Customer_ID", "Month", "Name", "Age", "SSN", "Occupation", "Annual_Income",
    "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate", "Num_of_Loan",
    "Type_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt", "Credit_Utilization_Ratio",
    "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly",
    "Payment_Behaviour", "Monthly_Balance", "Credit_Score",
]
DIRTY_CELL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND coalesce({_DIRTY_RULES.get(c, 'false')}, false)) AS BIGINT) AS n_invalid FROM credit_months"
    for c in _RAW
)

_SCORED = """
WITH s AS (
  SELECT score_id, ID, model, proba,
    CASE WHEN proba IS NULL OR len(proba) <> 3 OR list_bool_or(list_transform(proba, lambda x: x IS NULL OR isnan(x))) THEN NULL
         WHEN proba[1] >= proba[2] AND proba[1] >= proba[3] THEN 'Good'
         WHEN proba[2] >= proba[3] THEN 'Poor' ELSE 'Standard' END AS prediction
  FROM model_scores),
t AS (SELECT ID, min(Credit_Score) AS label FROM credit_months GROUP BY ID),
j AS (SELECT s.*, t.label FROM s JOIN t USING (ID))
"""

DECODE_PREDICTED_LABELS_SQL = _SCORED + "SELECT score_id, ID, model, prediction FROM s"

_CONFUSION = _SCORED + """,
k AS (SELECT model, label, prediction, count(*) AS n FROM j WHERE prediction IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT model, label AS c FROM k UNION SELECT DISTINCT model, prediction FROM k),
grid AS (SELECT a.model, a.c AS label, b.c AS prediction FROM l a JOIN l b USING (model)),
cm AS (SELECT grid.model, grid.label, grid.prediction, CAST(coalesce(k.n, 0) AS BIGINT) AS n
       FROM grid LEFT JOIN k USING (model, label, prediction))
"""

CONFUSION_MATRIX_SQL = _CONFUSION + "SELECT model, label, prediction, n FROM cm"

CLASSIFICATION_METRICS_SQL = _CONFUSION + """,
per AS (
  SELECT model, label AS c,
    sum(n) FILTER (WHERE label = prediction) AS tp,
    sum(n) AS actual,
    (SELECT sum(n) FROM cm x WHERE x.model = cm.model AND x.prediction = cm.label) AS predicted
  FROM cm GROUP BY model, label)
SELECT model, CAST(sum(actual) AS BIGINT) AS n, sum(tp) / sum(actual) AS accuracy,
  avg(CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END) AS precision,
  avg(CASE WHEN actual > 0 THEN tp / actual ELSE 0 END) AS recall,
  avg(CASE WHEN predicted + actual > 0 THEN 2 * tp / (predicted + actual) ELSE 0 END) AS f1_score
FROM per GROUP BY model
"""

PROBABILITY_RMSE_SQL = _SCORED + """
SELECT model, CAST(count(*) AS BIGINT) AS n,
  sqrt(sum((CASE WHEN label = 'Good' THEN 1 ELSE 0 END - proba[1]) ^ 2
         + (CASE WHEN label = 'Poor' THEN 1 ELSE 0 END - proba[2]) ^ 2
         + (CASE WHEN label = 'Standard' THEN 1 ELSE 0 END - proba[3]) ^ 2) / (3 * count(*))) AS rmse
FROM j
WHERE proba IS NOT NULL AND len(proba) = 3 AND NOT list_bool_or(list_transform(proba, lambda x: x IS NULL OR isnan(x)))
  AND label IN ('Good', 'Poor', 'Standard')
GROUP BY model
"""


def all_sql() -> dict[str, str]:
    """Query name to DuckDB statement."""
    return {
        "age_in_range": AGE_IN_RANGE_SQL,
        "parse_dirty_numbers": PARSE_DIRTY_NUMBERS_SQL,
        "null_placeholder_tokens": NULL_PLACEHOLDER_TOKENS_SQL,
        "bank_accounts_nonnegative": BANK_ACCOUNTS_NONNEGATIVE_SQL,
        "check_payment_behaviour": CHECK_PAYMENT_BEHAVIOUR_SQL,
        "check_monthly_balance": CHECK_MONTHLY_BALANCE_SQL,
        "recode_min_payment_flag": RECODE_MIN_PAYMENT_FLAG_SQL,
        "count_loan_types": COUNT_LOAN_TYPES_SQL,
        "spread_loan_slots": SPREAD_LOAN_SLOTS_SQL,
        "max_loan_list_length": MAX_LOAN_LIST_LENGTH_SQL,
        "credit_history_months": CREDIT_HISTORY_MONTHS_SQL,
        "panel_shape": PANEL_SHAPE_SQL,
        "dirty_cell_counts": DIRTY_CELL_COUNTS_SQL,
        "customer_medians": CUSTOMER_MEDIANS_SQL,
        "customer_mads": CUSTOMER_MADS_SQL,
        "max_customer_mad": MAX_CUSTOMER_MAD_SQL,
        "income_min_mode": INCOME_MIN_MODE_SQL,
        "income_relative_deviation": INCOME_RELATIVE_DEVIATION_SQL,
        "robust_age_scores": ROBUST_AGE_SCORES_SQL,
    }
