"""Cell parsers on hand-made values, including odd ones."""

import math

import pytest
from pyspark.sql import functions as F

from panelprep.functions import duration_months, list_length, parse_dirty_number, read_number, to_long
from panelprep.plans import credit as C


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_read_number_accepts_decimal_syntax_only(spark):
    values = [" 5 ", "5.", ".5", "-.5", "+2", "1e5", "1E-2", "1.5d", "0x1p3", "NaN", "Infinity", "1e400", "", "1 2", "\t7\n", None, "--1", "e5"]
    got = one_col(spark, values, read_number)
    assert got == [5.0, 5.0, 0.5, -0.5, 2.0, 1e5, 0.01, None, None, None, None, None, None, None, 7.0, None, None, None]


def test_parse_dirty_number_drops_every_underscore(spark):
    got = one_col(spark, ["34_", "__500__", "-7", "_", "1_0_0", None], parse_dirty_number)
    assert got == [34.0, 500.0, -7.0, None, 100.0, None]


def test_age_range(spark):
    got = one_col(spark, ["0", "1", "100", "101", "34_", "-500", "100.9", "0.5"], C.age_value)
    assert got == [None, 1, 100, None, 34, None, 100, None]


def test_truncation_toward_zero(spark):
    got = one_col(spark, ["-2.7", "2.7", "1e30"], lambda c: to_long(read_number(c)))
    assert got == [-2, 2, None]


def test_plain_decimal(spark):
    got = one_col(spark, ["-.5", "12", "5.", "__-3__", "3.100e+04", " 1", "+3.25", "1.2.3"], C.plain_decimal)
    assert got == [-0.5, 12.0, None, None, None, None, 3.25, None]


def test_behaviour_code(spark):
    got = one_col(spark, ["Low_spend_Small_payments", "!@9#%8", "", "Café", "a b", "_"], C.behaviour_code)
    assert got == ["Low_spend_Small_payments", None, None, None, None, "_"]


def test_loan_list(spark):
    text = "Auto Loan, Payday Loan, and Student Loan"
    df = spark.createDataFrame([(text,), ("Boat Loan",), (None,)], "s string")
    counts = [r[0] for r in df.select(list_length("s")).collect()]
    assert counts == [3, 1, 0]
    items = C.loan_items("s")
    row = df.select(*[F.try_element_at(items, F.lit(-i)) for i in range(1, 5)]).first()
    assert list(row) == ["Student Loan", "Payday Loan", "Auto Loan", None]


def test_duration_months(spark):
    got = one_col(spark, ["22 Years and 1 Months", "unknown", "0 Years and 0 Months", "x 3 Years and 2 Months y", None], duration_months)
    assert got == [265, None, 0, 38, None]


def test_min_payment_flag(spark):
    got = one_col(spark, ["Yes", "No", "NM", "yes", "No ", None], C.min_payment_flag)
    assert got == [1, 0, None, None, None, None]


@pytest.mark.parametrize("value", ["NaN", "-inf", "inf"])
def test_no_nan_leaves_the_parser(spark, value):
    got = one_col(spark, [value], read_number)
    assert got == [None] or not math.isnan(got[0])
