"""Splits and permutations; metric and decoding vectors."""

import math

import pytest
from pyspark.sql import functions as F
from panelprep.plans import model_jobs


def test_panel_splits(spark, small):
    n = spark.read.parquet(f"{small}/credit_months.parquet").count()
    split = model_jobs.split_train_test(spark, small)
    assert split.where("split = 'test'").count() == math.ceil(0.2 * n)
    assert split.count() == n
    by_cust = model_jobs.split_by_customer(spark, small)
    assert by_cust.groupBy("Customer_ID").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0
    positions = model_jobs.shuffle_rows(spark, small).agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert tuple(positions) == (0, n - 1, n)
