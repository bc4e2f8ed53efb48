"""Every training job, with few iterations, returns the rows of its split."""

import math

import pytest

from panelprep.plans import model_jobs as M


def test_exported_predictions_are_those_of_the_test_rows(spark, small, scratch):
    got = M.export_predictions(spark, small, scratch, max_iter=2)
    test_ids = M.split_train_test(spark, small).where("split = 'test'").select("ID")
    assert sorted(r.ID for r in got.collect()) == sorted(r.ID for r in test_ids.collect())
    assert got.where("Credit_Score in ('Good', 'Poor', 'Standard')").count() == got.count()


def test_every_test_row_is_scored_once(spark, small):
    got = M.train_credit_classifier(spark, small, max_iter=2).collect()
    test_rows = M.split_train_test(spark, small).where("split = 'test'").select("_c0", "ID")
    assert sorted((r._c0, r.ID) for r in got) == sorted((r._c0, r.ID) for r in test_rows.collect())
    assert all(r.p_good + r.p_poor + r.p_standard == pytest.approx(1, abs=1e-6) for r in got)


def test_customer_holdout_counts_the_rows_of_both_sides(spark, small):
    got = M.train_customer_holdout(spark, small, max_iter=2).first()
    sides = {r.split: r["count"] for r in M.split_by_customer(spark, small).groupBy("split").count().collect()}
    assert (got.n_train, got.n_test) == (sides["train"], sides["test"]) and 0 <= got.accuracy <= 1


def test_training_with_continuous_features_splits_the_rows(spark, small):
    got = M.train_with_continuous_features(spark, small, max_iter=2).first()
    n = spark.read.parquet(f"{small}/credit_months.parquet").count()
    assert (got.n_test, got.n_train) == (math.ceil(0.2 * n), n - math.ceil(0.2 * n)) and 0 <= got.rmse <= 1


def test_uploads_are_scored_by_the_full_network(spark, small, scratch):
    got = M.score_uploaded_records(spark, small, scratch, max_iter=2).select("file_id", "line_no").collect()
    assert sorted(got) == sorted(M.clean_uploaded_batches(spark, small, columns=["ID"]).select("file_id", "line_no").collect())
