"""Splits, features, training and scoring on the cleaned credit panel."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.config import DEFAULT, ScaleConfig
from panelprep.operators import features as FT
from panelprep.operators.fitted import FittedClassifier, load_classifier
from panelprep.operators.metrics import argmax_label, macro_metrics, probability_rmse
from panelprep.operators.model import HIDDEN, score, train_mlp
from panelprep.operators.sampling import entity_split, exact_split, hashed_split, with_random_rank
from panelprep.operators.stage import checkpoint, ensure_checkpoint_dir
from panelprep.plans import credit as C
from panelprep.plans.panel_jobs import POS, clean_with_order, panel
from panelprep.plans.upload_jobs import clean_uploaded_batches
from panelprep.sources.csv import validate_schema, write_predictions

SEED = 42
TEST_SHARE = 0.2
CATEGORICAL = ["Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour", *C.SLOTS]
SCALED = [
    "Num_Credit_Card", "Credit_Utilization_Ratio", "Credit_History_Age", "Outstanding_Debt",
    "Num_of_Loan", "Num_of_Delayed_Payment", "Delay_from_due_date",
]
MAX_ITER = 30
LOG = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# Splits
# ---------------------------------------------------------------------------


def shuffle_rows(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """A seeded random permutation of the panel rows (position 0..n-1)."""
    df = panel(spark, folder).select(POS, "ID")
    return with_random_rank(df, seed, [POS], "position").select(POS, "ID", "position")


def split_train_test(spark: SparkSession, folder: str, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Exactly ceil(20%) of rows to test, chosen at random by seed."""
    df = panel(spark, folder).select(POS, "ID", "Customer_ID")
    return exact_split(df, seed, [POS], test_share).select(POS, "ID", "Customer_ID", "split")


def split_by_customer(spark: SparkSession, folder: str, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Exactly ceil(20%) of customers to test; a customer never straddles."""
    df = panel(spark, folder).select(POS, "Customer_ID")
    return entity_split(df, seed, ["Customer_ID"], test_share).select(POS, "Customer_ID", "split")


def approx_train_test_split(spark: SparkSession, folder: str, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Test with probability 0.2 by a seeded draw on the record ID."""
    df = panel(spark, folder).select(POS, "ID")
    return hashed_split(df, seed, "ID", test_share).select(POS, "ID", "split")


# ---------------------------------------------------------------------------
# Features
# ---------------------------------------------------------------------------


def clean_table(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT, columns: Sequence[str] = ("*",)) -> DataFrame:
    """``columns`` of the cleaned panel, materialized: fitting encoders and
    building features both read it, and it should be computed once.  Repairs
    of columns left out are not run."""
    repaired = [c for c in C.CLEAN_COLUMNS if c in columns or "*" in columns]
    return checkpoint(clean_with_order(spark, folder, cfg, repaired).select(*columns))


def min_max_scale_columns(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """The seven numeric model columns scaled to [0, 1] over the table."""
    clean = clean_table(spark, folder, cfg, [POS, *SCALED])
    return FT.with_min_max_scaled(clean, SCALED).select(POS, *SCALED)


def _slots(clean: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    levels = FT.category_levels(clean if fit is None else fit, CATEGORICAL)
    return FT.with_level_slots(clean, CATEGORICAL, levels)


def one_hot_categories(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """Per row and categorical column: level, encoded name, slot, level count."""
    clean = clean_table(spark, folder, cfg, [POS, *CATEGORICAL])
    filled = FT.filled_categories(CATEGORICAL)
    slotted = _slots(clean.withColumns({f"_lvl_{c}": filled[c] for c in CATEGORICAL}))
    items = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"_lvl_{c}").alias("level"),
            F.concat(F.lit(c + "_"), F.col(f"_lvl_{c}")).alias("encoded_name"),
            F.col(f"_slot_{c}").alias("slot"),
            F.col(f"_nlv_{c}").alias("n_levels"),
        )
        for c in CATEGORICAL
    ]
    return slotted.select(POS, F.explode(F.array(*items)).alias("_e")).select(POS, "_e.*")


def featurize(clean: DataFrame, fit: DataFrame | None = None, continuous: bool = False, levels: DataFrame | None = None) -> DataFrame:
    """Add ``features`` (one-hot blocks, optionally the scaled numeric
    columns with nulls as 0) and ``label_index``; encoders fit on ``fit``,
    unless ``levels`` were fitted before."""
    out = _slots(clean, fit) if levels is None else FT.with_level_slots(clean, CATEGORICAL, levels)
    feats = FT.onehot_features(CATEGORICAL)
    if continuous:
        out = FT.with_min_max_scaled(out, SCALED, fit)
        feats = F.concat(feats, F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in SCALED]))
    out = out.withColumn("features", feats).withColumn("label_index", C.label_index("Credit_Score"))
    return out.drop(*FT.slot_columns(CATEGORICAL))


def assemble_feature_vectors(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT) -> DataFrame:
    """Model input per record: concatenated one-hot blocks and the label."""
    clean = clean_table(spark, folder, cfg, [POS, "ID", "Credit_Score", *CATEGORICAL])
    return featurize(clean).select(POS, "ID", "features", "label_index")


# ---------------------------------------------------------------------------
# Training and scoring
# ---------------------------------------------------------------------------


def _train(data: DataFrame, hidden=HIDDEN, max_iter: int = MAX_ITER, seed: int = SEED):
    """The network fitted on the 'train' rows of ``data``, which is read once per iteration."""
    n_features = len(data.select("features").first()["features"])
    train = data.where((F.col("split") == "train") & F.col("label_index").isNotNull())
    return train_mlp(train, "features", "label_index", n_features, len(C.CLASSES), hidden, max_iter, seed)


def with_prediction(model, data: DataFrame) -> DataFrame:
    return score(model, data, "features", "proba").withColumn("prediction", argmax_label(F.col("proba"), C.CLASSES))


def _train_and_score(data: DataFrame, hidden=HIDDEN, max_iter: int = MAX_ITER, seed: int = SEED) -> DataFrame:
    """Fit on the 'train' rows, score the 'test' rows (keeps all columns)."""
    return with_prediction(_train(data, hidden, max_iter, seed), data.where(F.col("split") == "test"))


def _probabilities() -> list[Column]:
    p = F.col("proba")
    return [p[0].alias("p_good"), p[1].alias("p_poor"), p[2].alias("p_standard"), F.col("prediction")]


def _evaluation(scored: DataFrame, n_train: int) -> DataFrame:
    metrics = macro_metrics(scored.withColumn("_all", F.lit(1)), ["_all"], "Credit_Score", "prediction")
    rmse = probability_rmse(scored.withColumn("_all", F.lit(1)).where(F.col("Credit_Score").isin(C.CLASSES)), ["_all"], "Credit_Score", "proba", C.CLASSES)
    out = metrics.join(rmse.select("_all", "rmse"), "_all")
    return out.select(
        "accuracy", "precision", "recall", "f1_score", "rmse",
        F.lit(n_train).cast("long").alias("n_train"),
        F.col("n").cast("long").alias("n_test"),
    )


def _row_split(clean: DataFrame, seed: int = SEED) -> DataFrame:
    return exact_split(clean, seed, [POS], TEST_SHARE)


def fit_credit_model(spark: SparkSession, folder: str, hidden=HIDDEN, max_iter: int = MAX_ITER, cfg: ScaleConfig = DEFAULT) -> tuple[FittedClassifier, DataFrame]:
    """The credit-score model, and the rows it was trained and is tested on.

    Category levels and column ranges are fitted on the whole cleaned panel,
    the network on 80% of its rows.
    """
    clean = clean_table(spark, folder, cfg, [POS, "ID", "Credit_Score", *CATEGORICAL, *SCALED])
    levels, ranges = FT.category_levels(clean, CATEGORICAL), FT.column_ranges(clean, SCALED)
    data = checkpoint(featurize(_row_split(clean), levels=levels).select(POS, "ID", "Credit_Score", "split", "features", "label_index"))
    return FittedClassifier(_train(data, hidden, max_iter), levels, ranges), data


def train_credit_classifier(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT, max_iter: int = MAX_ITER, out: str | None = None) -> DataFrame:
    """Hold-out class probabilities of a 512-256-128-64 network trained on
    80% of rows with one-hot features fitted on the whole cleaned table.

    With ``out``, the model is saved there with its levels and ranges.
    """
    fitted, data = fit_credit_model(spark, folder, max_iter=max_iter, cfg=cfg)
    if out:
        fitted.save(out)
    return with_prediction(fitted.model, data.where(F.col("split") == "test")).select(POS, "ID", "Credit_Score", *_probabilities())


def score_records(fitted: FittedClassifier, clean: DataFrame) -> DataFrame:
    """``clean`` records with ``p_good``, ``p_poor``, ``p_standard`` and ``prediction``.

    A category that the model doesn't know encodes as all zeros.
    """
    scored = with_prediction(fitted.model, featurize(clean, levels=fitted.levels))
    return scored.select(*clean.columns, *_probabilities())


def score_uploaded_records(spark: SparkSession, folder: str, out: str | None = None, cfg: ScaleConfig = DEFAULT, hidden=HIDDEN, max_iter: int = MAX_ITER) -> DataFrame:
    """Predict the credit score of every record in accepted uploads.

    Trains the model on the panel, saves it to ``out`` and scores with what is
    read back from there, as later runs would with ``load_classifier`` alone.
    """
    path = output_folder(spark, out, "credit-model")
    fit_credit_model(spark, folder, hidden, max_iter, cfg)[0].save(path)
    columns = [c for c in C.CLEAN_COLUMNS if c in ("ID", "Credit_Score", *CATEGORICAL)]
    records = clean_uploaded_batches(spark, folder, cfg, columns)
    return score_records(load_classifier(spark, path), records).drop(*CATEGORICAL).select("file_id", "line_no", "ID", "Credit_Score", "p_good", "p_poor", "p_standard", "prediction")


def _metrics_run(data: DataFrame, max_iter: int) -> DataFrame:
    data = checkpoint(data)
    scored = _train_and_score(data, max_iter=max_iter)
    n_train = data.where(F.col("split") == "train").count()
    return _evaluation(scored, n_train)


def train_with_continuous_features(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT, max_iter: int = MAX_ITER) -> DataFrame:
    """Hold-out metrics with the seven scaled numeric columns as features."""
    data = _row_split(featurize(clean_table(spark, folder, cfg), continuous=True))
    return _metrics_run(data, max_iter)


def train_customer_holdout(spark: SparkSession, folder: str, cfg: ScaleConfig = DEFAULT, max_iter: int = MAX_ITER) -> DataFrame:
    """Hold-out metrics with whole customers held out; encoders fit on the
    training rows only (an unseen level encodes as all zeros)."""
    clean = checkpoint(entity_split(clean_table(spark, folder, cfg), SEED, ["Customer_ID"], TEST_SHARE))
    data = featurize(clean, fit=clean.where(F.col("split") == "train"))
    return _metrics_run(data, max_iter)


def output_folder(spark: SparkSession, out: str | None, name: str) -> str:
    if out:
        return out
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def export_predictions(spark: SparkSession, folder: str, out: str | None = None, cfg: ScaleConfig = DEFAULT, max_iter: int = MAX_ITER) -> DataFrame:
    """Write the hold-out predictions (ID, Credit_Score) as a CSV folder and
    return what was written.  Training and test row counts are logged."""
    data = checkpoint(_row_split(featurize(clean_table(spark, folder, cfg))))
    scored = checkpoint(_train_and_score(data, max_iter=max_iter))
    path = output_folder(spark, out, "predictions")
    write_predictions(scored.select("ID", F.col("prediction").alias("Credit_Score")), path)
    _report_split(data, path)
    written = spark.read.option("header", True).csv(path)
    return written.select("ID", "Credit_Score")


def credit_scoring_run(spark: SparkSession, folder: str, out: str | None = None, cfg: ScaleConfig = DEFAULT, max_iter: int = MAX_ITER) -> DataFrame:
    """The whole workflow on the panel export: validate the header, clean,
    split 80/20, train, evaluate the hold-out and write its predictions."""
    raw = panel(spark, folder)
    validate_schema([c for c in raw.columns if c != POS], C.RAW_COLUMNS)
    data = checkpoint(_row_split(featurize(checkpoint(C.clean_panel(raw, POS, (), cfg)))))
    scored = checkpoint(_train_and_score(data, max_iter=max_iter))
    path = output_folder(spark, out, "predictions")
    write_predictions(scored.select("ID", F.col("prediction").alias("Credit_Score")), path)
    n_train, _ = _report_split(data, path)
    return _evaluation(scored, n_train)


def _report_split(data: DataFrame, path: str) -> tuple[int, int]:
    """Log the training and test row counts of a split table."""
    counts = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    n_train, n_test = counts.get("train", 0), counts.get("test", 0)
    LOG.info("predictions for %d test rows written to %s; %d rows trained on", n_test, path, n_train)
    return n_train, n_test

