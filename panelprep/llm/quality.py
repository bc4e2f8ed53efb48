"""Text quality learned from preferences between pairs of documents."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.learning import fold_of, labelled_sample, logistic_weights, sigmoid
from panelprep.llm.tables import read_table

#: Labelled documents that the ranking is fitted on at most.
SAMPLE_ROWS = 20_000
#: Worse documents that each better one is compared with.
RIVALS = 8
#: From this score on a document counts as good.
THRESHOLD = 0.3

#: By byte: 0 lower-case letter or beyond ASCII, 1 capital, 2 digit, 3 blank, 4 sentence mark, 5 other sign.
KINDS = np.array([0 if b >= 128 or 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b in (32, *range(9, 14)) else 4 if chr(b) in ".,;:?'\"-()" else 5 for b in range(256)], dtype=np.uint8)


def features(text: bytes) -> list[float]:
    """How a text looks: shares of capitals, digits and signs, repetition, word and line lengths."""
    n = np.bincount(KINDS[np.frombuffer(text, dtype=np.uint8)], minlength=6) / (len(text) + 1)
    words = text.split()
    count = len(words) + 1
    repeats = sum(map(bytes.__eq__, words, words[1:])) / count
    varied = len(set(words)) / (5 * math.sqrt(count))
    lines = text.count(b"\n") + 1
    shares = [n[1], n[2], n[3], n[4], n[5], repeats]
    return [*shares, *np.sqrt(shares), min(varied, 3.0), math.log1p(count), math.log(len(text) / count + 1), math.log1p(count / lines)]


@dataclass
class QualityModel:
    """Strengths of features, and the strength from which a text is good."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.center) / self.scale, -8, 8) @ self.weights

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        x = np.array([features(t) for t in texts]).reshape(-1, len(self.center))
        return sigmoid(self.strength(x) - self.cut + math.log(THRESHOLD / (1 - THRESHOLD)))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Rank texts so that labelled good ones win against poor ones.

    The Bradley-Terry model of pairs: the chance that one document beats
    another is the logistic function of the difference of their strengths,
    which are weighted sums of features.  Each good document of the sample
    meets ``RIVALS`` poor ones.  The cut is the quantile of the sample's
    strengths that the share of poor documents gives.  Without good or
    without poor texts, all score as the threshold.
    """
    sample = labelled_sample(docs, labels, key, text, label, rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t.as_py()) for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    fit = sample.mapInArrow(measure, "x array<double>, label int").toPandas()
    size = len(features(b""))
    x, good = np.array(fit.x.tolist()).reshape(-1, size), fit.label.to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    model = QualityModel(x.mean(0), x.std(0) + 1e-6, np.zeros(size), 0.0)
    z = np.clip((x - model.center) / model.scale, -8, 8)
    winners = np.repeat(np.flatnonzero(good), RIVALS)
    losers = np.random.default_rng(7).choice(np.flatnonzero(~good), len(winners))
    pairs = z[winners] - z[losers]
    # Each pair counts once in either order, so that no side is favoured.
    model.weights = logistic_weights(np.vstack([pairs, -pairs]), np.repeat([1.0, 0.0], len(pairs)))
    model.cut = float(np.quantile(model.strength(x), 1 - good.mean()))
    return model


def score_quality(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``df`` with ``quality`` from 0 to 1, good from 0.3 on; a null text is scored as an empty one."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score((t or "").encode() for t in texts))

    return df.withColumn("quality", quality(F.col(text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of a fifth of the keys are held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold_of("doc_id", 5) == 0
    model = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= THRESHOLD).cast("int").alias("predicted")
    )
