"""Toxicity scores from a weighted lexicon that is learned from labelled texts."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.learning import fold_of, labelled_sample, logistic_weights, sigmoid
from panelprep.llm.tables import read_table

#: Labelled documents that the lexicon and the score are fitted on at most.
SAMPLE_ROWS = 20_000
#: Lexicon entries at most, the most frequent first.
LEXICON_SIZE = 2_000
#: Letters of a word's beginning that can be an entry of its own, for inflected and compound forms.
STEM = 5
#: From this score on a document counts as toxic.
THRESHOLD = 0.7
#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "pond scum", "clown fish", "sore loser clause")

#: Digits and signs written for letters.
SUBSTITUTES = dict(zip(b"013457@$", b"oieastas"))
#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {"а": "a", "с": "c", "е": "e", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "х": "x", "у": "y", "α": "a", "ε": "e", "ι": "i", "ο": "o", "ρ": "p", "υ": "u", "ν": "v", "А": "a", "В": "b", "С": "c", "Е": "e", "Н": "h", "І": "i", "К": "k", "М": "m", "О": "o", "Р": "p", "Т": "t", "Х": "x", "Ѕ": "s", "Ј": "j", "Α": "a", "Β": "b", "Ε": "e", "Ι": "i", "Κ": "k", "Μ": "m", "Ν": "n", "Ο": "o", "Ρ": "p", "Τ": "t", "Χ": "x"}
LOOK_ALIKE = re.compile("|".join(HOMOGLYPHS).encode())
LATIN = {k.encode(): v.encode() for k, v in HOMOGLYPHS.items()}
#: By byte: letters in lower case, substitutes as letters, other ASCII as a space.
FOLDED = bytes(SUBSTITUTES.get(b, b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32) for b in range(256))


def fold(text: bytes) -> bytes:
    if b"\xce" in text or b"\xcf" in text or b"\xd0" in text or b"\xd1" in text:
        text = LOOK_ALIKE.sub(lambda m: LATIN[m[0]], text)
    return b" " + text.translate(FOLDED) + b" "


def terms(folded: bytes) -> set[bytes]:
    """A text's words, each closed by a space, and their beginnings."""
    words = set(folded.split())
    return {b" " + w + b" " for w in words} | {b" " + w[:STEM] for w in words if len(w) >= STEM}


@dataclass
class ToxicityModel:
    """Entries with weights, exception phrases, and how hits make a score."""

    lexicon: dict[bytes, float]
    exceptions: tuple[str, ...]
    weights: np.ndarray

    def __post_init__(self):
        self.automaton = None

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def build(self):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            self.automaton.add_word(entry.decode("latin-1"), (len(entry), weight))
        for phrase in self.exceptions:
            phrase = re.sub(rb" +", b" ", fold(phrase.encode()))
            self.automaton.add_word(phrase.decode("latin-1"), (len(phrase), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def features(self, text: bytes) -> list[float]:
        """Weight of the hits outside exceptions, as a total and by length."""
        if self.automaton is None:
            self.build()
        found = fold(text)
        hits, spared = {}, []
        for end, (n, weight) in self.automaton.iter(found.decode("latin-1")) if len(self.automaton) else ():
            if weight is None:
                spared.append((end - n + 1, end))
            else:
                hits[end - n + 1] = max(weight, hits.get(end - n + 1, 0.0))
        total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in spared))
        return [1.0, math.log1p(total), math.log1p(600 * total / (len(text) + 600))]

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 3)
        return sigmoid(x @ self.weights)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of the partition each term occurs in."""
    seen, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").cast(pa.large_binary()), batch.column("label")):
            own = terms(fold(text.as_py()))
            seen.update(own)
            if label.as_py():
                toxic.update(own)
    names = list(seen)
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array([toxic[t] for t in names], pa.int64()), pa.array([seen[t] for t in names], pa.int64())], ["term", "toxic", "seen"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = SAMPLE_ROWS, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Fit lexicon and score on up to ``rows`` labelled documents.

    An entry is a word, or a word's beginning, that at least 1 % of the toxic
    texts hold (5 at least) and that is 20 times as frequent there as in clean
    ones; it weighs the logarithm of that ratio.  Without toxic or without
    clean texts all documents score 0.
    """
    sample = labelled_sample(docs, labels, key, text, label, rows)
    n = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    if not n.toxic or n.toxic == n["all"]:
        return ToxicityModel({}, exceptions, np.array([-40.0, 0.0, 0.0]))
    ratio = ((F.col("toxic") + 0.5) / (n.toxic + 1)) / ((F.col("seen") - F.col("toxic") + 0.5) / (n["all"] - n.toxic + 1))
    found = (
        sample.mapInArrow(count_terms, "term binary, toxic long, seen long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .where(F.col("toxic") >= max(5, n.toxic / 100))
        .select("term", "toxic", F.log(ratio).alias("weight"))
        .where(F.col("weight") >= math.log(20))
        .orderBy(F.desc("toxic"), "term")
        .limit(LEXICON_SIZE)
        .collect()
    )
    model = ToxicityModel({bytes(r.term): r.weight for r in found}, exceptions, np.zeros(3))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [model.features(t.as_py()) for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    fit = sample.mapInArrow(measure, "x array<double>, label int").toPandas()
    model.weights = logistic_weights(np.array(fit.x.tolist()), fit.label.to_numpy(dtype=float))
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``toxicity`` from 0 to 1; null and empty texts are scored as texts without hits."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score((t or "").encode() for t in texts))

    return df.withColumn("toxicity", toxicity(F.col(text)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a third of the keys are held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold_of("doc_id", 3) == 1
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
