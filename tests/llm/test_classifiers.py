import random

import pytest

from panelprep.llm.learning import labelled_sample
from panelprep.llm.quality import learn_quality, score_quality
from panelprep.llm.toxicity import ToxicityModel, fold, learn_toxicity, score_toxicity

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re") for b in ("na", "so", "li", "du", "pe", "ga")]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts: every fourth holds a made-up insult, every third is junk."""
    rng, rows = random.Random(3), []
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["zorbish", "Z0rbish", "zоrbishly", "grint"]))
        text = " ".join(words)
        rows.append((i, text if good else text.upper() + "!!", toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").repartition(3).cache()


def accuracy(df, score, label, cut):
    return df.where("doc_id % 5 = 0").selectExpr(f"avg(int(({score} >= {cut}) = ({label} = 1)))").first()[0]


def test_toxicity_of_held_out_texts(corpus):
    model = learn_toxicity(corpus.drop("toxic"), corpus.where("doc_id % 5 > 0"))
    assert accuracy(score_toxicity(corpus, model), "toxicity", "toxic", 0.7) > 0.98


def test_quality_of_held_out_texts(corpus):
    model = learn_quality(corpus.drop("quality"), corpus.where("doc_id % 5 > 0"))
    assert accuracy(score_quality(corpus.withColumnRenamed("quality", "good"), model), "quality", "good", 0.3) > 0.98


def test_null_empty_and_unlabelled(spark, corpus):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200000)], "doc_id long, text string")
    none = corpus.limit(0)
    for learn, score, column in ((learn_toxicity, score_toxicity, "toxicity"), (learn_quality, score_quality, "quality")):
        for labels in (corpus, none):
            values = [r[column] for r in score(odd, learn(corpus.select("doc_id", "text"), labels)).collect()]
            assert len(values) == 3 and all(0 <= v <= 1 for v in values) and values[0] == values[1]


def test_a_repeated_document_counts_once_in_the_sample(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)] + [(4, "c")] * 500, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (5, 1), (2, None)] + [(4, 1)] * 20, "doc_id long, toxic int")
    found = labelled_sample(docs, labels, "doc_id", "text", "toxic", 5)
    assert sorted(map(tuple, found.collect())) == [("a", 0), ("b", 1), ("c", 1)]


def test_folding_and_exceptions():
    assert fold("Gr1nt, gгrint ЅО".encode()).split() == [b"grint", "gгrint".encode(), b"so"]
    model = ToxicityModel({b" grint ": 3.0}, ("grint berry",), [0, 1, 1])
    assert model.features(b"a GR1NT!")[1] > 0
    assert model.features(b"a grint  berry")[1] > 0  # a phrase has single blanks
    assert model.features(b"a Grint-berry")[1] == 0
