import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_do_their_work(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(tempfile.mkdtemp(prefix="panelprep-test-"), "out")
        stage(spark, docs, small).write.parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > counts[0] / 2
    assert docs.where("text rlike 'token = \"[0-9a-f]{24}'").count() == 0
    pieces = corpus_pipeline.pack_sequences(spark, docs, small)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_repeated_rows_and_null_ids(spark):
    # Invented texts and keys.
    text = {c: " ".join(f"{c}{i}" for i in range(30)) for c in "abcde"}
    secret = f"{text['d']} token = {'0f' * 12}"
    rows = [(3, text["a"]), (3, text["a"]), (3, text["a"]), (None, text["a"]), (None, text["b"]), (None, text["b"] + " more"), (5, text["c"]), (4, text["c"]), (None, secret), (7, None), (7, None), (None, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    kept = [(r.doc_id, (r.text or "")[:2]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, "a0"), (None, "b0"), (4, "c0"), (None, "d0"), (7, ""), (7, ""), (None, "")], key=str)

    docs = spark.createDataFrame([(i, secret, len(secret)) for i in (1, 1, 1, None, None)] + [(1, "plain", 5)], docs.schema).repartition(3)
    clean = text["d"] + " [SECRET]"
    found = sorted(map(tuple, corpus_pipeline.redact_secrets(spark, docs, "").collect()), key=str)
    assert found == sorted([(i, clean, len(clean)) for i in (1, 1, 1, None, None)] + [(1, "plain", 5)], key=str)


def test_other_columns_may_have_any_name(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(60)
    names = ["secrets", "hits", "toxicity", "items", "_row", "_others", "n_words", "a b`c", "component_id"]
    more = docs.select("*", *[F.concat(F.lit(f"{i}-"), "doc_id").alias(n) for i, n in enumerate(names)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, more, small)
        assert found.columns == more.columns
        plain = {r.doc_id: r for r in stage(spark, docs, small).collect()}
        rows = found.collect()
        assert len(rows) == len(plain)
        for r in rows:
            assert tuple(r)[: len(docs.columns)] == tuple(plain[r.doc_id])
            assert list(r)[len(docs.columns) :] == [f"{i}-{r.doc_id}" for i in range(len(names))]
        assert stage(spark, more.limit(0), small).count() == 0
    assert corpus_pipeline.pack_sequences(spark, more.limit(0), small).count() == 0
