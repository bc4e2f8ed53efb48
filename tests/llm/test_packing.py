import numpy as np
from tokenizers import Tokenizer

from panelprep.llm.packing import WordIds, pack, vocabulary

TEXTS = [
    "It's the 3rd  day,\tisn't it?\n\nYes: 100% SURE!!",
    "",
    None,
    "Été été ΣΟΣ ß x y\x1cz ̸a",
    "<|endoftext|> a<|startoftext|>b",
    "word " * 3000,
    "x" * 20000,
    "It's the 3rd  day,\tisn't it?\n\nYes: 100% SURE!!",
]


def expected():
    t = Tokenizer.from_file(vocabulary())
    return [t.encode(x or "", add_special_tokens=False).ids + [2] for x in TEXTS]


def test_ids_by_word_equal_those_of_whole_texts(spark, small):
    t, words = Tokenizer.from_file(vocabulary()), WordIds(vocabulary())
    texts = [r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()] + [x or "" for x in TEXTS]
    for x in texts:
        assert np.frombuffer(words.of(x.encode()), "<u4").tolist() == t.encode(x, add_special_tokens=False).ids


def test_pieces_put_together_give_every_text_once(spark):
    df = spark.createDataFrame([(i, x, 7) for i, x in enumerate(TEXTS)], "id long, text string, start int").repartition(3)
    rows = pack(df, "id", "text", vocabulary(), 256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, want in enumerate(expected()):
        own = sorted(by_doc[i], key=lambda r: r.start)
        assert [x for r in own for x in np.frombuffer(r.ids, "<u4").tolist()] == want
        assert {r.doc_tokens for r in own} == {len(want)}
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for s, own in by_sequence.items():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 256 or s == max(by_sequence)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "id long, text string"), "id", "text", vocabulary()).count() == 0
