import re

from panelprep.llm.benchmarks import find_benchmark_text

LONG = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen."
ITEMS = [(1, LONG), (2, "Été à Paris"), (3, None), (4, "?!"), (5, LONG.upper()), (10, "short one")]
DOCS = [
    "x " + LONG.lower().replace(" ", "\n--") + " y",
    "ONE two three four five six seven eight nine ten eleven twelve thirteen",
    "one two three four five six seven eight nine ten eleven twelve",
    "a b été À paris, Été à Paris. short one short onex",
    "",
    None,
    "short one",
    "z " * 50000 + "short one",
]


def words(x):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))


def expected(text):
    have, hit, found = words(text), set(), set()
    for item, t in ITEMS:
        w = words(t)
        for i in range(max(1, len(w) - 12) if w else 0):
            part = w[i : i + 13]
            for k in range(len(have) - len(part) + 1):
                if have[k : k + len(part)] == part:
                    hit |= set(range(k, k + len(part)))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


def test_hits_equal_a_search_by_word(spark):
    docs = spark.createDataFrame(list(enumerate(DOCS)), "id long, text string")
    rows = find_benchmark_text(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert len(rows) == len(DOCS)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == expected(DOCS[r.id])
        assert [w for h in r.hits for w in words(r.text[h.start : h.end])].__len__() == r.n_hit


def test_empty_benchmark_and_clashing_columns(spark):
    docs = spark.createDataFrame([("a b", 3)], "text string, hits int")
    r = find_benchmark_text(docs, spark.createDataFrame([], "item_id long, text string")).first()
    assert (r.n_words, r.n_hit, r["items"], r.hits) == (2, 0, [], [])
