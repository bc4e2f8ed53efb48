from pyspark.sql import functions as F

from panelprep.llm.fingerprints import edited_sections, edits, fingerprint, likeness

LINES = [f"line {i} has " + " ".join(f"w{i}x{j}" for j in range(20)) for i in range(6)]
TEXT = "\n".join(LINES)
PAIRS = [
    (TEXT, TEXT),
    (TEXT, TEXT.replace("w3x7", "new")),
    (TEXT, TEXT + " "),
    (TEXT, TEXT.replace(" has ", "  has ")),
    ("", None),
    ("", "\n"),
    ("a", "b"),
    ("x" * 100000, "x" * 99999),
    ("a b\nc", "a b c"),
]


def test_roots_test_equality_and_branches_locate_edits(spark):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(PAIRS)], "i int, a string, b string")
    df = df.select("i", "a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    rows = df.select("*", likeness(F.col("x"), F.col("y")).alias("near"), edited_sections(F.col("x"), F.col("y")).alias("edits")).orderBy("i").collect()
    for r in rows:
        assert (r.x == r.y) == ((r.a or "") == (r.b or ""))
        assert r.near == 1 if r.x == r.y else 0 <= r.near < 1
    assert rows[1].near > 0.9 and rows[1].edits == [3]
    assert rows[2].edits == [5]
    assert rows[6].near == 0 and rows[0].edits == []


def test_edits_are_located_in_both_trees(spark):
    a, b, c, d, e, f = LINES
    changed = lambda *at: [(i, "changed") for i in at]
    cases = [
        ([a, b, d, e, f], [(2, "removed")]),
        ([a, b, c, d, e], [(5, "removed")]),
        (["new", *LINES], [(0, "added")]),
        ([a, c, b, d, e, f], changed(1, 2)),
        ([a, b, c, a, e, f], changed(3)),
        ([a, b.replace("w1x1 ", "x "), c, d, e.replace("w4x19", "x"), f], changed(1, 4)),
        (LINES, []),
    ]
    df = spark.createDataFrame([(i, "\n".join(lines)) for i, (lines, _) in enumerate(cases)] + [(99, TEXT.replace("\n", " ").replace("w2x3", "x"))], "i int, b string")
    old = F.when(F.col("i") < 99, F.lit(TEXT)).otherwise(F.lit(TEXT.replace("\n", " ")))
    df = df.select("i", fingerprint(old).alias("x"), fingerprint(F.col("b")).alias("y"))
    found = {r.i: r for r in df.select("i", edits(F.col("x"), F.col("y")).alias("edits"), edited_sections(F.col("x"), F.col("y")).alias("sections")).collect()}
    for i, (_, want) in enumerate(cases):
        assert [(x.section, x.change) for x in found[i].edits] == want
        assert found[i].sections == [at for at, _ in want]
    assert [[tuple(p) for p in x.paragraphs] for x in found[5].edits] == [changed(0), changed(2)]
    # On a single line, the paragraph of eight words tells the place.
    words = TEXT.replace("\n", " ").split(" ")
    assert [(x.section, [tuple(p) for p in x.paragraphs]) for x in found[99].edits] == [(0, changed(words.index("w2x3") // 8))]
