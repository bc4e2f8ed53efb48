import re

from pyspark.sql import functions as F

from panelprep.llm.secrets import find_secrets, redacted

KEY = "aB3" * 12  # an invented key of mixed letters and digits
TEXTS = {
    1: "API_key = 'abc.DEF-123' and token:short, é PassWord=\"longer1\" token=token:abcdefg",
    2: "AKIA" + "Z9" * 8 + " and AKIASHORT " + "0f" * 12 + " " + "0f" * 11,
    3: f"login: someone@x key {KEY}",
    4: f"just a key {KEY}",
    5: f"login: someone@x {'.' * 300} {KEY} https://db.example.org/x",
    6: f"https://db.example.org/x login: someone@x {KEY}",
    7: "",
    8: None,
    9: "word " * 60000 + "secret: abcdef",
}


def base(t):
    t = t or ""
    out = [(m.start(), 0, "assign", m.end()) for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", t) if len(m[2]) > 5]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) > 19]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) > 23]
    return [(k, a, b) for a, _, k, b in sorted(out)]


def test_strong_and_linked_spans(spark):
    df = spark.createDataFrame([(i, t, 1) for i, t in TEXTS.items()] * 2, "id long, text string, secrets int")
    rows = find_secrets(df).collect()
    assert len(rows) == 2 * len(TEXTS)
    weak = {}
    for r in rows:
        spans = [tuple(s) for s in r.secrets]
        assert [s for s in spans if s[0] in ("assign", "access", "hex")] == base(TEXTS[r.id])
        weak[r.id] = {s[0] for s in spans} - {"assign", "access", "hex"}
    assert {i: w for i, w in weak.items() if w} == {3: {"user", "key"}, 6: {"user", "key", "host"}}
    assert find_secrets(df.limit(0)).count() == 0


def test_long_parts_meet_what_stands_at_either_end(spark):
    long, user, url = "aB3" * 200, "login: bob", "https://db.example.org/"  # invented, like all texts here
    texts = {
        1: (f"{long} {user}", {"key", "user"}),
        2: (f"{user} {long}", {"key", "user"}),
        3: (f"token={'x-' * 400} {user}", {"user"}),
        4: (f"{'0f' * 500} {user}", {"user"}),
        5: (f"{user} {url}{'p-' * 400} {KEY}", {"host"}),
        6: (f"{long}{' ' * 201}{user}", set()),
        7: (f"{long}{' ' * 200}{user}", {"key", "user"}),
        8: (f"{url}{'p-' * 400}?{user.replace(' ', '')}&{'p-' * 400} {KEY}", {"host"}),
    }
    df = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "id long, text string")
    found = {r.id: {s.kind for s in r.secrets} - {"assign", "access", "hex"} for r in find_secrets(df).collect()}
    assert found == {i: kinds for i, (_, kinds) in texts.items()}


def test_redaction_covers_overlapping_spans(spark):
    text = "é token=" + "0a" * 15 + " b AKIA" + "X" * 16  # invented keys
    df = spark.createDataFrame([(1, text), (2, "none"), (3, None)], "id long, text string")
    found = find_secrets(df).join(df, "id").select("id", redacted(F.col("text"), F.col("secrets")).alias("out"))
    assert {r.id: r.out for r in found.collect()} == {1: "é [SECRET] b [SECRET]", 2: "none", 3: None}


def test_very_many_secrets_in_one_text(spark):
    text = "é token=abc123 x " * 30000  # invented keys
    df = spark.createDataFrame([(text,), ("token=abc123",), (None,)], "text string")
    found = find_secrets(df.withColumn("t", F.col("text"))).select(F.size("secrets").alias("n"), redacted(F.col("t"), F.col("secrets")).alias("out")).collect()
    assert sorted((r.n, r.out or "") for r in found) == [(0, ""), (1, "[SECRET]"), (30000, "é [SECRET] x " * 30000)]
    assert find_secrets(df).columns == ["secrets"]
