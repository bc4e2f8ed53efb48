import random
import re
from collections import Counter

from panelprep.llm import phrases
from panelprep.llm.phrases import mine_phrases


def expected(rows, top, least):
    """Brute force: every phrase of every language."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        best = []
        for p, a in candidates.items():
            if p not in covered:
                s, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (s, a, p, left, right) in enumerate(sorted(best)[:top]):
            out.append((lang, i + 1, p.decode(), -a, left, right, totals[lang], -s))
    return sorted(out)


def texts(n, seed):
    draw = random.Random(seed)
    words = ["a", "The", "cat's", "é", "#", "x\x0by", "zz", "of", "sat", "b-c", "ß", "\x00", "up"]
    ends = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", " ; "]
    often = ["the cat's  é ", "of a b-c! ", "up up up "]
    return [
        ("".join(draw.choice(often) if draw.random() < 0.2 else draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(60))))
        for _ in range(n)
    ]


def check(spark, rows, top, least=10):
    df = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in mine_phrases(df, "lang", "text", top, least).collect())
    assert got == expected(rows, top, least)
    return got


def test_all_phrases_of_several_languages(spark):
    rows = [(lang, t) for i, lang in enumerate(["en", "de", None, ""]) for t in texts(80 * (i + 1), i)]
    assert check(spark, rows + [("en", None), (None, ""), ("fr", " . "), ("it", "one of a kind")], 2000)


def test_few_best_phrases_need_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(phrases, "STEP", 1.5)
    monkeypatch.setattr(phrases, "COUNTED_BYTES", 2000)
    rows = [("en", t) for t in texts(300, 5)] + [("de", t) for t in texts(100, 6)]
    for top in (3, 20):
        assert len(check(spark, rows, top, 4)) == 2 * top


def test_repeated_rows_ties_and_no_rows(spark):
    check(spark, [("en", "one two three four five. six")] * 12 + [("en", "one two")] * 30, 3)
    check(spark, [], 3)
