import random
import re

import numpy as np
import pyarrow as pa
import pytest

from panelprep.llm import similar
from panelprep.llm.components import connected
from panelprep.llm.similar import Rule, group_similar, least_apart, near_in_short_lists, parities, sketch


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected(rows):
    """Components by comparing all pairs."""
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def corpus(seed, n=260):
    """Invented texts with exact and near copies, short ones and a passage that many share."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(300))
    passage, texts = " ".join(word() for _ in range(40)), [None, "", " \t\n", "one", "One", "a b c d", "ÉA éa x y z", "x y b c d e"]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.6 and len(texts) > 12:
            words = (texts[rng.randrange(8, len(texts))] or "").split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
            texts.append(" ".join(words))
        else:
            texts.append(" ".join([*([passage] if rng.random() < 0.3 else []), *(word() for _ in range(rng.choice([3, 6, 9, 12, 20, 60, 200])))]))
    return list(enumerate(texts))


def check(spark, rows):
    df = spark.createDataFrame(rows, "k long, t string").repartition(5)
    got = {r.k: (r.n_shingles, r.component_id) for r in group_similar(df, "k", "t").collect()}
    assert got == expected(rows)


def test_groups_equal_those_of_all_pairs(spark):
    check(spark, corpus(1))


def test_rows_without_a_key_are_grouped(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    df = spark.createDataFrame([(None, a), (2, a + " more"), (None, b), (None, b), (None, None), (1, c)], "k long, t string")
    got = sorted((tuple(r) for r in group_similar(df, "k", "t").collect()), key=str)
    assert got == sorted([(None, 26, 2), (2, 27, 2), (None, 26, None), (None, 26, None), (None, 0, None), (1, 26, 1)], key=str)


def test_short_lists_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "LIST_BLOCK", 7)
    monkeypatch.setattr(similar, "COMMON_SHARE", 20)
    monkeypatch.setattr(Rule, "border", lambda self, scanned: 9)
    check(spark, corpus(2))


def test_parities_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 8, 100, 3000):
        for other in (size, size + size // 4, 3 * size):
            pool = rng.integers(0, 2**63, size + other, dtype=np.uint64)
            for shared in (0, size // 2, size):
                x, y = np.sort(pool[:size]), np.sort(pool[size - shared : size - shared + other])
                apart = len(np.setxor1d(x, y))
                assert least_apart(parities(x), parities(y)) == least_apart(parities(y), parities(x)) <= apart


@pytest.mark.parametrize("block", [3, 20_000])
def test_short_lists_give_only_pairs_with_close_sketches(monkeypatch, block):
    monkeypatch.setattr(similar, "SKETCHED", block)
    rng = np.random.default_rng(5)
    base = [rng.integers(0, 2**63, 100, dtype=np.uint64) * np.uint64(2) for _ in range(12)]
    near = [np.concatenate([b[:95], rng.integers(0, 2**63, 5, dtype=np.uint64)]) for b in base[:3]]
    row = lambda i, s, root=None: {"set_id": i, "size": len(s), "at": 0, "root": i if root is None else root, "sketch": sketch(s)}
    first = [row(i, s) for i, s in enumerate(base)] + [row(100 + i, s) for i, s in enumerate(near)]
    second = [row(200, base[0]), row(201, near[0], 200), row(202, near[0])]
    kind = pa.list_(pa.struct([("set_id", pa.int64()), ("size", pa.int32()), ("at", pa.int32()), ("root", pa.int64()), ("sketch", pa.binary())]))
    batch = pa.RecordBatch.from_arrays([pa.array([first, [], second, [row(300, base[5])]], kind)], ["list"])

    def pairs(nearest):
        return [tuple(r.values()) for out in near_in_short_lists(iter([batch]), Rule(75), nearest) for r in out.to_pylist()]

    assert pairs(False) == [(0, 100), (1, 101), (2, 102), (200, 202), (201, 202)]
    assert pairs(True) == [(0, 100), (1, 101), (2, 102), (200, 202), (201, 202)]


def test_empty_table(spark):
    assert group_similar(spark.createDataFrame([], "k long, t string"), "k", "t").count() == 0


def test_chain_and_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}
