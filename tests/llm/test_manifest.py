from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from panelprep.llm.manifest import manifest, record_hash


def h(text):
    return sha256(text.encode()).hexdigest()


def whole_tree(leaves):
    """All levels of a tree, built in one piece."""
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([h("".join(found[-1][i : i + 8])) for i in range(0, len(found[-1]), 8)])
    return found


def expected(rows):
    """Brute force: key, leaf, subroot, root, proof and folded root of each row."""
    groups = {}
    for key, group, leaf, found in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(group, []).append((key, leaf, found))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: whole_tree([leaf for _, leaf, _ in groups[g]]) for g in names}
    top = whole_tree([trees[g][-1][0] for g in names])
    out = []
    for k, g in enumerate(names):
        for i, (key, leaf, found) in enumerate(groups[g]):
            beside, node = "", found
            for tree, at in ((trees[g], i), (top, k)):
                for level in tree[:-1]:
                    first = at // 8 * 8
                    run = level[first : first + 8]
                    beside += "".join(run[: at % 8] + run[at % 8 + 1 :])
                    node = h("".join(run[: at % 8]) + node + "".join(run[at % 8 + 1 :]))
                    at //= 8
            out.append((key or -1, leaf, trees[g][-1][0], top[-1][0], h(beside), node))
    return sorted(out)


def check(spark, rows):
    df = spark.createDataFrame(rows, "id long, kind string, a string, b string")
    got = manifest(df, "id", "kind", "a", "b").collect()
    assert sorted((r.id or -1, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got) == expected(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    assert all(r.copied[-1] == r.folded_root for r in got if r.copied)
    return got


def test_trees_of_one_block_and_of_many(spark):
    rows = [(i, "en" if i % 5 else "é", h(f"{i}"), h(f"{i}{'x' if i % 3 == 0 else ''}")) for i in range(5400)]
    got = check(spark, rows)
    assert all(r.verified == (r.id % 3 != 0) for r in got)


def test_null_keys_and_groups_repeated_rows_and_lone_leaves(spark):
    rows = [(None, "de", h("n"), h("n")), (None, None, h("m"), h("y")), (7, "de", h("a"), h("a")), (7, "de", h("b"), h("z")), (1, "", h("c"), h("c"))]
    check(spark, rows)
    again = check(spark, rows[2:3] * 20)
    assert all(r.verified for r in again)
    (one,) = check(spark, rows[:1])
    assert one.leaf == one.subroot == one.root == one.folded_root and one.copied == []
    assert manifest(spark.createDataFrame([], "id long, kind string, a string, b string"), "id", "kind", "a", "b").count() == 0


def test_more_groups_than_a_block_holds(spark):
    check(spark, [(i, f"g{i}", h(f"{i}"), h(f"{i % 7}")) for i in range(600)])


@pytest.mark.parametrize("row, text", [((5, "aé", None), "1:53:aé-"), ((None, "", "x"), "-0:1:x")])
def test_records_are_hashed_with_lengths(spark, row, text):
    df = spark.createDataFrame([row], "a long, b string, c string")
    assert df.select(record_hash([F.col("a"), F.col("b"), F.col("c")]).alias("h")).first().h == h(text)
