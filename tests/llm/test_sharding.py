from collections import Counter

from panelprep.llm.sharding import assign_shards, placed


def check(rows, shards):
    counts = Counter(r.shard for r in rows)
    assert max(counts.values()) - min(counts.get(s, 0) for s in range(shards)) <= 1
    for s in counts:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(counts[s]))


def test_even_shards_with_gapless_slots(spark):
    df = spark.range(1003).selectExpr("id", "id as shard")
    rows = assign_shards(df, "id", 7).collect()
    assert sorted(r.id for r in rows) == list(range(1003))
    check(rows, 7)


def test_one_key_null_keys_and_repeated_rows(spark):
    df = spark.range(900).selectExpr("if(id < 400, 5L, if(id < 500, null, id)) as k")
    rows = assign_shards(df, "k", 8).collect()
    assert len(rows) == 900
    check(rows, 8)


def test_fewer_rows_than_shards_and_none(spark):
    rows = assign_shards(spark.range(3), "id", 10).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [1, 1, 1]
    assert assign_shards(spark.range(0), "id", 10).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    df = spark.range(20000)
    before = {r.id: r.shard for r in assign_shards(df, "id", 10).collect()}
    after = {r.id: r.shard for r in assign_shards(df, "id", 11).collect()}
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.45 * len(before)  # dealing anew would move nine tenths


def test_overflow_walks_clockwise():
    loads = [(0, 0, 5), (1, 1, 1), (2, 2, 0)]
    assert placed(loads, [2, 2, 2]) == [(0, 0, 0, 0), (1, 0, 1, 0), (0, 2, 1, 1), (0, 3, 2, 0)]
