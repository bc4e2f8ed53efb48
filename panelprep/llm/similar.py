"""Groups of similar documents by the Jaccard similarity of their word shingles.

An exact join in two ways, by set size.  Light sets are joined on subsets of
the size that similar sets must share.  Heavy sets are joined over inverted
lists of the shingles that come first in a common order, rare ones first; two
similar sets share one of those.  The border between both follows from what
each way would cost.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.llm.components import connected
from panelprep.llm.shingles import Shingler, mixed
from panelprep.llm.tables import read_table, written

#: Shingles that tasks count together before they report those that occur twice.
COUNTED = 2_000_000
#: Shingles in more than one of so many documents come last in the common order.  There are at
#: most so many times the mean set size of them, which bounds the table that all tasks hold.
COMMON_SHARE = 2000
#: Largest size for light sets; beyond, subsets are too many at any price.
LIGHT_MOST = 12
#: Documents of one inverted list that are compared at a time.
LIST_BLOCK = 1000
#: Lists of up to so many documents are compared many at a time.
FEW = 50
#: Pairs whose sketches are compared at a time.
SKETCHED = 20_000
#: Documents whose sets a task makes at a time.
SLICE = 500
#: Bits of the filter that picks the documents whose sets are compared.
FILTER_BITS = 1 << 26


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), SLICE):
            yield batch.slice(i, SLICE)


class Rule:
    """Two sets are similar if 100 * |both| >= percent * |either|."""

    def __init__(self, percent: int):
        self.percent = percent

    def overlap(self, a, b):
        """Shingles that similar sets of these sizes share at least."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def partners(self, size: int) -> range:
        return range(-(-self.percent * size // 100), 100 * size // self.percent + 1)

    def prefix(self, size: int) -> int:
        return size - -(-self.percent * size // 100) + 1

    def subsets(self, size: int, most: int) -> list[tuple[int, int, int]]:
        """(smaller size, larger size, shared shingles) for each partner size up to ``most``."""
        return [(min(size, t), max(size, t), self.overlap(size, t)) for t in self.partners(size) if t <= most]

    def border(self, scanned: float) -> int:
        """Largest light size: there, subsets cost less than lists of ``scanned`` entries and a comparison."""
        size = 0
        while size < LIGHT_MOST:
            s = size + 1
            if sum(comb(s, o) for _, _, o in self.subsets(s, LIGHT_MOST)) > self.prefix(s) * (1 + scanned) + s:
                break
            size = s
        return size


def set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    total = np.bitwise_xor.reduce(shingles, keepdims=True) + np.uint64(3) * shingles.sum(keepdims=True) + np.uint64(len(shingles))
    return int(mixed(total).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles each of 256 hash ranges holds, 255 at most."""
    return np.minimum(np.bincount(shingles >> np.uint64(56), minlength=256), 255).astype(np.uint8).tobytes()


def parities(shingles: np.ndarray) -> bytes:
    """Bits for two to four hash ranges a shingle, set where a range holds an odd number of shingles."""
    ranges = max(8, 2 << len(shingles).bit_length())
    held = np.bincount((shingles & np.uint64(ranges - 1)).astype(np.int64), minlength=ranges)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").tobytes()


def least_apart(x: bytes, y: bytes) -> int:
    """So many shingles at least lie in one of two sets only, by their parities."""
    x, y = sorted((x, y), key=len)
    own, other, bits = int.from_bytes(x, "little"), int.from_bytes(y, "little"), 8 * len(y)
    while bits > 8 * len(x):
        # The upper half of the ranges falls onto the lower one.
        bits //= 2
        other = (other >> bits) ^ (other & ((1 << bits) - 1))
    return (own ^ other).bit_count()


def packed(shingles: np.ndarray) -> bytes:
    """The hashes' upper 40 bits, enough to compare two sets."""
    return (shingles >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpacked(data: pa.Scalar) -> np.ndarray:
    parts = np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(-1, 5)
    out = np.zeros((len(parts), 8), dtype=np.uint8)
    out[:, :5] = parts
    return out.view(np.uint64)[:, 0]


def profiles(df: DataFrame, width: int) -> DataFrame:
    """``id``, ``size``, ``set_id`` and ``sketch`` of each text's set; ``common`` lists shingles that several sets hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, waiting, seen, held = Shingler(width), [], set(), 0

        def common() -> tuple[np.ndarray, np.ndarray]:
            values, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *waiting]), return_counts=True)
            return values[counts > 1].view(np.int64), counts[counts > 1]

        def rows(ids: pa.Array, sizes: list, sets: list, sketches: list, found: tuple) -> pa.RecordBatch:
            lists = [pa.array([None] * (len(ids) - 1) + [x.tolist()], pa.list_(pa.int64())) if len(ids) else pa.array([], pa.list_(pa.int64())) for x in found]
            return pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int32()), pa.array(sets, pa.int64()), pa.array(sketches, pa.binary()), *lists], ["id", "size", "set_id", "sketch", "common", "counts"])

        nothing = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in slices(batches):
            sizes, sets, sketches = [], [], []
            for own in make.sets(batch.column(1)):
                sketches.append(sketch(own))
                sizes.append(len(own))
                sets.append(set_id(own))
                if len(own) and sets[-1] not in seen:
                    seen.add(sets[-1])
                    waiting.append(own)
                    held += len(own)
            if held >= COUNTED:
                yield rows(batch.column(0), sizes, sets, sketches, common())
                waiting, seen, held = [], set(), 0
            else:
                yield rows(batch.column(0), sizes, sets, sketches, nothing)
        if waiting:
            # A row without a document carries the last counts.
            yield rows(pa.array([None], batch.column(0).type), [0], [0], [None], common())

    kind = df.schema["id"].dataType.simpleString()
    return df.mapInArrow(run, f"id {kind}, size int, set_id long, sketch binary, common array<long>, counts array<long>")


def postings(df: DataFrame, width: int, rule: Rule, light: int, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``key``, ``set_id``, ``size`` and ``at``: where sets can meet.

    Sets beyond ``light``, and those that can be similar to one, give their
    first shingles with the place in the common order.  Light sets give their
    subsets, and instead of a place the negative size of the smaller partner.
    """
    shared = df.sparkSession.sparkContext.broadcast((common, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, seen, (common, counts) = Shingler(width), set(), shared.value
        for batch in slices(batches):
            keys, ids, sizes, places = [], [], [], []

            def add(key: np.ndarray, own: int, size: int, at: np.ndarray) -> None:
                keys.append(key)
                ids.append(np.full(len(key), own))
                sizes.append(np.full(len(key), size, dtype=np.int32))
                places.append(at.astype(np.int32))

            for own in make.sets(batch.column(1)):
                size = len(own)
                if not size or (name := set_id(own)) in seen:
                    continue
                if len(seen) > 200_000:
                    seen.clear()
                seen.add(name)
                if rule.partners(size)[-1] > light:
                    if len(common):
                        k = np.minimum(np.searchsorted(common, own), len(common) - 1)
                        often = np.where(common[k] == own, counts[k], 0)
                        first = own[np.argsort(often, kind="stable")[: rule.prefix(size)]] if often.any() else own[: rule.prefix(size)]
                    else:
                        first = own[: rule.prefix(size)]
                    add(first, name, size, np.arange(len(first)))
                if size <= light:
                    for low, high, shared_size in rule.subsets(size, light):
                        parts = np.array(list(combinations(own, shared_size)), dtype=np.uint64)
                        key = np.full(len(parts), low * 100 + high, dtype=np.uint64)
                        for column in parts.T:
                            key = mixed(key * np.uint64(3) ^ column)
                        add(key, name, size, np.full(len(key), -low))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), *[pa.array(np.concatenate(x)) for x in (ids, sizes, places)]], ["key", "set_id", "size", "at"])

    return df.mapInArrow(run, "key long, set_id long, size int, at int")


def beside_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and set, those whose key has an earlier set, beside that key's first row.

    ``opens`` marks the first of them for each key.
    """
    names = ["key", "set_id", "size", "at"]
    first, last, opened = None, None, None
    for batch in batches:
        now = [batch.column(n).to_numpy() for n in names]
        if not len(now[0]):
            continue
        if first is not None:
            now = [np.concatenate(([a, b], c)) for a, b, c in zip(first, last, now)]
        new = np.concatenate(([True], now[0][1:] != now[0][:-1]))
        begin = np.flatnonzero(new)[np.cumsum(new) - 1]
        again = ~new & np.concatenate(([False], now[1][1:] == now[1][:-1]))
        other = np.flatnonzero((now[1] != now[1][begin]) & ~again)
        if first is not None:
            other = other[other > 1]  # the row before was given already
        first, last = [x[begin[-1]] for x in now], [x[-1] for x in now]
        if len(other):
            keys = now[0][other]
            opens = np.concatenate(([keys[0] != opened if opened is not None else True], keys[1:] != keys[:-1]))
            opened = keys[-1]
            columns = [x[other] for x in now] + [x[begin[other]] for x in now[1:]] + [opens]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [*names, "first_id", "first_size", "first_at", "opens"])


def can_be_similar(rule: Rule, size, at, size2, at2):
    """Whether sets that meet at these places may share enough from there on."""
    need = F.ceil(F.lit(rule.percent) * (size + size2) / F.lit(100 + rule.percent) - 1e-9)
    return F.least(size - at, size2 - at2) >= need


def compared(pairs: DataFrame, df: DataFrame, classes: DataFrame, width: int, rule: Rule) -> DataFrame:
    """Those pairs ``a``, ``b`` of set ids whose sets are similar.

    Sketches rule most others out before whole sets are made, and parities,
    which grow with the sets, most of the rest before those are moved.
    """

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, 256).astype(np.int16) for c in ("x", "y"))
            size = batch.column("sizes").to_numpy()
            # Every shingle by which two counts differ lies in one of the sets only.
            apart = np.abs(x - y).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= size - 2 * rule.overlap(size, 0)))

    known = classes.select("set_id", "size", "sketch")
    near = pairs.join(known.toDF("a", "n", "x"), "a").join(known.toDF("b", "m", "y"), "b").select("a", "b", (F.col("n") + F.col("m")).cast("long").alias("sizes"), "x", "y")
    pairs = written(near.mapInArrow(close, "a long, b long"), "pairs")
    ids = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct().join(classes.select("set_id", "id"), "set_id")
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = ids.select((place + 1).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    # Buckets are numbered from 1 and the bits of positive numbers from 0.
    wanted = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for r in bits.collect():  # at most FILTER_BITS bits
        wanted[(r.bucket - 1) * 4096 :][:4096] = np.frombuffer(r.bits, dtype=np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, wanted = Shingler(width), shared.value
        for batch in slices(batches):
            p = batch.column(2).to_numpy()
            texts = batch.column(1).filter(pa.array((wanted[p >> 3] >> (p & 7).astype(np.uint8)) & 1 == 1))
            own = [s for s in make.sets(texts) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in own], pa.int64()), pa.array([len(s) for s in own], pa.int64()), pa.array([parities(s) for s in own], pa.binary()), pa.array([packed(s) for s in own], pa.binary())],
                ["set_id", "size", "parities", "shingles"],
            )

    def closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("x", "y", "sizes")))
            yield batch.select(["a", "b"]).filter(pa.array([least_apart(x, y) <= n - 2 * rule.overlap(n, 0) for x, y, n in rows], pa.bool_()))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (unpacked(v) for v in (x, y))
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= rule.percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = written(df.select("id", "text", place).mapInArrow(sets, "set_id long, size long, parities binary, shingles binary").dropDuplicates(["set_id"]), "sets")
    known = found.select("set_id", "size", "parities")
    near = pairs.join(known.toDF("b", "m", "y"), "b").join(known.toDF("a", "n", "x"), "a").select("a", "b", (F.col("n") + F.col("m")).alias("sizes"), "x", "y")
    pairs = near.mapInArrow(closer, "a long, b long")
    both = pairs.join(found.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
    both = both.join(found.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
    return written(both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long").distinct(), "links")


def near_in_short_lists(batches: Iterator[pa.RecordBatch], rule: Rule, nearest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs ``a``, ``b`` of different groups within each ``list`` that sizes, places and sketches allow to be similar."""
    for batch in batches:
        lists = batch.column(0)
        sets = lists.flatten()
        ids, size, at, root = (sets.field(c).to_numpy().astype(np.int64) for c in ("set_id", "size", "at", "root"))
        # Each set meets those after it in its list.
        n = lists.value_lengths().to_numpy()
        after = np.repeat(np.cumsum(n), n) - np.arange(len(ids)) - 1
        x = np.repeat(np.arange(len(ids)), after)
        y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(after) - after, after)
        need = rule.overlap(size[x], size[y])
        fits = (root[x] != root[y]) & (np.minimum(size[x] - at[x], size[y] - at[y]) >= need)
        x, y, spare = x[fits], y[fits], (size[x] + size[y] - 2 * need)[fits]
        sketches = np.frombuffer(b"".join(sets.field("sketch").to_pylist()), dtype=np.uint8).reshape(-1, 256)
        for i in range(0, len(x), SKETCHED):
            part = slice(i, i + SKETCHED)
            spare[part] -= np.abs(sketches[x[part]].astype(np.int16) - sketches[y[part]]).sum(axis=1)
        x, y, spare = x[spare >= 0], y[spare >= 0], spare[spare >= 0]
        if nearest:
            order = np.lexsort((-spare, x))
            order = order[np.unique(x[order], return_index=True)[1]]
            x, y = x[order], y[order]
        pairs = np.unique(np.sort(np.stack([ids[x], ids[y]], axis=1), axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def remaining_pairs(lists: DataFrame, groups: DataFrame, classes: DataFrame, rule: Rule, nearest: bool) -> DataFrame:
    """Pairs that share a list but not yet a group, and whose sketches allow a link.

    With ``nearest``, each set comes with one partner at most in each block, that
    with the closest sketch.

    ``lists`` has one row for each set in a list.  Lists whose sets are all in
    one group are done.  The others are cut into blocks, two of which meet in a
    task.  Only blocks where sizes and places allow a link are compared, many
    short ones at a time and long ones each on its own.  Only pairs that the
    sketches of their sets don't rule out become rows.
    """
    lists = lists.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    whole = Window.partitionBy("key")
    rows = lists.select("*", F.min("root").over(whole).alias("low"), F.max("root").over(whole).alias("high"), F.count("*").over(whole).alias("n")).where("low < high")
    rows = rows.withColumn("blocks", F.ceil(F.col("n") / LIST_BLOCK).cast("int")).withColumn("own", F.pmod("set_id", "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    member = F.struct("set_id", "size", "at", "root", "own")
    rows = rows.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(F.collect_list(member).alias("list"))
    fits = lambda x, y: (x["root"] != y["root"]) & can_be_similar(rule, x["size"], x["at"], y["size"], y["at"])
    rows = written(rows.where(F.exists("list", lambda x: F.exists("list", lambda y: fits(x, y)))), "blocks")

    def members(rows: DataFrame) -> DataFrame:
        return rows.select("key", "i", "j", F.explode("list").alias("m")).select("key", "i", "j", "m.*").join(classes.select("set_id", "sketch"), "set_id")

    few = members(rows.where(F.size("list") <= FEW)).groupBy("key", "i", "j").agg(F.collect_list(F.struct("set_id", "size", "at", "root", "sketch")).alias("list"))
    few = few.select("list").mapInArrow(lambda batches: near_in_short_lists(batches, rule, nearest), "a long, b long")
    rows = members(rows.where(F.size("list") > FEW))

    def near(block: pa.Table) -> pa.Table:
        ids, size, at, root, own = (block[c].to_numpy().astype(np.int64) for c in ("set_id", "size", "at", "root", "own"))
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, 256).astype(np.int16)
        single = block["i"][0] == block["j"][0]
        found = [np.zeros((0, 2), dtype=np.int64)]
        for k in range(len(ids)):
            beyond = ids > ids[k] if single else own > own[k]
            need = rule.overlap(size, size[k])
            some = np.flatnonzero(beyond & (root != root[k]) & (np.minimum(size - at, size[k] - at[k]) >= need))
            apart = np.abs(sketches[some] - sketches[k]).sum(axis=1)
            spare = size[some] + size[k] - 2 * need[some] - apart
            some, spare = some[spare >= 0], spare[spare >= 0]
            if nearest and len(some):
                some = some[[spare.argmax()]]
            found.append(np.sort(np.stack([np.full(len(some), ids[k]), ids[some]], axis=1), axis=1))
        a, b = np.concatenate(found).T
        return pa.table({"a": a, "b": b})

    return few.union(rows.groupBy("key", "i", "j").applyInArrow(near, "a long, b long")).distinct()


def group_similar(df: DataFrame, key: str, text: str, width: int = 5, percent: int = 75) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for each row.

    Rows are linked if their shingle sets have a Jaccard similarity of
    ``percent`` or more; a component is what links connect, named by its
    smallest key.  Null and empty texts have no shingles and no links.  Rows
    with a null or repeated key are grouped like all others; a component is
    named null only if none of its rows has a key.

    Equal sets are one from the start.  In each inverted list all sets are
    first compared with one of them, which ties most groups of copies
    together.  Next, each set is compared with one of another group in each of
    its lists, which joins near copies that don't resemble the first of their
    list.  Then whatever shares a list but no group yet is compared in full, so
    no link is lost; only pairs whose sketches allow a link leave the tasks.
    """
    rule = Rule(percent)
    df = df.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    found = written(profiles(df, width), "profiles")
    documents = found.where("sketch is not null").select("id", "size", "set_id")
    sets = found.where("size > 0").groupBy("set_id")
    classes = written(sets.agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "classes")

    total = documents.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("shingles")).first()
    common = found.where("size(common) > 0").select(F.explode(F.arrays_zip("common", "counts")).alias("c")).groupBy("c.common").agg(F.sum("c.counts").alias("n"))
    common = common.where(F.col("n") >= max(3, total.n / COMMON_SHARE)).toPandas()
    order = np.argsort(common["common"].to_numpy(dtype=np.int64).view(np.uint64))
    values, counts = common["common"].to_numpy(dtype=np.int64).view(np.uint64)[order], common["n"].to_numpy(dtype=np.int64)[order]
    light = rule.border(1 + float((counts.astype(float) ** 2).sum()) / max(1, total.shingles))

    meet = postings(df, width, rule, light, values, counts)
    meet = meet.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(beside_first, "key long, set_id long, size int, at int, first_id long, first_size int, first_at int, opens boolean")
    meet = written(meet, "meetings")
    # Sets with a subset in common are similar, if one of them has the smaller of both sizes.
    subsets = meet.where("at < 0")
    rows = subsets.select("key", "set_id", "size", "at").union(subsets.where("opens").select("key", "first_id", "first_size", "first_at"))
    centers = rows.where("size = -at").groupBy("key").agg(F.min("set_id").alias("b"))
    light_links = rows.join(centers, "key").select(F.col("set_id").alias("a"), "b").where("a <> b").distinct()

    lists = meet.where("at >= 0")
    fits = can_be_similar(rule, F.col("size"), F.col("at"), F.col("first_size"), F.col("first_at"))
    stars = lists.where(fits).select(F.col("first_id").alias("a"), F.col("set_id").alias("b")).distinct()
    links = light_links.union(compared(stars, df, classes, width, rule))
    groups = connected(links)
    members = lists.select("key", "set_id", "size", "at").union(lists.where("opens").select("key", "first_id", "first_size", "first_at"))
    for nearest in (True, False):
        rest = remaining_pairs(members, groups, classes, rule, nearest)
        groups = connected(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(compared(rest, df, classes, width, rule)))

    named = classes.select("set_id", "id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    names = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(names, "root").select("set_id", "component_id")
    # Documents without shingles get a key of their own, so that they don't meet in one task.
    own = documents.withColumn("set_id", F.when(F.col("size") > 0, F.col("set_id")))
    full = own.where("set_id is not null").join(named, "set_id")
    none = own.where("set_id is null").withColumn("component_id", F.col("id"))
    return full.select("id", "size", "component_id").union(none.select("id", "size", "component_id")).select(F.col("id").alias(key), F.col("size").cast("long").alias("n_shingles"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return group_similar(read_table(spark, folder, "documents"), "doc_id", "text")
