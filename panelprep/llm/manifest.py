"""A Merkle manifest of a dataset that proves each record and keeps a version for each altered one.

Records are the leaves of one tree for each group (such as a language), in the
order of their keys; every eight consecutive nodes have their hash as parent.
The groups' roots are the leaves of one more tree, whose root stands for the
dataset.  An altered record doesn't change the tree but starts a version: it
has copies of the leaf's ancestors and shares all other nodes.

No task holds a whole tree.  Blocks of 512 aligned leaves are three levels
high; their tops are cut into blocks again, until each tree has one.  On the
way back every block gets the hashes beside the path from its top to the root,
so that its versions continue there.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelprep.llm.tables import joined, written

FANOUT = 8
#: Levels that one block covers, and the leaves below them.
HEIGHT = 3
BLOCK = FANOUT**HEIGHT

PATH = "array<struct<left: string, right: string>>"


def record_hash(columns: list[Column]) -> Column:
    """SHA-256 over all columns as text, each led by its length in bytes; null is a dash."""
    spelled = [F.concat(F.octet_length(c).cast("string"), F.lit(":"), c) for c in (c.cast("string") for c in columns)]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in spelled]).cast("binary"), 256)


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their place ``at`` in their ``tree`` and its ``size``.

    Rows are sorted across tasks by ranges; what the tasks before hold of the
    same tree is added to the place in the own task.
    """
    rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "sorted").withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return joined(rows, parts, ["tree", "part"], "inner").withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def in_blocks(nodes: DataFrame) -> DataFrame:
    """One row for each aligned block of ``nodes``, which have ``tree``, ``size``, ``at``, ``node`` and others."""
    block = F.floor(F.col("at") / BLOCK).alias("block")
    rest = [c for c in nodes.columns if c not in ("tree", "size", "at")]
    return nodes.groupBy("tree", block).agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", *rest))).alias("nodes"))


def levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """The nodes of a block from its leaves to its top; ``whole`` if it is all of its tree."""
    found = [nodes]
    while len(found[-1]) > 1 or not whole and len(found) <= HEIGHT:
        found.append([hashed(*found[-1][i : i + FANOUT]) for i in range(0, len(found[-1]), FANOUT)])
    return found


def path(found: list[list[str]], at: int) -> list[dict[str, str]]:
    """What stands left and right of a leaf's ancestors, from the leaf up."""
    steps = []
    for level in found[:-1]:
        first = at - at % FANOUT
        steps.append({"left": "".join(level[first:at]), "right": "".join(level[at + 1 : first + FANOUT])})
        at //= FANOUT
    return steps


def each_block(blocks: DataFrame, rows: Callable[[dict, list[list[str]]], list[dict]], schema: str) -> DataFrame:
    """``rows`` of each block and its levels."""
    arrow = blocks.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                found = levels([n["node"] for n in block["nodes"]], block["size"] <= BLOCK)
                yield pa.RecordBatch.from_pylist(rows(block, found), to_arrow_schema(arrow))

    return blocks.mapInArrow(run, schema)


def climbed(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all heights, lowest first, and the root ``node`` of each ``tree``."""
    heights = []
    while True:
        heights.append(written(in_blocks(nodes), "blocks"))
        top = lambda b, found: [{"tree": b["tree"], "at": b["block"], "size": -(-b["size"] // BLOCK), "node": found[-1][0]}]
        nodes = written(each_block(heights[-1], top, "tree string, at long, size long, node string"), "tops")
        if nodes.where("size > 1").isEmpty():
            return heights, nodes.select("tree", "node")


def descended(heights: list[DataFrame], above: DataFrame) -> DataFrame:
    """Blocks of the lowest height with the columns of ``above``: ``tree``, ``path`` (from the tree's root up) and others.

    ``path`` then starts at the block's top.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in above.schema)

    def continued(block: dict, found: list[list[str]]) -> list[dict]:
        return [block | {"block": n["at"], "path": path(found, i) + block["path"]} for i, n in enumerate(block["nodes"])]

    for blocks in reversed(heights[1:]):
        above = each_block(joined(blocks, above, ["tree", "block"], "inner"), continued, kinds)
    return joined(heights[0], above, ["tree", "block"], "inner")


def manifest(df: DataFrame, key: str, group: str, leaf: str, found: str) -> DataFrame:
    """The proof of each record, and the version that the record as ``found`` makes.

    ``leaf`` and ``found`` are columns with the hashes of the record as it was
    listed and as it is now.  Groups are ordered by their bytes, null first;
    records by key, null first, and those with equal keys by their hashes.

    One row per record: the key column, ``leaf``, ``subroot`` of its group,
    ``root``, ``proof_sha256`` over all hashes beside its path, ``copied`` (the
    version's own nodes from the leaf's parent to the root; it shares all
    others), ``folded_root``, the version's root, and ``verified``, whether
    that is the root.  An empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = df.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.col(found).alias("found"))
    # Written first, so that looking for the ranges' borders doesn't hash all records once more.
    heights, subroots = climbed(placed(written(leaves, "leaves"), ["key", "node", "found"]))

    groups = placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node"), ["key"])
    upper, root = climbed(groups)
    above = descended(upper, root.select("tree", F.array().cast(PATH).alias("path"), F.col("node").alias("root")))
    ends = lambda b, found: [{"tree": n["key"], "subroot": n["node"], "root": b["root"], "path": path(found, i) + b["path"]} for i, n in enumerate(b["nodes"])]
    above = each_block(above, ends, f"tree string, subroot string, root string, path {PATH}")

    def proofs(block: dict, found: list[list[str]]) -> list[dict]:
        rows = []
        for i, n in enumerate(block["nodes"]):
            steps = path(found, i) + block["path"]
            version = [n["found"]]
            for s in steps:
                version.append(hashed(s["left"], version[-1], s["right"]))
            rows.append({
                key: n["key"], "leaf": n["node"], "subroot": block["subroot"], "root": block["root"],
                "proof_sha256": hashed(*[s["left"] + s["right"] for s in steps]),
                "copied": version[1:], "folded_root": version[-1], "verified": version[-1] == block["root"],
            })
        return rows

    kind = df.schema[key].dataType.simpleString()
    digests = "leaf string, subroot string, root string, proof_sha256 string, copied array<string>, folded_root string, verified boolean"
    return each_block(descended(heights, above), proofs, f"`{key}` {kind}, {digests}")
