"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns ``virtual_nodes`` arcs of a hash ring and takes the rows
whose keys hash into them, up to its capacity.  Rows beyond the capacity go on
clockwise to the next arcs whose shards still have room.  Capacities add up to
the number of rows, so any two shards' counts differ by one at most, while a
change of the shard count moves few rows besides those it has to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.llm.tables import read_table, text_of, written

#: The ring's cells; arcs begin at cell borders.
RING_BITS = 16


def ring_arcs(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """One row per cell of the ring: the arc it lies in and the arc's shard.

    Arcs are numbered clockwise from 0.  Two virtual nodes that hash to one
    cell leave it to the lower shard.
    """
    nodes = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).alias("shard"), F.floor(F.col("id") / shards).alias("node"))
        .select("shard", cell_of(F.xxhash64(F.lit("node"), "shard", "node")).alias("cell"))
        .groupBy("cell")
        .agg(F.min("shard").alias("shard"))
    )
    clockwise = Window.orderBy("cell")
    arcs = nodes.select("shard", "cell", (F.row_number().over(clockwise) - 1).alias("arc"), F.lead("cell").over(clockwise).alias("next"))
    inside = arcs.select("arc", "shard", F.explode(F.expr(f"sequence(cell, coalesce(next - 1, {(1 << RING_BITS) - 1}))")).alias("cell"))
    # The cells before the first node belong to the last arc.
    ends = arcs.agg(F.min("cell").alias("first"), F.max_by("shard", "cell").alias("shard"), F.max("arc").alias("arc"))
    before = ends.where("first > 0").select("arc", "shard", F.explode(F.expr("sequence(0L, first - 1)")).alias("cell"))
    return inside.unionByName(before)


def cell_of(hashed):
    return F.shiftrightunsigned(hashed, 64 - RING_BITS)


def placed(loads: list[tuple[int, int, int]], capacity: list[int]) -> list[tuple[int, int, int, int]]:
    """Share the rows of each arc out to shards with room, clockwise.

    ``loads`` has (arc, shard, rows) in ring order.  Returns pieces: (arc,
    first row of the piece within the arc, shard, first slot there).  Every
    shard first takes what hashes to it; what is left over walks on.
    """
    room, taken, pieces, over = list(capacity), [0] * len(capacity), [], []

    def put(arc: int, start: int, shard: int, rows: int) -> int:
        rows = min(rows, room[shard])
        if rows:
            pieces.append((arc, start, shard, taken[shard]))
            room[shard] -= rows
            taken[shard] += rows
        return rows

    for i, (arc, shard, rows) in enumerate(loads):
        own = put(arc, 0, shard, rows)
        if own < rows:
            over.append((i, arc, own, rows))
    for i, arc, start, rows in over:
        while start < rows:
            i = (i + 1) % len(loads)
            start += put(arc, start, loads[i][1], rows - start)
    return pieces


def assign_shards(df: DataFrame, key: str, shards: int, virtual_nodes: int = 64, salts: int = 16) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in it).

    Shard counts differ by one at most.  The driver sees the row count of each
    arc, ``shards * virtual_nodes`` numbers, never rows.  Rows of one arc are
    ranked in ``salts`` parts that any rows share evenly, so repeated and null
    keys are fine: a key that holds many rows fills its shard and walks on.
    ``df`` is written to the shared folder, as the ranks need it to stay the
    same; pass the columns that are needed, not texts.  Existing columns named
    ``shard`` or ``slot`` are replaced.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    arcs = ring_arcs(spark, shards, virtual_nodes)
    rows = written(df.select(F.struct(*df.columns).alias("row"), cell_of(F.xxhash64(F.lit("key"), key)).alias("cell"), F.pmod(F.monotonically_increasing_id(), F.lit(salts)).alias("part")), "shards")
    by_arc = rows.join(F.broadcast(arcs), "cell")
    counts = by_arc.groupBy("arc", "part").count()
    sums = arcs.select("arc", "shard").distinct().join(counts.groupBy("arc").agg(F.sum("count").alias("rows")), "arc", "left")
    loads = [(r.arc, r.shard, r.rows or 0) for r in sums.orderBy("arc").collect()]
    total = sum(n for _, _, n in loads)
    pieces = placed(loads, [total // shards + (s < total % shards) for s in range(shards)])
    pieces = (
        spark.createDataFrame(pieces or [(0, 0, 0, 0)], "arc int, start long, shard int, slot long")
        .groupBy("arc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "shard", "slot")), asc=False).alias("pieces"))
    )
    before = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("arc", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")).join(pieces, "arc")
    rank = F.row_number().over(Window.partitionBy("arc", "part").orderBy(F.xxhash64("row"))) - 1
    return (
        by_arc.select("row", "arc", "part", rank.alias("rank"))
        .join(F.broadcast(starts), ["arc", "part"])
        .select("row", (F.col("before") + F.col("rank")).alias("at"), "pieces")
        .select("row", "at", F.filter("pieces", lambda p: p["start"] <= F.col("at"))[0].alias("piece"))
        .select("row.*", F.col("piece.shard").alias("shard"), (F.col("piece.slot") + F.col("at") - F.col("piece.start")).alias("slot"))
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with the size and checksum to verify a copy by."""
    text = text_of()
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    out = assign_shards(docs, "doc_id", shards)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
