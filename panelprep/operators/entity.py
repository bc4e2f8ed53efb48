"""Per-entity statistics and ordered fills that stay balanced under skew.

A window ``partitionBy(entity)`` sends every row of an entity to one task.
That is fine for ordinary entities (a customer with a handful of months) but
not for a catch-all entity that may hold a third of the table.  This module
therefore works on *segments*:

* ``segment`` counts rows per entity and marks the entities with more than
  ``ScaleConfig.hot_rows`` rows as hot (a bounded, broadcast table).  Rows of
  ordinary entities get segment 0; rows of a hot entity get segments
  ``1..n``, contiguous ranges of the order column, so no task holds a whole
  hot entity.  Rows whose key is null become singleton groups, so group
  statistics never mix unrelated null-key rows.
* Windows run over ``(keys, segment)``.  For ordinary entities that is the
  whole entity, so window results are final.
* For hot entities the same quantities are computed by distributed
  aggregation over the hot rows (partial aggregation before the shuffle,
  exact medians by sketch bracketing) into tables with at most one row per
  hot entity, or per hot segment, and broadcast back.

``by_size`` keeps ordinary and hot entities in tables of their own, so that
statistics of hot entities are computed from their rows alone.  Each level of
statistics first materializes those rows, so no level repeats the ones before.

All results are exact; the only approximate step (the quantile sketch) is
used to narrow the search and is verified by exact counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelprep.config import DEFAULT, ScaleConfig
from panelprep.operators.stage import checkpoint

SEG = "_seg"
HOT = "_hot"


@dataclass(frozen=True)
class Entity:
    """How rows group into entities and how they are ordered within one."""

    keys: tuple[str, ...]
    pos: str
    cfg: ScaleConfig = DEFAULT
    seg: str = SEG
    has_hot: bool = False
    #: the rows are stored, so that statistics can read them again
    stored: bool = False

    @property
    def group(self):
        return Window.partitionBy(*self.keys, self.seg)

    @property
    def ordered(self):
        return self.group.orderBy(self.pos)

    def sub(self, *extra: str | Column):
        """Window over a longer key inside an entity segment."""
        return Window.partitionBy(*self.keys, self.seg, *extra)

    @property
    def is_hot(self) -> Column:
        return F.col(HOT)

    @property
    def has_key(self) -> Column:
        return F.col(self.seg) >= 0

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return df.where(self.is_hot)

    def with_keys(self, *keys: str) -> "Entity":
        return Entity(tuple(keys), self.pos, self.cfg, self.seg, self.has_hot)


def _all_present(keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def hot_keys(df: DataFrame, keys, pos: str, cfg: ScaleConfig = DEFAULT) -> tuple[int, DataFrame | None]:
    """The number of rows, and the hot entities if there are any.

    Those are a local table of at most ``cfg.max_hot_keys`` rows, largest first.
    """
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_hot_n"), F.min(pos).alias("_hot_lo"), F.max(pos).alias("_hot_hi"))
    nseg = F.least(F.lit(cfg.max_segments), F.ceil(F.col("_hot_n") / F.lit(cfg.chunk_rows)))
    hot = F.struct("_hot_n", *keys, "_hot_lo", "_hot_hi", F.greatest(F.lit(1), nseg).cast("long").alias("_hot_nseg"))
    is_hot = _all_present(keys) & (F.col("_hot_n") > F.lit(cfg.hot_rows))
    largest = F.slice(F.sort_array(F.collect_list(F.when(is_hot, hot)), asc=False), 1, cfg.max_hot_keys)
    found = sizes.agg(F.coalesce(F.sum("_hot_n"), F.lit(0)).alias("rows"), largest.alias("largest"))
    row = found.first()
    schema = found.schema["largest"].dataType.elementType
    return row["rows"], df.sparkSession.createDataFrame(row["largest"], schema).drop("_hot_n") if row["largest"] else None


def by_size(df: DataFrame, keys, pos: str, cfg: ScaleConfig = DEFAULT, seg: str = SEG) -> list[tuple[DataFrame, Entity]]:
    """Rows of ordinary entities and, if there are any, those of hot ones.

    Each table comes with its entity description, has the segment column and
    is hash-partitioned on (keys, segment), the distribution every later
    window and segment join needs, so row-level work placed after this call
    runs at shuffle parallelism without another exchange.

    The hot-key table (bounded by ``max_hot_keys``) is computed once and held
    as a small local table.  The segment of a hot-entity row is a monotone
    function of its order value, so each segment is a contiguous run of the
    entity's rows.
    """
    keys = tuple(keys)
    present = _all_present(keys)
    no_key = F.lit(-1) - F.col(pos).cast("long")
    n_rows, hot = hot_keys(df, keys, pos, cfg)
    tasks = -(-n_rows // cfg.task_rows)
    # the session's own number of tasks is enough for smaller tables
    number = [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    if hot is None:
        out = df.withColumn(seg, F.when(~present, no_key).otherwise(F.lit(0).cast("long"))).withColumn(HOT, F.lit(False))
        return [(out.repartition(*number, *keys, seg), Entity(keys, pos, cfg, seg, False))]
    joined = df.join(F.broadcast(hot), list(keys), "left")
    span = (F.col("_hot_hi") - F.col("_hot_lo") + F.lit(1)).cast("double") / F.col("_hot_nseg")
    offset = (F.col(pos) - F.col("_hot_lo")).cast("double")
    seg_value = (
        F.when(~present, no_key)
        .when(F.col("_hot_nseg").isNull(), F.lit(0).cast("long"))
        .otherwise(F.least(F.col("_hot_nseg"), F.lit(1) + F.floor(offset / span)).cast("long"))
    )
    out = (
        joined.withColumn(seg, seg_value)
        .withColumn(HOT, F.col("_hot_nseg").isNotNull())
        .drop("_hot_lo", "_hot_hi", "_hot_nseg")
    )
    return [
        (out.where(F.col(HOT) == is_hot).repartition(*number, *keys, seg), Entity(keys, pos, cfg, seg, is_hot))
        for is_hot in (False, True)
    ]


def segment(df: DataFrame, keys, pos: str, cfg: ScaleConfig = DEFAULT, seg: str = SEG) -> tuple[DataFrame, Entity]:
    """All rows in one table with the segment column, and its entity description.

    With hot entities, statistics on this table materialize all of its rows;
    ``by_size`` spares the ordinary ones that.
    """
    parts = by_size(df, keys, pos, cfg, seg)
    rows = reduce(DataFrame.unionByName, [part for part, _ in parts])
    return (rows.repartition(*keys, seg) if len(parts) > 1 else rows), parts[-1][1]


def settled(df: DataFrame, ent: Entity) -> DataFrame:
    """``df``, materialized if hot entities are about to be read apart from their rows and it isn't stored yet."""
    return checkpoint(df) if ent.has_hot and not ent.stored else df


# ---------------------------------------------------------------------------
# Exact medians of large groups
# ---------------------------------------------------------------------------


def exact_medians(long: DataFrame, gcols, value: str, accuracy: int = DEFAULT.quantile_accuracy) -> DataFrame:
    """Exact median of ``value`` per group, for groups too large for one task.

    ``long`` holds ``gcols`` and non-null ``value``.  A quantile sketch
    (merged across partitions) brackets the middle ranks; exact counts below
    and at the bracket ends locate them, and only the values strictly inside
    the bracket, about ``8 * k / accuracy`` per group, are ranked.  Groups
    whose bracket misses the middle ranks fall back to Spark's exact
    percentile.  The result has one row per group: ``gcols`` and ``_med``,
    the middle value or the mean of the two middle values.
    """
    gcols = list(gcols)
    x = F.col(value)
    eps = 4.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)
    s1 = long.groupBy(*gcols).agg(
        F.count(x).alias("_k"),
        F.percentile_approx(x, F.array(F.lit(lo_p), F.lit(hi_p)), accuracy).alias("_q"),
    )
    s1 = s1.select(*gcols, "_k", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    lo, hi, k = F.col("_lo"), F.col("_hi"), F.col("_k")
    s2 = (
        long.join(F.broadcast(s1), gcols)
        .groupBy(*gcols)
        .agg(
            F.first("_k").alias("_k"),
            F.first("_lo").alias("_lo"),
            F.first("_hi").alias("_hi"),
            F.count(F.when(x < lo, 1)).alias("_lt_lo"),
            F.count(F.when(x == lo, 1)).alias("_eq_lo"),
            F.count(F.when(x < hi, 1)).alias("_lt_hi"),
            F.count(F.when(x == hi, 1)).alias("_eq_hi"),
        )
        .withColumn("_r1", F.floor((k + F.lit(1)) / F.lit(2)))
        .withColumn("_r2", F.floor(k / F.lit(2)) + F.lit(1))
    )
    lt_lo, eq_lo, lt_hi, eq_hi = (F.col(c) for c in ("_lt_lo", "_eq_lo", "_lt_hi", "_eq_hi"))

    def inside_rank(r: Column) -> Column:
        return F.when((r > lt_lo + eq_lo) & (r <= lt_hi), r - lt_lo - eq_lo)

    s2 = s2.withColumn("_i1", inside_rank(F.col("_r1"))).withColumn("_i2", inside_rank(F.col("_r2")))
    need = s2.where(F.col("_i1").isNotNull() | F.col("_i2").isNotNull()).select(*gcols, "_lo", "_hi", "_i1", "_i2")
    rk = F.row_number().over(Window.partitionBy(*gcols).orderBy(x))
    inside = (
        long.join(F.broadcast(need), gcols)
        .where((x > lo) & (x < hi))
        .withColumn("_rk", rk)
        .where((F.col("_rk") == F.col("_i1")) | (F.col("_rk") == F.col("_i2")))
        .groupBy(*gcols)
        .agg(
            F.max(F.when(F.col("_rk") == F.col("_i1"), x)).alias("_v1"),
            F.max(F.when(F.col("_rk") == F.col("_i2"), x)).alias("_v2"),
        )
    )

    def at_rank(r: Column, inside_value: Column) -> Column:
        return (
            F.when(r <= lt_lo, F.lit(None))
            .when(r <= lt_lo + eq_lo, lo)
            .when(r <= lt_hi, inside_value)
            .when(r <= lt_hi + eq_hi, hi)
        )

    res = s2.join(inside, gcols, "left")
    v1 = at_rank(F.col("_r1"), F.col("_v1"))
    v2 = at_rank(F.col("_r2"), F.col("_v2"))
    res = res.select(*gcols, (v1 + (v2 - v1) * F.lit(0.5)).alias("_med"))
    missed = res.where(F.col("_med").isNull()).select(*gcols)
    fallback = long.join(F.broadcast(missed), gcols).groupBy(*gcols).agg(F.median(x).alias("_fb"))
    return res.join(fallback, gcols, "left").select(*gcols, F.coalesce("_med", "_fb").alias("_med"))


def _to_long_format(df: DataFrame, keys, cols: dict[str, Column]) -> DataFrame:
    items = [F.struct(F.lit(n).alias("_name"), c.cast("double").alias("_v")) for n, c in cols.items()]
    return (
        df.select(*keys, F.explode(F.array(*items)).alias("_e"))
        .select(*keys, F.col("_e._name").alias("_name"), F.col("_e._v").alias("_v"))
        .where(F.col("_v").isNotNull())
    )


def hot_medians(df: DataFrame, ent: Entity, cols: dict[str, Column]) -> DataFrame:
    """Exact medians of several expressions for every hot entity (wide)."""
    keys = list(ent.keys)
    long = _to_long_format(ent.hot_rows(df), keys, cols)
    med = exact_medians(long, keys + ["_name"], "_v", ent.cfg.quantile_accuracy)
    return med.groupBy(*keys).agg(*[F.max(F.when(F.col("_name") == n, F.col("_med"))).alias(n) for n in cols])


# ---------------------------------------------------------------------------
# Group statistics as columns
# ---------------------------------------------------------------------------


def _attach_hot(df: DataFrame, ent: Entity, table: DataFrame, names, on=None) -> DataFrame:
    """Broadcast-join a hot table and let it override the window values."""
    on = list(on or ent.keys)
    renamed = checkpoint(table.select(*on, *[F.col(n).alias("_hot_" + n) for n in names]))
    df = df.join(F.broadcast(renamed), on, "left")
    df = df.withColumns({n: F.when(ent.is_hot, F.col("_hot_" + n)).otherwise(F.col(n)) for n in names})
    return df.drop(*["_hot_" + n for n in names])


def with_group_stats(
    df: DataFrame,
    ent: Entity,
    aggs: dict[str, Column] | None = None,
    medians: dict[str, Column] | None = None,
) -> DataFrame:
    """Add per-entity statistics as columns, one value per entity.

    ``aggs`` maps names to aggregate expressions that Spark can combine
    partially (count, sum, min, max, avg, ...); ``medians`` maps names to
    expressions whose exact median (nulls ignored) is wanted.
    """
    aggs = aggs or {}
    medians = medians or {}
    win = {n: a.over(ent.group) for n, a in aggs.items()}
    win.update({n: F.median(c).over(ent.group) for n, c in medians.items()})
    rows = settled(df, ent)
    df = rows.withColumns(win)
    if not ent.has_hot:
        return df
    hot = None
    if aggs:
        hot = ent.hot_rows(rows).groupBy(*ent.keys).agg(*[a.alias(n) for n, a in aggs.items()])
    if medians:
        hm = hot_medians(rows, ent, medians)
        hot = hm if hot is None else hot.join(hm, list(ent.keys), "full")
    if hot is None:
        return df
    return _attach_hot(df, ent, hot, list(win))


def middle(ordered: Column) -> Column:
    """The median of a sorted array without nulls, null if it is empty."""
    low, high = F.get(ordered, F.floor((F.size(ordered) - 1) / 2).cast("int")), F.get(ordered, F.floor(F.size(ordered) / 2).cast("int"))
    return F.when(low == high, low).otherwise(low * 0.5 + high * 0.5)


def longest_run(ordered: Column) -> Column:
    """How often the most frequent value of a sorted array occurs."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("longest"))

    def step(run: Column, value: Column) -> Column:
        # a run grows past the longest one only if the value that many places back is the same
        longer = value.eqNullSafe(F.get(ordered, run["at"] - run["longest"]))
        return F.struct((run["at"] + 1).alias("at"), (run["longest"] + longer.cast("int")).alias("longest"))

    return F.aggregate(ordered, start, step, lambda run: run["longest"])


def with_statistics(df: DataFrame, ent: Entity, medians=(), mads=(), modes=()) -> DataFrame:
    """Add exact statistics of many columns per entity, nulls ignored.

    ``_m_<c>`` is the median of a column in ``medians``.  For those that are in
    ``mads`` too, ``_d_<c>`` is the median distance from it and ``_e_<c>`` the
    largest.  For a column in ``modes``, ``_n_<c>`` counts the most frequent
    values, ``_min_<c>`` is the smallest of them, and for numbers ``_mean_<c>``
    and ``_mid_<c>`` are their mean and median.

    The rows of an ordinary entity are gathered once for all of them.
    """
    if not (medians or modes):
        return df
    numbers = {f.name for f in df.schema if isinstance(f.dataType, NumericType)}
    if ent.has_hot:
        return _with_hot_statistics(settled(df, ent), ent, medians, mads, modes, numbers)
    group = [*ent.keys, ent.seg]
    rest = [c for c in df.columns if c not in group]
    df = df.groupBy(*group).agg(F.collect_list(F.struct(*rest)).alias("_rows"))
    known = lambda c: F.filter(F.col("_rows")[c], lambda x: x.isNotNull())
    number = lambda c: known(c).cast("array<double>") if c in numbers else known(c)
    df = df.withColumns({f"_a_{c}": F.sort_array(number(c)) for c in dict.fromkeys([*medians, *modes])})
    df = df.withColumns({f"_m_{c}": middle(F.col(f"_a_{c}")) for c in medians} | {f"_top_{c}": longest_run(F.col(f"_a_{c}")) for c in modes})

    def away(c: str) -> Column:
        return F.sort_array(F.transform(f"_a_{c}", lambda x: F.abs(x - F.col(f"_m_{c}"))))

    def most_frequent(c: str) -> Column:
        return F.filter(f"_a_{c}", lambda x, i: x.eqNullSafe(F.get(F.col(f"_a_{c}"), i + F.col(f"_top_{c}") - 1)))

    df = df.withColumns({f"_away_{c}": away(c) for c in mads} | {f"_modes_{c}": most_frequent(c) for c in modes})
    out = {f"_m_{c}": F.col(f"_m_{c}") for c in medians}
    for c in mads:
        out |= {f"_d_{c}": middle(F.col(f"_away_{c}")), f"_e_{c}": F.try_element_at(f"_away_{c}", F.lit(-1))}
    for c in modes:
        found = F.col(f"_modes_{c}")
        out |= {f"_n_{c}": F.size(found).cast("long"), f"_min_{c}": F.get(found, F.lit(0))}
        if c in numbers:
            total = F.aggregate(found, F.lit(0.0), lambda a, x: a + x)
            out |= {f"_mean_{c}": F.when(F.size(found) > 0, total / F.size(found)), f"_mid_{c}": middle(found)}
    return df.select(*group, "_rows", *[v.alias(n) for n, v in out.items()]).select(*group, *out, F.inline("_rows"))


def _with_hot_statistics(df: DataFrame, ent: Entity, medians, mads, modes, numbers) -> DataFrame:
    """``with_statistics`` of large entities, by aggregation over all tasks."""
    keys = list(ent.keys)
    if medians:
        found = hot_medians(df, ent, {f"_m_{c}": F.col(c) for c in medians})
        df = df.join(F.broadcast(checkpoint(found)), keys, "left")
    if mads:
        away = {c: F.abs(F.col(c) - F.col(f"_m_{c}")) for c in mads}
        far = df.groupBy(*keys).agg(*[F.max(away[c]).alias(f"_e_{c}") for c in mads])
        found = far.join(hot_medians(df, ent, {f"_d_{c}": away[c] for c in mads}), keys, "left")
        df = df.join(F.broadcast(checkpoint(found)), keys, "left")
    if modes:
        found = reduce(lambda a, b: a.join(b, keys, "full"), [_hot_modes(df, ent, c, c in numbers) for c in modes])
        df = df.join(F.broadcast(checkpoint(found)), keys, "left")
    return df


def _hot_modes(df: DataFrame, ent: Entity, c: str, numeric: bool) -> DataFrame:
    """One row per large entity: the mode statistics of column ``c``."""
    keys = list(ent.keys)
    value = F.col(c).cast("double") if numeric else F.col(c)
    counts = df.where(F.col(c).isNotNull()).groupBy(*keys, value.alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
    tops = counts.groupBy(*keys).agg(F.max("_cnt").alias("_top"))
    modes = counts.join(F.broadcast(tops), keys).where(F.col("_cnt") == F.col("_top"))
    mean = [F.avg("_v").alias(f"_mean_{c}")] if numeric else []
    summary = modes.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"_n_{c}"), F.min("_v").alias(f"_min_{c}"), *mean)
    if not numeric:
        return summary
    med = exact_medians(modes.select(*keys, "_v"), keys, "_v", ent.cfg.quantile_accuracy)
    return summary.join(med.withColumnRenamed("_med", f"_mid_{c}"), keys, "left")


# ---------------------------------------------------------------------------
# Ordered operations
# ---------------------------------------------------------------------------


def fill_forward_backward(df: DataFrame, ent: Entity, cols: dict[str, Column]) -> DataFrame:
    """Carry the last non-null value forward within an entity, in order;
    rows before the entity's first non-null value take that first value.

    Within a segment this is a window; across the segments of a hot entity
    a small carry table (one row per hot segment) supplies the last value
    of earlier segments and the entity's first value.
    """
    past = ent.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ent.ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tmp = {n: f"_ff_{n}" for n in cols}
    df = settled(df.withColumns({tmp[n]: c for n, c in cols.items()}), ent)
    df = df.withColumns(
        {
            f"_ffl_{n}": F.last(tmp[n], True).over(past)
            for n in cols
        }
        | {f"_fff_{n}": F.first(tmp[n], True).over(whole) for n in cols}
    )
    keys = list(ent.keys)
    pos = F.col(ent.pos)
    if not ent.has_hot:
        df = df.withColumns({n: F.coalesce(f"_ffl_{n}", f"_fff_{n}") for n in cols})
        return df.drop(*[c for n in cols for c in (tmp[n], f"_ffl_{n}", f"_fff_{n}")])
    seg_w = Window.partitionBy(*keys).orderBy(ent.seg)
    per_seg = ent.hot_rows(df).groupBy(*keys, ent.seg).agg(
        *[F.max_by(tmp[n], F.when(F.col(tmp[n]).isNotNull(), pos)).alias(f"_l_{n}") for n in cols],
        *[F.min_by(tmp[n], F.when(F.col(tmp[n]).isNotNull(), pos)).alias(f"_f_{n}") for n in cols],
    )
    carry = per_seg.select(
        *keys,
        ent.seg,
        *[F.last(f"_l_{n}", True).over(seg_w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_c_{n}") for n in cols],
        *[
            F.first(f"_f_{n}", True).over(seg_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(f"_h_{n}")
            for n in cols
        ],
    )
    df = df.join(F.broadcast(checkpoint(carry)), keys + [ent.seg], "left")
    df = df.withColumns(
        {
            n: F.when(ent.is_hot, F.coalesce(f"_ffl_{n}", f"_c_{n}", f"_h_{n}")).otherwise(
                F.coalesce(f"_ffl_{n}", f"_fff_{n}")
            )
            for n in cols
        }
    )
    drop = [c for n in cols for c in (tmp[n], f"_ffl_{n}", f"_fff_{n}", f"_c_{n}", f"_h_{n}")]
    return df.drop(*drop)


def with_positions(df: DataFrame, ent: Entity, out: str = "_p") -> DataFrame:
    """1-based position of each row within its entity, in order."""
    df = settled(df, ent).withColumn(out, F.row_number().over(ent.ordered).cast("long"))
    if not ent.has_hot:
        return df
    keys = list(ent.keys)
    seg_w = Window.partitionBy(*keys).orderBy(ent.seg).rowsBetween(Window.unboundedPreceding, -1)
    counts = ent.hot_rows(df).groupBy(*keys, ent.seg).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*keys, ent.seg, F.coalesce(F.sum("_n").over(seg_w), F.lit(0)).alias("_off"))
    df = df.join(F.broadcast(checkpoint(offsets)), keys + [ent.seg], "left")
    return df.withColumn(out, F.col(out) + F.coalesce(F.col("_off"), F.lit(0)).cast("long")).drop("_off")


def global_stats(df: DataFrame, aggs: dict[str, Column], materialize: bool = False) -> DataFrame:
    """Whole-table aggregates (one row) broadcast to every row as columns.

    In one plan the shuffle feeding both the aggregate and the rows is
    computed once (exchange reuse).  ``materialize`` computes the row first
    instead, which keeps later plans that read it small.
    """
    one = df.agg(*[a.alias(n) for n, a in aggs.items()])
    if materialize:
        one = checkpoint(one)
    return df.crossJoin(F.broadcast(one))
