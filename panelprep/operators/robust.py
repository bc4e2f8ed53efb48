"""Robust scores and masks: median-centred, MAD-scaled deviations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.operators.entity import HOT, Entity, global_stats, with_group_stats, with_statistics

INF = float("inf")


def signed_ratio(num: Column, den: Column) -> Column:
    """``num / den``; a zero divisor gives +/-infinity by the sign of
    ``num`` and null when ``num`` is 0 as well.  Null in, null out."""
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(num > 0, F.lit(INF))
        .when(num < 0, F.lit(-INF))
    )


def robust_z(x: Column, median: Column, mad: Column, all_equal: Column, fallback: Column) -> Column:
    """Robust z-score ``(x - median) / mad``.

    With a zero MAD, an entity whose values all equal the median scores 0;
    any other divides by the global ``fallback`` (a zero fallback gives
    signed infinities, null at the median).
    """
    dev = x - median
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(mad > 0, dev / mad)
        .when(all_equal, F.lit(0.0))
        .otherwise(signed_ratio(dev, fallback))
    )


def relative_deviation(x: Column, median: Column) -> Column:
    """``(x - median) / median`` with signed infinities at a zero median."""
    return signed_ratio(x - median, median)


def with_robust_scores(df: DataFrame, ent: Entity, cols: dict[str, Column], fallback: DataFrame | None = None) -> DataFrame:
    """Add ``_z_<name>`` robust scores for several inputs at once.

    Per entity: median ``_m_<name>``, MAD ``_d_<name>`` and whether all
    values equal the median; globally: ``_F_<name>``, the largest MAD over
    entities (the fallback divisor).  Inputs are materialized as
    ``_x_<name>``.  A given ``fallback`` (one row of ``_F_<name>`` columns,
    computed over a larger table) is used instead of this table's own.
    """
    df = df.withColumns({f"_x_{n}": c.cast("double") for n, c in cols.items()})
    df = with_group_stats(df, ent, medians={f"_m_{n}": F.col(f"_x_{n}") for n in cols})
    absdev = {n: F.abs(F.col(f"_x_{n}") - F.col(f"_m_{n}")) for n in cols}
    df = with_group_stats(
        df,
        ent,
        aggs={f"_e_{n}": F.max(absdev[n]) for n in cols},
        medians={f"_d_{n}": absdev[n] for n in cols},
    )
    if fallback is None:
        df = global_stats(df, fallback_aggs(ent, cols), materialize=ent.has_hot)
    else:
        df = df.crossJoin(F.broadcast(fallback.select(*[f"_F_{n}" for n in cols])))
    return df.withColumns(
        {
            f"_z_{n}": robust_z(
                F.col(f"_x_{n}"), F.col(f"_m_{n}"), F.col(f"_d_{n}"), F.col(f"_e_{n}") == 0, F.col(f"_F_{n}")
            )
            for n in cols
        }
    )


def fallback_aggs(ent: Entity, cols) -> dict[str, Column]:
    """The fallback divisors: the largest MAD over keyed entities."""
    return {f"_F_{n}": F.max(F.when(ent.has_key, F.col(f"_d_{n}"))) for n in cols}


def fallback_row(df: DataFrame, ent: Entity, names) -> DataFrame:
    """One row of ``_F_<name>`` fallback divisors over ``df``, a table from ``by_size``."""
    df = with_statistics(df.select(*ent.keys, ent.seg, HOT, *names), ent, names, names)
    return df.agg(*[a.alias(n) for n, a in fallback_aggs(ent, names).items()])


def mask_where(value: Column, z: Column, threshold: float, two_sided: bool) -> Column:
    """Blank ``value`` where the score exceeds the threshold (null keeps)."""
    over = (F.abs(z) > threshold) if two_sided else (z > threshold)
    return F.when(F.coalesce(over, F.lit(False)), F.lit(None)).otherwise(value)
