"""How far the distributions of a table's columns are from those of another.

Both tables are reduced to counts per column and distinct value first.  The
running counts that numbers need are summed up within ranges of values, to
which each range's start is added, so no task sorts a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelprep.operators.stage import checkpoint


def value_counts(base: DataFrame, other: DataFrame, columns: dict[str, Column], kind: str) -> DataFrame:
    """``feature``, ``value`` (as ``kind``), and how often ``base`` and ``other`` have it: ``n_base``, ``n_other``; no nulls."""

    def stacked(df: DataFrame, n_base: int) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), c.cast(kind).alias("value")) for name, c in columns.items()]))
        return df.select(cells.alias("_c")).select("_c.*").where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
            F.sum(F.lit(n_base)).alias("n_base"), F.sum(F.lit(1 - n_base)).alias("n_other")
        )

    both = stacked(base, 1).unionByName(stacked(other, 0))
    return both.groupBy("feature", "value").agg(F.sum("n_base").alias("n_base"), F.sum("n_other").alias("n_other"))


def totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feature").agg(F.sum("n_base").alias("all_base"), F.sum("n_other").alias("all_other"))


def level_drift(counts: DataFrame) -> DataFrame:
    """Per feature the values on both sides, those of new levels, and half the summed differences of the levels' shares."""
    known = counts.join(F.broadcast(totals(counts)), "feature")
    return known.groupBy("feature").agg(
        F.max("all_base").alias("n_base"), F.max("all_other").alias("n_other"),
        F.sum(F.when(F.col("n_base") == 0, F.col("n_other")).otherwise(0)).alias("n_new"),
        (F.sum(F.abs(F.try_divide(F.col("n_base"), F.col("all_base")) - F.try_divide(F.col("n_other"), F.col("all_other")))) / 2).alias("distance"),
    )


def number_drift(counts: DataFrame) -> DataFrame:
    """Per feature the values on both sides, those outside the base's range, and the largest gap between the running shares."""
    ranged = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
    counts = checkpoint(ranged)
    parts = counts.groupBy("feature", "part").agg(F.sum("n_base").alias("b"), F.sum("n_other").alias("o"))
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("feature", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("b", "o")])
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.withColumns({"run_base": F.sum("n_base").over(so_far), "run_other": F.sum("n_other").over(so_far)})
    bounds = counts.where("n_base > 0").groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    known = totals(counts).join(bounds, "feature", "left")
    rows = running.join(F.broadcast(parts), ["feature", "part"]).join(F.broadcast(known), "feature")
    inside = F.coalesce(F.col("value").between(F.col("low"), F.col("high")), F.lit(False))
    gap = F.abs(F.try_divide(F.col("b") + F.col("run_base"), F.col("all_base")) - F.try_divide(F.col("o") + F.col("run_other"), F.col("all_other")))
    return rows.groupBy("feature").agg(
        F.max("all_base").alias("n_base"), F.max("all_other").alias("n_other"),
        F.sum(F.when(inside, 0).otherwise(F.col("n_other"))).alias("n_new"),
        F.max(gap).alias("distance"),
    )


def column_drift(base: DataFrame, other: DataFrame, levels: dict[str, Column], numbers: dict[str, Column]) -> DataFrame:
    """One row per feature: ``n_base``, ``n_other``, ``n_new`` and ``distance``.

    ``distance`` is 0 for equal distributions, 1 for those that share no level
    or range, and null if a side has no value.  ``n_new`` counts values of
    ``other`` that ``base`` lacks as a level or that lie outside its range.
    Nulls are left out; a feature without any value has zero counts.
    """
    found = level_drift(value_counts(base, other, levels, "string")).unionByName(number_drift(value_counts(base, other, numbers, "double")))
    names = base.sparkSession.createDataFrame([(n,) for n in (*levels, *numbers)], "feature string")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_base", "n_other", "n_new")]
    return names.join(found, "feature", "left").select("feature", *counts, "distance")
