"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators.stage import ensure_checkpoint_dir

#: Rows of a joined table that are sent to all tasks at most.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage like a checkpoint, but compressed and by column.  The
    files go when the checkpoint folder is cleaned.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number of its own for each row in column ``name``.

    Kept in the shared folder, so that a row has the same number whenever it is read.
    """
    return written(df.withColumn(name, F.monotonically_increasing_id()), "rows")


def joined(df: DataFrame, small: DataFrame, key: str | list[str], how: str) -> DataFrame:
    """``df`` joined with ``small``, which goes to every task if it has few rows.

    With more than ``BROADCAST_ROWS``, both sides are shuffled instead.
    """
    small = written(small, "joined")
    return df.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, key, how)


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]
