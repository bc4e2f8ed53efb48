import pytest
from pyspark.sql import functions as F

from panelprep.functions.parse import to_long


def write(path, columns, rows):
    path.write_text("\n".join([",".join(columns), *(",".join(r) for r in rows)]) + "\n")


def test_numbers_beyond_long_are_null(spark):
    df = spark.createDataFrame([(9223372036854775808.0,), (-5.7,), (None,)], "x double")
    assert [r[0] for r in df.select(to_long(F.col("x"))).collect()] == [None, -5, None]
