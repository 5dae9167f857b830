"""Plain text exports: one value per line, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_sorted_lines(df: DataFrame, column: str, path: str) -> None:
    """Write ``column`` as a folder of text files whose lines, read in file
    name order and then line order, are the values in ascending binary order.

    The global sort range-partitions the values, so part files come out in
    order and no single task sorts everything.
    """
    (df.select(F.col(column).cast("string").alias("value")).orderBy("value")
     .write.mode("overwrite").text(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """line: every line of a text folder."""
    return spark.read.text(path).withColumnRenamed("value", "line")
