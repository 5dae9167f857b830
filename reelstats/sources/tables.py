"""Readers of the input tables.

Inputs are Parquet tables named ``movies``, ``users``, ``ratings``,
``zip_codes`` and ``feed_lines`` in one folder. Each is read with its declared
schema so that column pruning and filter pushdown reach the scan. Tables whose
order carries meaning (the catalogue, where the first row of an id wins, and
the ZIP file, where the first row of a ZIP wins) expose their file order as a
sortable struct of file path and row index, taken from the scan's own
metadata, so no single task has to number the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import schemas as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(S.SCHEMAS[name]).parquet(table_path(folder, name))


def with_file_order(df: DataFrame, name: str = "file_order", row_index: bool = True) -> DataFrame:
    """Add the row's position in its files as a sortable struct.

    Must be applied directly to a file scan. Parquet scans expose each row's
    index in its file; for other formats (``row_index=False``) the position
    is the start of the row's file split and an id that increases with the
    row within its split.
    """
    if row_index:
        order: Column = F.struct(F.col("_metadata.file_path").alias("file"),
                                 F.col("_metadata.row_index").alias("row"))
    else:
        order = F.struct(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("row"))
    return df.withColumn(name, order)


@dataclass
class Inputs:
    """The input tables of one delivery, as lazy DataFrames."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def movies_in_file_order(self) -> DataFrame:
        return with_file_order(self.table("movies"))

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def zip_codes(self) -> DataFrame:
        return with_file_order(self.table("zip_codes"))

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)
