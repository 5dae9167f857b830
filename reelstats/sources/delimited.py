"""Readers of the delivered text formats.

The catalogue, user and rating files are headerless with fields separated by
'::'. Quoting is switched off, since a title may start with a double quote and
must not swallow the next field; malformed fields become null (Spark's
permissive mode), and an optional column keeps the raw text of bad records.
The ZIP reference file is a comma CSV with a header whose columns are picked
by name, because its column order is not fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelstats.sources import schemas as S
from reelstats.sources.tables import Inputs, with_file_order

RAW_SCHEMAS = {"movies": S.MOVIES, "users": S.USERS, "ratings": S.RATINGS}


def scan_delimited(spark: SparkSession, path: str, table: str, encoding: str = "UTF-8",
                   corrupt_column: str | None = None) -> DataFrame:
    """Typed scan of a headerless '::' file (or folder of files) for a table."""
    schema = RAW_SCHEMAS[table]
    reader = (spark.read.option("sep", "::").option("header", "false")
              .option("quote", "").option("escape", "").option("encoding", encoding)
              .option("mode", "PERMISSIVE"))
    if corrupt_column:
        schema = StructType(schema.fields + [StructField(corrupt_column, StringType(), True)])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def scan_lines(spark: SparkSession, path: str, n_fields: int | None = None) -> DataFrame:
    """Raw lines split on '::'; fields stay strings, picked by position.

    With ``n_fields`` the fields come out as columns ``f0``, ``f1``, ...; a
    missing field is null. Otherwise one array column ``fields``.
    """
    lines = spark.read.text(path)
    fields = F.split(F.col("value"), "::", -1)
    if n_fields is None:
        return lines.select(F.col("value").alias("line"), fields.alias("fields"))
    return lines.select(F.col("value").alias("line"),
                        *[F.get(fields, i).alias(f"f{i}") for i in range(n_fields)])


def scan_zip_csv(spark: SparkSession, path: str) -> DataFrame:
    """ZIP reference CSV by header, every column a string (leading zeros kept),
    with the file order of each row."""
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .csv(path))
    return with_file_order(raw, row_index=False).select("zip", "state", "file_order")


@dataclass
class TextInputs(Inputs):
    """Inputs whose movies, users and ratings are headerless '::' files.

    Each is a file or folder of files named ``movies.dat``, ``users.dat`` or
    ``ratings.dat`` in ``text_folder``; the other tables are in ``folder``.
    """

    text_folder: str = ""

    def table(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return scan_delimited(self.spark, f"{self.text_folder.rstrip('/')}/{name}.dat", name)
        return super().table(name)

    @property
    def movies_in_file_order(self) -> DataFrame:
        return with_file_order(self.table("movies"), row_index=False)
