"""Tables stored between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstats.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared folder and return it read back.

    Later steps then start from the stored rows: lost executors cost no
    recomputation of what came before, and each step is computed once. A
    summary by key that is stored before it is joined back also lets Spark
    split a key with very many rows in that join.
    """
    path = new_work_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
