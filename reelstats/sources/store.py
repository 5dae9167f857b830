"""A folder of stored tables with an append-only manifest.

Every write of a table goes to a new snapshot folder and becomes visible only
when a manifest row for it is appended after the write has committed. Readers
take the newest snapshot of a table. So:

* a write that stops part way is never read, and the next write replaces it;
* a job may read a table and write its new version in the same run (merges);
* a rerun can tell which tables a run already stored completely;
* a large table can be extended by new rows without writing the old ones again;
* a run that changes several tables can write them to a draft, which nobody
  reads until all of them are published at once.

Snapshots are Parquet by default; any Spark file format and its options can be
passed through.
"""

from __future__ import annotations

import threading
import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.sources import schemas as S


class TableStore:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = options or {}
        # Manifest rows, loaded once; this object appends its own commits.
        self._known: list | None = None
        self._lock = threading.Lock()

    # -- manifest -------------------------------------------------------------
    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        try:
            # One folder per commit, so concurrent writers never share a
            # committer's temporary folder.
            return self.spark.read.schema(S.MANIFEST).parquet(f"{self.manifest_path}/*")
        except AnalysisException as err:  # no manifest yet: nothing stored
            if err.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], S.MANIFEST)
            raise

    def refresh_manifest(self) -> None:
        """Forget the cached manifest (after another writer committed)."""
        self._known = None

    def _entries(self, name: str | None = None, run_id: str | None = None) -> list:
        with self._lock:
            if self._known is None:
                # The manifest holds one small row per committed write.
                self._known = self.manifest().collect()
            known = list(self._known)
        rows = [r for r in known
                if (name is None or r.table_name == name) and (run_id is None or r.run_id == run_id)]
        return sorted(rows, key=lambda r: r.version, reverse=True)

    def stored_tables(self, run_id: str | None = None) -> dict[str, int]:
        """Newest row count of each table committed (by ``run_id`` if given)."""
        out: dict[str, int] = {}
        for row in self._entries(run_id=run_id):
            out.setdefault(row.table_name, row.row_count)
        return out

    def has(self, name: str, run_id: str | None = None) -> bool:
        return bool(self._entries(name, run_id))

    def run_of(self, name: str) -> str | None:
        """The run that stored the newest version of a table."""
        entries = self._entries(name)
        return entries[0].run_id if entries else None

    # -- tables ---------------------------------------------------------------
    def paths_of(self, name: str) -> list[str]:
        """The folders that hold the newest version of a table: its last full copy and what extends it."""
        entries = {e.version: e for e in self._entries(name)}
        version, paths = next(iter(entries), None), []
        while version is not None:
            paths.append(f"{self.root}/{name}/{version}")
            version = entries[version].extends
        return paths

    def read(self, name: str, schema: StructType, without: set[str] = frozenset()) -> DataFrame:
        """The newest snapshot of a table, with its declared schema; rows in
        the folders ``without`` are left out."""
        paths = self.paths_of(name)
        if not paths:
            raise KeyError(f"no stored table named {name!r} in {self.root}")
        paths = [p for p in paths if p not in without]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).options(**self.options).schema(schema).load(paths)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        if not self.paths_of(name):
            return self.spark.createDataFrame([], schema)
        return self.read(name, schema)

    def read_all(self, name: str, schema: StructType, run_ids: set[str] | None = None) -> DataFrame:
        """Every committed part of an append-only table (optionally only the
        parts written under ``run_ids``), with its declared schema."""
        paths = [f"{self.root}/{name}/{e.version}" for e in self._entries(name)
                 if run_ids is None or e.run_id in run_ids]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).options(**self.options).schema(schema).load(paths)

    def append(self, name: str, df: DataFrame, schema: StructType | None = None,
               run_id: str = "") -> int:
        """Add ``df`` as a new part of an append-only table; see read_all."""
        return self.write(name, df, schema, run_id)

    def write(self, name: str, df: DataFrame, schema: StructType | None = None,
              run_id: str = "", partition_by: list[str] | None = None, extend: bool = False) -> int:
        """Store ``df`` as the new version of ``name``; return its row count.

        With ``extend``, the new version is the newest one and the rows of
        ``df``. Readers open one folder for each extension, so now and then a
        table should be written whole again.
        """
        if schema is not None:
            df = conform(df, schema)
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{version}"
        # The row count is observed while writing: no second pass.
        rows = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        counted = df.observe(rows, F.count(F.lit(1)).alias("n"))
        writer = counted.write.format(self.fmt).options(**self.options).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        row_count = int(rows.get["n"])
        previous = next(iter(self._entries(name)), None) if extend else None
        if previous is not None:
            row_count += previous.row_count
        committed = datetime.now(timezone.utc)
        self._record([(name, version, run_id, row_count, committed, previous.version if previous else None)])
        return row_count

    def _record(self, entries: list[tuple]) -> None:
        """Make versions visible, all of them or none."""
        rows = self.spark.createDataFrame(entries, S.MANIFEST)
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.manifest_path}/{entries[0][0]}-{entries[0][1]}")
        with self._lock:
            if self._known is not None:
                self._known += rows.collect()


class Draft(TableStore):
    """New versions of a store's tables, which only this object reads until they are published."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root, store.fmt, store.options)
        self._unpublished: list[tuple] = []

    def _record(self, entries: list[tuple]) -> None:
        self._entries()
        rows = [Row(*S.MANIFEST.fieldNames())(*e) for e in entries]
        with self._lock:
            self._unpublished += entries
            self._known += rows

    def publish(self) -> None:
        """Show all tables of the draft to readers, in one step."""
        if self._unpublished:
            super()._record(self._unpublished)
            self._unpublished = []
            self.refresh_manifest()


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
