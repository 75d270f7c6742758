"""A lasting store of keyed tables that any later program finds by folder and name.

A :class:`~kvtally.sources.keyspace.Keyspace` lives in the catalog of a session.
The store keeps everything, also the names of its tables, under one folder.

Every row carries the time and id of the write that gave it its value.  A merge
adds the last write of each key as a delta beside the stored rows, so it writes
as much as the log holds, whatever the size of the tables, and merges of any parts
of a log in any order add up to the same tables.  Readers put stored rows and deltas
together; once the deltas have grown to a share of the stored rows, the next merge
rewrites both as one.  Rewriting moves every row once: what is dealt out by key is sorted
by table and key and written as it is, and a reader of one table skips the pages of others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvtally import schema as S
from kvtally.operators import writes
from kvtally.sources.versions import VersionLog

ROWS = "num_key BIGINT, num_val BIGINT, written_at TIMESTAMP, write_id BIGINT, table_id INT"
KEY = ["table_id", "num_key"]

#: Deltas are merged into the stored rows once they hold this share of their bytes.
COMPACT_SHARE = 0.5
#: From this share on, deltas are sorted together with the stored rows; the keys of smaller ones are looked up.
SORT_SHARE = 0.05


def _sorted_together(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """Stored rows with deltas merged in: the last write of each key that a delta has, all rows of other keys."""
    key = Window.partitionBy(*KEY)
    last = key.orderBy(*(F.desc_nulls_last(name) for name in ("written_at", "write_id", "num_val")))
    return (base.withColumn("new", F.lit(False)).unionByName(deltas.withColumn("new", F.lit(True)))
            .withColumn("place", F.row_number().over(last)).withColumn("touched", F.max("new").over(key))
            .filter("place = 1 OR NOT touched").select(base.columns))


class TableStore:
    """Keyed tables under ``folder``, in versions.

    With ``keep``, each new version drops all but the newest ``keep`` ones.  Data that
    only dropped versions use is deleted if this object wrote it; what earlier programs
    left is listed by :meth:`unused_folders` and stays, as others may still read it.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None,
                 compact_share: float = COMPACT_SHARE):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keep = keep
        self.compact_share = compact_share
        self.log = VersionLog(spark, f"{self.folder}/versions")
        self._own_folders: set[str] = set()

    # -- versions --------------------------------------------------------

    def versions(self) -> list[int]:
        """The versions that can be read, oldest first."""
        numbers = self.log.numbers()
        return [n for n in numbers if n >= self.log.read(numbers[-1])["oldest"]] if numbers else []

    def _state(self, version: int | None = None) -> dict:
        numbers = self.log.numbers()
        if not numbers:
            raise LookupError(f"no stored tables under {self.folder}")
        state = self.log.read(version or numbers[-1])
        if version is not None and version < self.log.read(numbers[-1])["oldest"]:
            raise LookupError(f"version {version} under {self.folder} was dropped")
        return {**state, "version": version or numbers[-1]}

    def _add(self, tables: dict[str, int], base: str, deltas: list[str], after: int, oldest: int) -> int:
        if self.keep:
            oldest = max(oldest, after + 2 - self.keep)
        number = self.log.add({"tables": tables, "base": base, "deltas": deltas, "oldest": oldest}, after)
        if self._own_folders:
            for name in self._own_folders - self._used():
                path = self.log._path(f"{self.folder}/data/{name}")
                self.log._files.delete(path, True)
                self._own_folders.discard(name)
        return number

    def _used(self) -> set[str]:
        states = [self.log.read(number) for number in self.versions()]
        return {name for state in states for name in (state["base"], *state["deltas"])}

    def unused_folders(self) -> list[str]:
        """Data folders that no version uses: left by failed jobs or by dropped versions."""
        files = self.log._files.listStatus(self.log._path(f"{self.folder}/data"))
        return sorted(str(f.getPath()) for f in files if f.getPath().getName() not in self._used())

    def roll_back(self, version: int) -> int:
        """Make the content of an earlier version the current one; the versions between stay readable."""
        state, newest = self._state(version), self._state()
        return self._add(state["tables"], state["base"], state["deltas"], newest["version"], newest["oldest"])

    # -- writing ---------------------------------------------------------

    def _write(self, rows: DataFrame, partitioned: bool) -> str:
        name = uuid.uuid4().hex
        self._own_folders.add(name)
        rows = rows.select("num_key", "num_val", "written_at", "write_id", "table_id")
        if partitioned:
            rows.hint("rebalance", "table_id").write.partitionBy("table_id").parquet(f"{self.folder}/data/{name}")
        else:
            rows.write.parquet(f"{self.folder}/data/{name}")
        return name

    def replace(self, rows: DataFrame, catalog: DataFrame | None = None) -> int:
        """Store ``rows`` (``table_id, num_key, num_val``) as the content of all tables.

        ``catalog`` (``table_id, table_name``) names the tables, also empty ones; without it the
        names stay.  Rows may carry ``written_at`` and ``write_id``; any write replaces those without.
        """
        for name, kind in (("written_at", "timestamp"), ("write_id", "long")):
            if name not in rows.columns:
                rows = rows.withColumn(name, F.lit(None).cast(kind))
        numbers = self.log.numbers()
        newest = self._state() if numbers else {"version": 0, "oldest": 1}
        tables = newest["tables"] if catalog is None else {
            row.table_name.lower(): row.table_id for row in catalog.select("table_name", "table_id").collect()}
        return self._add(tables, self._write(rows, True), [], newest["version"], newest["oldest"])

    def merge(self, good: DataFrame) -> int:
        """Merge writes (``table_id, num_key, num_val, written_at, write_id``) into the tables.

        The greatest ``(written_at, write_id)`` of a key wins, also over merges that came before.
        """
        state = self._state()
        delta = self._write(writes.last_writes(good), False)
        deltas = [*state["deltas"], delta]
        if self._share(state["base"], deltas) <= self.compact_share:
            return self._add(state["tables"], state["base"], deltas, state["version"], state["oldest"])
        whole = self._write(_sorted_together(self._read([state["base"]]), self._read(deltas)), False)
        return self._add(state["tables"], whole, [], state["version"], state["oldest"])

    # -- reading ---------------------------------------------------------

    def catalog(self) -> DataFrame:
        """``table_id, table_name`` of all tables, also of empty ones."""
        return self.spark.createDataFrame([(i, name) for name, i in self._state()["tables"].items()],
                                          "table_id int, table_name string")

    def _share(self, base: str, deltas: list[str]) -> float:
        """Bytes of the deltas for each byte of the stored rows."""
        size = sum(self.log.size(f"{self.folder}/data/{name}") for name in deltas)
        return size / max(self.log.size(f"{self.folder}/data/{base}"), 1)

    def _read(self, names: list[str], ids: list[int] | None = None) -> DataFrame:
        rows = self.spark.read.schema(ROWS).parquet(*(f"{self.folder}/data/{name}" for name in names))
        return rows if ids is None else rows.filter(F.col("table_id").isin(ids))

    def _rows(self, state: dict, ids: list[int] | None = None) -> DataFrame:
        base = self._read([state["base"]], ids)
        if not state["deltas"]:
            return base
        deltas = self._read(state["deltas"], ids)
        if self._share(state["base"], state["deltas"]) > SORT_SHARE:
            return _sorted_together(base, deltas)
        # only stored rows that a delta touches are compared with it; the others pass through
        touched = deltas.select(*KEY).distinct()
        return base.join(touched, KEY, "left_anti").unionByName(
            writes.last_writes(base.join(touched, KEY, "left_semi").unionByName(deltas)))

    def rows(self, version: int | None = None) -> DataFrame:
        """All rows with the write they come from: ``table_id, num_key, num_val, written_at, write_id``."""
        return self._rows(self._state(version)).select("table_id", "num_key", "num_val", "written_at", "write_id")

    def tables(self, names: list[str], version: int | None = None) -> DataFrame:
        """The named tables in one scan: ``table_id, num_key, num_val``."""
        state = self._state(version)
        unknown = [name for name in names if name.lower() not in state["tables"]]
        if unknown:
            raise LookupError(f"no tables {unknown} under {self.folder}")
        return self._rows(state, [state["tables"][name.lower()] for name in names]).select("table_id", "num_key", "num_val")

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """One table by name: ``num_key, num_val``."""
        return self.tables([name], version).select(*S.KEYED_SCHEMA.names)
