"""A keyspace of keyed integer tables in the Spark catalog.

Each table of the keyspace is a typed catalog table, ``num_key BIGINT,
num_val BIGINT``, in a database named after the keyspace, so it is read and
written by name (``spark.table('lab2db.num_arr7')``, ``INSERT INTO``).

The content of all tables is stored as one Parquet dataset partitioned by
``table_id``; the catalog table of ``table_id`` *i* is an external table whose
location is the folder ``table_id=i``.  Loading the whole keyspace is
therefore one write job rather than one per table, and reading the whole
family is one scan in which filters on ``table_id`` prune folders.  A load
writes a new dataset folder and repoints the tables to it, so readers of the
old content are never disturbed and a failed load leaves the old content in
place.

Other stores: :func:`scan_table` reads a table through any Spark data source
(for example a Cassandra connector with ``keyspace`` and ``table`` options).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvtally import schema as S
from kvtally.session import setting

ROOT_PROPERTY = "kvtally.content"
CONTENT_TABLE_PROPERTY = "kvtally.content_table"

# Lets a join on (table_id, num_key) use content bucketed by num_key alone as it
# is; set only while the keyspace writes merged content, since session-wide it
# would also let joins reuse a partitioning on table_id alone, one task per table.
_PARTIAL_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

_CONTENT_SCHEMA = T.StructType(
    S.KEYED_SCHEMA.fields + [T.StructField("table_id", T.IntegerType())])


# Catalog statements issued at once; each one mostly waits on file-system checks.
DDL_THREADS = 16


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _run_statements(spark: SparkSession, statements: list[str]) -> None:
    with ThreadPoolExecutor(DDL_THREADS) as pool:
        list(pool.map(spark.sql, statements))


def bucketed_joins(spark: SparkSession):
    """Within the block, a join on ``(table_id, num_key)`` may read content
    bucketed by ``num_key`` as it is, shuffling only the other side."""
    return setting(spark, _PARTIAL_KEYS_CONF, "false")


class Keyspace:
    """Keyed integer tables under one database of the session's catalog.

    ``location`` is a folder shared by the cluster; the keyspace keeps its
    catalog folder and every loaded version of its content under it.
    ``database`` is the catalog database, by default the keyspace name.

    With ``buckets``, each version of the content is also a catalog table
    bucketed by ``num_key`` into that many buckets (within the ``table_id``
    folders).  A merge of writes into the content then joins against the
    stored rows without shuffling them: only the writes are shuffled into the
    buckets.  Choose ``buckets`` so that a bucket of the whole keyspace is a
    few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, location: str,
                 name: str = S.DEFAULT_KEYSPACE, database: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.name = name
        self.database = database or name
        self.buckets = buckets

    # -- catalog ---------------------------------------------------------

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.database)

    def drop(self) -> None:
        """``DROP KEYSPACE IF EXISTS``: removes the database and its table entries."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {_quote(self.database)} CASCADE")

    def create(self, catalog: DataFrame | None = None) -> None:
        """Create the database and one empty typed table per catalog row.

        ``catalog`` has ``table_id`` and ``table_name``; it is metadata, one row
        per table, and is read on the driver to issue the DDL.  Without it the
        database holds no keyed tables, only tables stored with
        :meth:`replace_table`.
        """
        db = _quote(self.database)
        self.spark.sql(f"CREATE DATABASE {db} LOCATION '{self.location}/catalog'")
        content = self._new_content_dir()
        self._write_content(self.spark.createDataFrame([], _CONTENT_SCHEMA), content)
        if catalog is None:
            return
        _run_statements(self.spark, [
            f"CREATE TABLE {db}.{_quote(row.table_name)} "
            f"(num_key BIGINT, num_val BIGINT) USING parquet "
            f"LOCATION '{content}/table_id={row.table_id}'"
            for row in catalog.select("table_id", "table_name").collect()])

    def reset(self, catalog: DataFrame) -> None:
        """Drop the keyspace if present and recreate it with empty typed tables."""
        self.drop()
        self.create(catalog)

    def table_names(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.database)]

    # -- content ---------------------------------------------------------

    def _new_content_dir(self) -> str:
        return f"{self.location}/content/{uuid.uuid4().hex}"

    def _set_properties(self, **props: str) -> None:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        self.spark.sql(f"ALTER DATABASE {_quote(self.database)} SET DBPROPERTIES ({pairs})")

    def _property(self, name: str) -> str | None:
        rows = self.spark.sql(
            f"DESCRIBE DATABASE EXTENDED {_quote(self.database)}").collect()
        for r in rows:
            if r[0] == "Properties":
                for part in r[1].strip("()").split("), ("):
                    key, _, value = part.strip("()").partition(",")
                    if key.strip() == name:
                        return value.strip()
        return None

    def content_root(self) -> str:
        root = self._property(ROOT_PROPERTY)
        if root is None:
            raise RuntimeError(f"keyspace {self.name} has no content")
        return root

    def _write_content(self, rows: DataFrame, root: str) -> None:
        out = rows.select("num_key", "num_val", "table_id")
        if not self.buckets:
            # Rebalancing by table lets adaptive execution give each task rows
            # of one table, splitting large tables and merging small ones, so
            # every folder gets a few files of the advisory size rather than
            # one file per task and table.
            (out.hint("rebalance", "table_id")
             .write.mode("errorifexists").partitionBy("table_id").parquet(root))
            self._set_properties(**{ROOT_PROPERTY: root, CONTENT_TABLE_PROPERTY: ""})
            return
        # One task per bucket, so each writes one file per table folder.
        table = f"content_{root.rsplit('/', 1)[-1]}"
        with bucketed_joins(self.spark):
            (out.repartition(self.buckets, "num_key")
             .write.mode("errorifexists").partitionBy("table_id")
             .bucketBy(self.buckets, "num_key").sortBy("num_key")
             .option("path", root).saveAsTable(f"{_quote(self.database)}.{_quote(table)}"))
        self._set_properties(**{ROOT_PROPERTY: root, CONTENT_TABLE_PROPERTY: table})

    def replace_content(self, rows: DataFrame, catalog: DataFrame) -> None:
        """Make ``rows`` (``table_id, num_key, num_val``) the content of all tables.

        One partitioned write of all tables; tables without rows become empty.
        The tables are then repointed to the new folders.
        """
        root = self._new_content_dir()
        self._write_content(rows, root)
        db = _quote(self.database)
        _run_statements(self.spark, [
            f"ALTER TABLE {db}.{_quote(row.table_name)} "
            f"SET LOCATION '{root}/table_id={row.table_id}'"
            for row in catalog.select("table_id", "table_name").collect()])

    def insert(self, table_name: str, rows: DataFrame) -> None:
        """Append ``num_key, num_val`` rows to one table by name."""
        rows.select("num_key", "num_val").write.insertInto(
            f"{_quote(self.database)}.{_quote(table_name)}")

    def replace_table(self, table_name: str, rows: DataFrame) -> None:
        """Store ``rows`` as the table ``table_name`` of the keyspace's database,
        a table outside the keyed catalog (for example a derived result).

        The rows go to a new folder and the table is created there or repointed
        to it, so readers never see a half-written table.
        """
        path = f"{self.location}/tables/{table_name}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        name = f"{_quote(self.database)}.{_quote(table_name)}"
        if self.spark.catalog.tableExists(f"{self.database}.{table_name}"):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def table(self, table_name: str) -> DataFrame:
        """One table by name, typed ``num_key bigint, num_val bigint``."""
        return self.spark.table(f"{_quote(self.database)}.{_quote(table_name)}")

    def content(self) -> DataFrame:
        """All tables in one scan: ``table_id int, num_key bigint, num_val bigint``
        (a bucketed scan when the keyspace has ``buckets``)."""
        table = self._property(CONTENT_TABLE_PROPERTY)
        if table:
            df = self.spark.table(f"{_quote(self.database)}.{_quote(table)}")
        else:
            root = self.content_root()
            df = self.spark.read.schema(_CONTENT_SCHEMA).option("basePath", root).parquet(root)
        return df.select("table_id", "num_key", "num_val")


def scan_table(spark: SparkSession, table: str, fmt: str | None = None,
               **options: str) -> DataFrame:
    """Read a keyed table by name with the schema ``num_key bigint, num_val bigint``.

    Without ``fmt`` the name is a catalog table; with it, the table is read
    through that data source with ``options``.
    """
    if fmt is None:
        df = spark.table(table)
    else:
        df = spark.read.format(fmt).schema(S.KEYED_SCHEMA).options(**options).load()
    return df.select(F.col("num_key").cast("long"), F.col("num_val").cast("long"))
