"""Jobs over a lasting store: loading, merging, running by table name, repair and rollback.

The steps take the store's folder and find everything else there, so each can
be a program of its own (see ``python -m kvtally store-tables`` and the
commands beside it).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally import schema as S
from kvtally.operators import effects, writes
from kvtally.plans import jobs
from kvtally.session import run_dir
from kvtally.sinks import dump as dump_sink
from kvtally.sinks import text
from kvtally.sources import tables as src
from kvtally.sources.external import ExternalTables
from kvtally.sources.store import TableStore


def merge_log(store: TableStore, log: DataFrame) -> int:
    """Merge a write log, or any part of one, into the stored tables; returns the new version.

    Bad writes are added to ``quarantine`` in the store's folder.
    """
    resolved = writes.resolve_tables(log, store.catalog())
    writes.quarantine(resolved).write.parquet(f"{store.folder}/quarantine/{uuid.uuid4().hex}")
    return store.merge(writes.good_writes(resolved))


def run_stored(store: TableStore, out: str, numbers: str = S.NUMBER_TABLE, family: list[str] | None = None) -> DataFrame:
    """Both workloads on stored tables, given by name, as text under ``out``; returns the lines read back."""
    names = family or [S.family_table_name(i) for i in range(1, S.FAMILY_SIZE + 1)]
    return jobs.run_all(store.table(numbers), store.tables(names), out)


def _start(spark: SparkSession, folder: str) -> DataFrame:
    return src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))


def _good(spark: SparkSession, folder: str) -> DataFrame:
    resolved = writes.resolve_tables(src.write_log(spark, folder), src.catalog(spark, folder))
    return resolved.filter("reason IS NULL").drop("table_name", "reason")


def run_stored_keyspace_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tables are stored, the log is merged, and both workloads run on what the store then holds."""
    root = run_dir(spark, "run_stored_keyspace")
    TableStore(spark, f"{root}/store").replace(_start(spark, folder), src.catalog(spark, folder))
    merge_log(TableStore(spark, f"{root}/store"), src.write_log(spark, folder))
    return run_stored(TableStore(spark, f"{root}/store"), f"{root}/lines")


def merge_by_day(store: TableStore, good: DataFrame, work: str) -> None:
    """Merge good writes day by day as they arrived (UTC), each day giving a version of its own."""
    day = F.date_format(F.to_utc_timestamp("arrived_at", F.current_timezone()), "yyyy-MM-dd").alias("day")
    (good.select("table_id", "num_key", "num_val", "written_at", "write_id", day)
     .write.partitionBy("day").parquet(f"{work}/days"))
    days = store.spark.read.parquet(f"{work}/days")
    for row in days.select("day").distinct().orderBy("day").collect():
        store.merge(days.filter(F.col("day") == row.day))


def roll_back_store_query(spark: SparkSession, folder: str) -> DataFrame:
    """The store as it was seven versions ago, when one version is stored for every day of arrivals."""
    root = run_dir(spark, "roll_back_store")
    store = TableStore(spark, f"{root}/store", keep=7)
    store.replace(_start(spark, folder), src.catalog(spark, folder))
    merge_by_day(store, _good(spark, folder), root)
    store.roll_back(store.versions()[0])
    return store.rows().select("table_id", "num_key", "num_val")


def revert_writes(store: TableStore, start: DataFrame, good: DataFrame, first: str, last: str) -> DataFrame:
    """Take back the writes dated from ``first`` until before ``last`` (UTC) and store the repaired tables.

    ``store`` holds ``start`` with all of ``good`` merged.  Returns the keys that changed.
    """
    micros = F.unix_micros("written_at")
    faulty = ((micros >= F.unix_micros(F.lit(f"{first}Z").cast("timestamp")))
              & (micros < F.unix_micros(F.lit(f"{last}Z").cast("timestamp"))))
    path = f"{store.folder}/reverted/{uuid.uuid4().hex}"
    effects.reverted_keys(start, good, faulty).write.parquet(path)
    found = store.spark.read.parquet(path)
    restored = found.filter("action = 'restore'").withColumnRenamed("good_val", "num_val")
    rows = store.rows()
    store.replace(rows.join(found, effects.KEY, "left_anti").unionByName(restored.select(rows.columns)))
    return found.select(*effects.KEY, "action", "bad_val", "good_val")


def revert_writes_query(spark: SparkSession, folder: str) -> DataFrame:
    """What taking back the writes of 16 March 2026 restores and removes."""
    root = run_dir(spark, "revert_writes")
    start, good = _start(spark, folder), _good(spark, folder)
    store = TableStore(spark, f"{root}/store")
    store.replace(start, src.catalog(spark, folder))
    store.merge(good)
    return revert_writes(store, start, good, "2026-03-16 00:00:00", "2026-03-17 00:00:00")


def incremental_dump(earlier: DataFrame, good: DataFrame, catalog: DataFrame, path: str,
                     keyspace: str = S.DEFAULT_KEYSPACE) -> DataFrame:
    """Dump what writes changed since ``earlier``: loading these statements after a full dump of it
    gives the current tables.  Only written keys are looked up."""
    changed = effects.changed_rows(earlier, writes.last_writes(good))
    dump_sink.write_dump(dump_sink.insert_lines(changed, catalog, keyspace), path)
    return text.read_lines(earlier.sparkSession, path)


def incremental_dump_query(spark: SparkSession, folder: str) -> DataFrame:
    """INSERT statements for the keys whose value the write log changed."""
    return incremental_dump(_start(spark, folder), _good(spark, folder), src.catalog(spark, folder),
                            run_dir(spark, "incremental_dump"))


def migrate_keyspace(store: TableStore, target: ExternalTables) -> DataFrame:
    """Copy every stored table to another data source; returns what that source then holds."""
    catalog = store.catalog()
    target.write_all(store.rows(), catalog)
    return target.tables(catalog)


def migrate_keyspace_query(spark: SparkSession, folder: str) -> DataFrame:
    """The stored keyspace moved to ORC files, one folder per table."""
    root = run_dir(spark, "migrate_keyspace")
    store = TableStore(spark, f"{root}/store")
    store.replace(_start(spark, folder), src.catalog(spark, folder))
    return migrate_keyspace(store, ExternalTables(spark, "orc", {"path": f"{root}/moved/{{keyspace}}/{{table}}"}))


def write_effects_query(spark: SparkSession, folder: str) -> DataFrame:
    """What every client write did when it arrived."""
    return effects.write_effects(_start(spark, folder), _good(spark, folder))


def table_agreement_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many keys every two family tables share, and under how many they hold the same value."""
    return effects.table_agreement(src.family_tables(spark, folder))


# --- expected results in SQL (DuckDB, over views named after the tables) ----

RUN_STORED_KEYSPACE_SQL = jobs.LOAD_AND_RUN_SQL[jobs.LOAD_AND_RUN_SQL.index("fact(n, v) AS"):].replace("loaded", "merged")
RUN_STORED_KEYSPACE_SQL = f"""
WITH RECURSIVE merged AS ({jobs.UPSERT_WRITES_SQL}),
{RUN_STORED_KEYSPACE_SQL}"""

STORED_SQL = """
stored AS (SELECT 0 AS table_id, num_key, num_val FROM big_numbers
           UNION ALL SELECT table_id, num_key, num_val FROM num_arrays),
good AS (SELECT DISTINCT c.table_id, w.num_key, w.num_val, w.written_at, w.write_id, w.arrived_at
         FROM num_writes w JOIN num_tables c ON lower(trim(w.table_name)) = lower(c.table_name)
         WHERE w.num_key IS NOT NULL)
"""


def _merged_sql(condition: str) -> str:
    """SQL for the stored rows after merging the good writes that meet ``condition``."""
    return f"""
  SELECT table_id, num_key, num_val FROM (
    SELECT table_id, num_key, num_val, written_at, write_id FROM good WHERE {condition}
    UNION ALL SELECT table_id, num_key, num_val, NULL, NULL FROM stored)
  QUALIFY row_number() OVER (PARTITION BY table_id, num_key ORDER BY written_at DESC NULLS LAST, write_id DESC NULLS LAST) = 1"""


ROLL_BACK_STORE_SQL = f"""
WITH {STORED_SQL},
days AS (SELECT CAST(arrived_at AS DATE) AS day, row_number() OVER (ORDER BY CAST(arrived_at AS DATE) DESC) AS back
         FROM good GROUP BY 1)
{_merged_sql("CAST(arrived_at AS DATE) <= coalesce((SELECT day FROM days WHERE back = 7), DATE '1970-01-01')")}
"""

REVERT_WRITES_SQL = f"""
WITH {STORED_SQL},
bad AS ({_merged_sql("true")}),
mended AS ({_merged_sql("CAST(written_at AS DATE) <> DATE '2026-03-16'")})
SELECT b.table_id, b.num_key, CASE WHEN m.num_key IS NULL THEN 'remove' ELSE 'restore' END AS action,
       b.num_val AS bad_val, m.num_val AS good_val
FROM bad b LEFT JOIN mended m USING (table_id, num_key)
WHERE m.num_key IS NULL OR b.num_val IS DISTINCT FROM m.num_val
"""

INCREMENTAL_DUMP_SQL = f"""
WITH {STORED_SQL}, merged AS ({_merged_sql("true")})
SELECT 'INSERT INTO lab2db.' || c.table_name || ' (num_key, num_val) VALUES ('
       || m.num_key::VARCHAR || ', ' || coalesce(m.num_val::VARCHAR, 'null') || ');' AS line
FROM (SELECT * FROM merged EXCEPT SELECT * FROM stored) m JOIN num_tables c USING (table_id)
"""

MIGRATE_KEYSPACE_SQL = """
SELECT 0 AS table_id, num_key, num_val FROM big_numbers UNION ALL SELECT table_id, num_key, num_val FROM num_arrays
"""

WRITE_EFFECTS_SQL = f"""
WITH {STORED_SQL},
steps AS (
  SELECT g.*, s.num_key IS NOT NULL AS was_stored, s.num_val AS start_val,
         max(row(g.written_at, g.write_id)) OVER earlier AS before,
         arg_max(row(g.num_val), row(g.written_at, g.write_id)) OVER earlier AS before_val
  FROM good g LEFT JOIN stored s ON g.table_id = s.table_id AND g.num_key = s.num_key
  WINDOW earlier AS (PARTITION BY g.table_id, g.num_key ORDER BY g.arrived_at, g.write_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
known AS (SELECT *, before IS NOT NULL AND before > row(written_at, write_id) AS late,
                 CASE WHEN before IS NULL THEN start_val ELSE before_val[1] END AS old_val FROM steps)
SELECT write_id, table_id, num_key,
       CASE WHEN late THEN 'overtaken' WHEN before IS NULL AND NOT was_stored THEN 'created'
            WHEN old_val IS NOT DISTINCT FROM num_val THEN 'same' ELSE 'changed' END AS effect,
       old_val, CASE WHEN late THEN old_val ELSE num_val END AS new_val
FROM known
"""

TABLE_AGREEMENT_SQL = """
SELECT a.table_id AS table_a, b.table_id AS table_b, count(*) AS shared_keys,
       count(*) FILTER (WHERE a.num_val IS NOT DISTINCT FROM b.num_val) AS equal_vals
FROM (SELECT DISTINCT * FROM num_arrays) a JOIN (SELECT DISTINCT * FROM num_arrays) b
  ON a.num_key = b.num_key AND a.table_id < b.table_id
GROUP BY 1, 2
"""
