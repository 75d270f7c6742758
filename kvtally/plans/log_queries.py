"""Queries over the write log's past, and a check of dumps against the live tables.

Each has its expected result in SQL (DuckDB, over views named after the tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally import schema as S
from kvtally.operators import family, history
from kvtally.plans import jobs
from kvtally.session import run_dir
from kvtally.sources import dump as dump_src
from kvtally.sources import tables as src


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))


def key_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which value every key held from when until when."""
    return history.key_history(_stored(spark, folder), src.write_log(spark, folder), src.catalog(spark, folder))


def daily_value_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """How the number of keys per value changes from day to day."""
    return history.daily_value_counts(_stored(spark, folder), src.write_log(spark, folder), src.catalog(spark, folder))


def hot_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most written keys of each table."""
    return history.hot_keys(src.write_log(spark, folder), src.catalog(spark, folder))


def table_profile_after_upsert_query(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of every table once the log is merged, with the out-of-range values that writes brought."""
    catalog = src.catalog(spark, folder)
    merged = history.merged_with_origin(_stored(spark, folder), src.write_log(spark, folder), catalog)
    return family.table_profile_with_origin(merged, catalog)


def reconcile(dumped: DataFrame, live: DataFrame) -> DataFrame:
    """``table_id, num_key, status, dump_val, table_val``: the keys on which two sets of keyed tables disagree.

    A key is ``only_dump``, ``only_table`` or ``changed``; two nulls agree.
    """
    keys = ["table_id", "num_key"]
    left = dumped.select(*keys, F.col("num_val").alias("dump_val"), F.lit(True).alias("in_dump"))
    right = live.select(*keys, F.col("num_val").alias("table_val"), F.lit(True).alias("in_table"))
    status = (F.when(F.col("in_table").isNull(), "only_dump").when(F.col("in_dump").isNull(), "only_table")
              .when(~F.col("dump_val").eqNullSafe(F.col("table_val")), "changed"))
    return (left.join(right, keys, "full").withColumn("status", status).filter("status IS NOT NULL")
            .select(*keys, "status", "dump_val", "table_val"))


def reconcile_dump(lines: DataFrame, catalog: DataFrame, live: DataFrame, work: str,
                   keyspace: str = S.DEFAULT_KEYSPACE) -> DataFrame:
    """Where the content of dump files differs from the live tables.

    The dump is read as a load would read it, without loading it; the statements
    it would reject are written to ``<work>/quarantine`` with file and first line.
    """
    parsed = jobs.parse_dump_staged(lines, work)
    good = parsed.where(F.col("status") == dump_src.STATUS_ROW)
    (dump_src.quarantined(parsed).unionByName(jobs.dump_rejects(good, catalog, keyspace))
     .write.mode("errorifexists").parquet(f"{work}/quarantine"))
    return reconcile(jobs.dump_winners(good, catalog, keyspace), live)


def reconcile_dump_query(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_dump(src.dump_lines(spark, folder), src.catalog(spark, folder), _stored(spark, folder),
                          run_dir(spark, "reconcile_dump"))


# --- expected results in SQL --------------------------------------------------

STORED_SQL = """
SELECT 0 AS table_id, num_key, num_val FROM big_numbers
UNION ALL SELECT table_id, num_key, num_val FROM num_arrays
"""

HISTORY_SQL = jobs.RESOLVED_WRITES_SQL + f""",
versions AS (
  SELECT table_id, num_key, num_val, NULL::TIMESTAMP AS valid_from FROM ({STORED_SQL})
  UNION ALL
  SELECT table_id, num_key, num_val, timezone('UTC', written_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY table_id, num_key, written_at ORDER BY write_id DESC) AS rk
    FROM resolved WHERE reason IS NULL) WHERE rk = 1),
history AS (
  SELECT table_id, num_key, row_number() OVER k AS version, num_val, valid_from, lead(valid_from) OVER k AS valid_to
  FROM versions WINDOW k AS (PARTITION BY table_id, num_key ORDER BY valid_from NULLS FIRST))
"""

KEY_HISTORY_SQL = HISTORY_SQL + "SELECT * FROM history"

# Every version held at the end of a day, against those held at its start.
DAILY_VALUE_COUNTS_SQL = HISTORY_SQL + """,
days AS (SELECT DISTINCT valid_from::DATE AS day FROM history WHERE valid_from IS NOT NULL),
held AS (
  SELECT table_id, num_val, day,
         count(*) FILTER (WHERE coalesce(valid_from < day + 1, true) AND coalesce(valid_to >= day + 1, true)) AS cnt,
         count(*) FILTER (WHERE coalesce(valid_from < day, true) AND coalesce(valid_to >= day, true)) AS earlier
  FROM history, days GROUP BY table_id, num_val, day)
SELECT table_id, num_val, day, cnt, cnt - earlier AS change FROM held WHERE cnt <> earlier
"""

HOT_KEYS_SQL = jobs.RESOLVED_WRITES_SQL + """,
keys AS (SELECT table_id, num_key, count(DISTINCT write_id) AS writes FROM resolved
         WHERE reason IS NULL GROUP BY table_id, num_key)
SELECT table_id, place, num_key, writes, table_writes FROM (
  SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY writes DESC, num_key) AS place,
         (sum(writes) OVER (PARTITION BY table_id))::BIGINT AS table_writes FROM keys)
WHERE place <= 10
"""

TABLE_PROFILE_AFTER_UPSERT_SQL = jobs.RESOLVED_WRITES_SQL + f""",
merged AS (
  SELECT table_id, num_val, true AS written FROM winners
  UNION ALL
  SELECT s.table_id, s.num_val, false FROM ({STORED_SQL}) s
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.table_id = s.table_id AND w.num_key = s.num_key)),
judged AS (
  SELECT c.table_id, m.num_val, m.written, m.table_id IS NOT NULL AS held,
         coalesce(m.num_val < 0 OR m.num_val > (1 << c.value_bits) - 1, false) AS outside
  FROM num_tables c LEFT JOIN merged m ON m.table_id = c.table_id)
SELECT table_id, count(*) FILTER (WHERE held) AS rows, count(*) FILTER (WHERE held AND num_val IS NULL) AS null_vals,
       count(DISTINCT num_val) AS distinct_vals, min(num_val) AS min_val, max(num_val) AS max_val,
       count(*) FILTER (WHERE outside) AS out_of_range,
       count(*) FILTER (WHERE outside AND written) AS written_out_of_range
FROM judged GROUP BY table_id
"""

RECONCILE_DUMP_SQL = jobs.LOADED_DUMP_SQL + f""",
both_sides AS (
  SELECT coalesce(d.table_id, t.table_id) AS table_id, coalesce(d.num_key, t.num_key) AS num_key,
         CASE WHEN t.table_id IS NULL THEN 'only_dump' WHEN d.table_id IS NULL THEN 'only_table'
              WHEN d.num_val IS DISTINCT FROM t.num_val THEN 'changed' END AS status,
         d.num_val AS dump_val, t.num_val AS table_val
  FROM loaded d FULL JOIN ({STORED_SQL}) t ON d.table_id = t.table_id AND d.num_key = t.num_key)
SELECT * FROM both_sides WHERE status IS NOT NULL
"""

WRITE_QUARANTINE_STREAM_SQL = jobs.RESOLVED_WRITES_SQL + """
SELECT DISTINCT write_id, table_name, num_key, num_val, timezone('UTC', written_at) AS written_at,
       timezone('UTC', arrived_at) AS arrived_at, reason
FROM resolved WHERE reason IS NOT NULL
"""
