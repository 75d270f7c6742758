"""Ready-made queries over a folder of stored tables.

Each query is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` (see ``kvtally.sources.tables``) and returns the
result lazily.  Beside most queries is a DuckDB statement that states the same
result in SQL over views named after the tables; the tests run both and
compare.  Queries that write files (text output, keyed tables) live in
``kvtally.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvtally.functions.text import count_line, factorial_line
from kvtally.operators import family as fam
from kvtally.operators import sketches, values
from kvtally.sources import generate
from kvtally.sources import tables as src

# Exact factorials in DuckDB, whose integer types overflow at 34! and whose
# BIGNUM product is a DOUBLE: fact(n, v) holds v = n! as a BIGNUM, and each step
# multiplies by n + 1 with additions only, doubling the previous value once per
# bit of n + 1 and adding the doublings of the set bits.
FACTORIAL_STEP_SQL = """list_reduce(
      [((n + 1) >> i) & 1 for i in range(0, 63) if ((n + 1) >> i) > 0],
      lambda acc, b: {'p': acc.p + acc.p, 's': CASE WHEN b = 1 THEN acc.s + acc.p ELSE acc.s END},
      {'p': v, 's': 0::BIGNUM}).s"""
def factorials_sql(values_sql: str) -> str:
    """``WITH RECURSIVE`` prefix defining ``facts(num_val, factorial)`` for
    0 .. the largest value that ``values_sql`` (one column ``num_val``) returns."""
    return f"""
WITH RECURSIVE fact(n, v) AS (
  SELECT 0::BIGINT, 1::BIGNUM
  UNION ALL
  SELECT n + 1, {FACTORIAL_STEP_SQL}
  FROM fact
  WHERE n < (SELECT greatest(max(num_val), 1) FROM ({values_sql}))),
facts AS (SELECT n AS num_val, v::VARCHAR AS factorial FROM fact)
"""


FACTORIALS_SQL = factorials_sql(
    "SELECT num_val FROM big_numbers UNION ALL SELECT num_val FROM num_arrays")

FACTORIAL_OF_SQL = """
CASE WHEN {n} IS NULL THEN NULL WHEN {n} <= 1 THEN '1'
     ELSE (SELECT factorial FROM facts f WHERE f.num_val = {n}) END
"""


def fact_of(n: str) -> str:
    """SQL for the factorial digits of the integer expression ``n``, given ``facts``."""
    return FACTORIAL_OF_SQL.format(n=n).strip()


# --- the number table -------------------------------------------------------

SELECT_VALUES_SQL = "SELECT num_val FROM big_numbers"


def select_values_query(spark: SparkSession, folder: str) -> DataFrame:
    return values.select_values(src.number_table(spark, folder))


KEY_BY_STRING_SQL = "SELECT num_key, num_val, num_val::VARCHAR AS num_str FROM big_numbers"


def key_by_string_query(spark: SparkSession, folder: str) -> DataFrame:
    return values.key_by_string(src.number_table(spark, folder))


DISTINCT_VALUES_SQL = "SELECT DISTINCT num_val FROM big_numbers"


def distinct_values_query(spark: SparkSession, folder: str) -> DataFrame:
    return values.distinct_values(src.number_table(spark, folder))


VALUE_COUNTS_SQL = "SELECT num_val, count(*) AS cnt FROM big_numbers GROUP BY num_val"


def value_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return values.value_counts(src.number_table(spark, folder))


FACTORIAL_TABLE_SQL = FACTORIALS_SQL + f"""
SELECT num_val, {fact_of('d.num_val')} AS factorial
FROM (SELECT DISTINCT num_val FROM big_numbers) d
"""


def factorial_table_query(spark: SparkSession, folder: str) -> DataFrame:
    return values.factorial_table(src.number_table(spark, folder))


JOIN_ON_KEY_SQL = FACTORIALS_SQL + f"""
SELECT d.num_val::VARCHAR AS num_str, d.num_val, {fact_of('d.num_val')} AS factorial
FROM (SELECT DISTINCT num_val FROM big_numbers WHERE num_val IS NOT NULL) d
"""


def join_on_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return values.join_on_key(src.number_table(spark, folder))


WITH_FACTORIAL_SQL = FACTORIALS_SQL + f"""
SELECT b.num_key, b.num_val, {fact_of('b.num_val')} AS factorial
FROM big_numbers b
"""


def with_factorial_query(spark: SparkSession, folder: str) -> DataFrame:
    return values.with_factorial(src.number_table(spark, folder))


# --- the family of tables ---------------------------------------------------

VALUE_COUNTS_PER_TABLE_SQL = """
SELECT table_id, num_val, count(*) AS cnt FROM num_arrays GROUP BY table_id, num_val
"""


def value_counts_per_table_query(spark: SparkSession, folder: str) -> DataFrame:
    return fam.value_counts_per_table(src.family_tables(spark, folder))


FACTORIAL_TABLE_PER_TABLE_SQL = FACTORIALS_SQL + f"""
SELECT d.table_id, d.num_val, {fact_of('d.num_val')} AS factorial
FROM (SELECT DISTINCT table_id, num_val FROM num_arrays) d
"""


def factorial_table_per_table_query(spark: SparkSession, folder: str) -> DataFrame:
    return fam.factorial_table_per_table(src.family_tables(spark, folder))


MISSING_VALUES_PER_TABLE_SQL = """
SELECT t.table_id, v.num_val
FROM (SELECT DISTINCT table_id FROM num_arrays) t,
     (SELECT range AS num_val FROM range(0, 16)) v
WHERE NOT EXISTS (SELECT 1 FROM num_arrays a
                  WHERE a.table_id = t.table_id AND a.num_val = v.num_val)
"""


def missing_values_per_table_query(spark: SparkSession, folder: str) -> DataFrame:
    return fam.missing_values_per_table(src.family_tables(spark, folder))


TOP_VALUES_PER_TABLE_SQL = """
WITH c AS (SELECT table_id, num_val, count(*) AS cnt FROM num_arrays
           WHERE num_val IS NOT NULL GROUP BY table_id, num_val)
SELECT table_id, num_val, cnt FROM c
WHERE cnt = (SELECT max(cnt) FROM c c2 WHERE c2.table_id = c.table_id)
"""


def top_values_per_table_query(spark: SparkSession, folder: str) -> DataFrame:
    return fam.top_values_per_table(src.family_tables(spark, folder))


TABLE_PROFILE_SQL = """
WITH t AS (SELECT 0 AS table_id, num_val FROM big_numbers
           UNION ALL SELECT table_id, num_val FROM num_arrays)
SELECT c.table_id,
       count(t.table_id) AS rows,
       count(t.table_id) - count(t.num_val) AS null_vals,
       count(DISTINCT t.num_val) AS distinct_vals,
       min(t.num_val) AS min_val, max(t.num_val) AS max_val,
       count(*) FILTER (WHERE t.num_val < 0 OR t.num_val > (1 << c.value_bits) - 1) AS out_of_range
FROM num_tables c LEFT JOIN t ON t.table_id = c.table_id
GROUP BY c.table_id
"""


def table_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    tables = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    return fam.table_profile(tables, src.catalog(spark, folder))


# --- formatting -------------------------------------------------------------

FORMAT_TUPLES_SQL = FACTORIALS_SQL + f"""
SELECT '(' || coalesce(num_val::VARCHAR, 'null') || ',(' || coalesce(num_val::VARCHAR, 'null')
       || ',' || coalesce(factorial, 'null') || '))' AS line
FROM (SELECT d.num_val, {fact_of('d.num_val')} AS factorial
      FROM (SELECT DISTINCT num_val FROM big_numbers) d)
UNION ALL
SELECT '(' || coalesce(num_val::VARCHAR, 'null') || ',' || count(*)::VARCHAR || ')'
FROM num_arrays GROUP BY table_id, num_val
"""


def format_tuples(factorials: DataFrame, counts: DataFrame) -> DataFrame:
    """Tuple text lines of a factorial table and of value counts, all kept."""
    return (factorials.select(factorial_line().alias("line"))
            .unionAll(counts.select(count_line().alias("line"))))


def format_tuples_query(spark: SparkSession, folder: str) -> DataFrame:
    return format_tuples(values.factorial_table(src.number_table(spark, folder)),
                         fam.value_counts_per_table(src.family_tables(spark, folder)))


# --- estimates --------------------------------------------------------------

def approx_distinct_values_query(spark: SparkSession, folder: str) -> DataFrame:
    tables = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    return sketches.approx_distinct_values(tables)


def approx_value_counts_per_table_query(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_value_counts_per_table(src.family_tables(spark, folder))


# --- generation -------------------------------------------------------------
# The generator's volume is taken from the stored tables (their rows / 100),
# so a regenerated keyspace has the size of the stored one.

GENERATE_NUMBERS_SQL = """
SELECT range AS num_key,
       ('0x' || substr(md5(concat_ws(':', 42, 0, range)), 1, 8))::BIGINT % 128 AS num_val
FROM range((SELECT count(*) // 100 FROM big_numbers) * 100)
"""


def generate_numbers_query(spark: SparkSession, folder: str) -> DataFrame:
    volume = src.number_table(spark, folder).count() // 100
    return generate.generate_numbers(spark, volume)


GENERATE_TABLE_FAMILY_SQL = """
WITH v AS (SELECT count(*) // 100 AS volume FROM num_arrays),
ids AS (SELECT (range // volume + 1)::INT AS table_id, range % volume AS num_key
        FROM v, range((SELECT volume FROM v) * 100))
SELECT table_id, num_key,
       ('0x' || substr(md5(concat_ws(':', 42, table_id, num_key)), 1, 8))::BIGINT % 16 AS num_val
FROM ids
"""


def generate_table_family_query(spark: SparkSession, folder: str) -> DataFrame:
    volume = src.family_tables(spark, folder).count() // 100
    return generate.generate_table_family(spark, volume)
