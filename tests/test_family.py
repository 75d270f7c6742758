"""Per-table operators, on small family tables built here."""

from pyspark.sql import functions as F

from kvtally.operators import family as fam
from tests.conftest import as_multiset

SCHEMA = "table_id int, num_key bigint, num_val bigint"
CATALOG = "table_id int, table_name string, value_bits int"


def test_tables_stay_apart(spark):
    df = spark.createDataFrame([(1, 0, 7), (1, 1, 7), (2, 0, 7)], SCHEMA)
    got = fam.value_counts_per_table(df).collect()
    assert as_multiset(got) == as_multiset([(1, 7, 2), (2, 7, 1)])


def test_counts_sum_to_table_rows(spark):
    rows = [(t, k, (k * t) % 19 - 2 if k % 11 else None) for t in (1, 2, 3) for k in range(40 * t)]
    df = spark.createDataFrame(rows, SCHEMA)
    sums = {r.table_id: r.s for r in fam.value_counts_per_table(df)
            .groupBy("table_id").agg(F.sum("cnt").alias("s")).collect()}
    assert sums == {1: 40, 2: 80, 3: 120}


def test_missing_values_and_present_values_make_the_range(spark):
    rows = [(1, k, v) for k, v in enumerate([0, 3, 3, 15, None, 99, -1])] + [(2, 0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    missing = {(r.table_id, r.num_val) for r in fam.missing_values_per_table(df).collect()}
    assert {v for t, v in missing if t == 1} == set(range(16)) - {0, 3, 15}
    assert {v for t, v in missing if t == 2} == set(range(16))
    assert {t for t, _ in missing} == {1, 2}


def test_top_values_keep_ties_and_ignore_nulls(spark):
    rows = [(1, 0, 4), (1, 1, 4), (1, 2, 9), (1, 3, 9), (1, 4, None), (1, 5, None),
            (1, 6, None), (2, 0, None), (3, 0, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = fam.top_values_per_table(df).collect()
    assert as_multiset(got) == as_multiset([(1, 4, 2), (1, 9, 2), (3, 1, 1)])


def test_profile_includes_empty_tables(spark):
    tables = spark.createDataFrame(
        [(0, 0, 5), (0, 1, 200), (0, 2, None), (1, 0, -1), (1, 1, 16), (1, 2, 3), (1, 3, 3)],
        SCHEMA)
    catalog = spark.createDataFrame(
        [(0, "big_numbers1", 7), (1, "num_arr1", 4), (2, "num_arr2", 4)], CATALOG)
    got = {r.table_id: tuple(r)[1:] for r in fam.table_profile(tables, catalog).collect()}
    assert got[0] == (3, 1, 2, 5, 200, 1)
    assert got[1] == (4, 0, 3, -1, 16, 2)
    assert got[2] == (0, 0, 0, None, None, 0)


def test_factorials_per_table(spark):
    df = spark.createDataFrame([(1, 0, 5), (1, 1, 5), (2, 0, 5), (2, 1, None), (3, 0, -4)], SCHEMA)
    got = fam.factorial_table_per_table(df).collect()
    assert as_multiset(got) == as_multiset(
        [(1, 5, "120"), (2, 5, "120"), (2, None, None), (3, -4, "1")])
