"""Operators on the number table, on small rows built here (odd rows included)."""

from pyspark.sql import functions as F

from kvtally.functions.text import count_line, factorial_line
from kvtally.operators import values
from tests.conftest import as_multiset

SCHEMA = "num_key bigint, num_val bigint"


def _numbers(spark, vals):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vals)], SCHEMA)


def test_factorial_lines_of_three_values(spark):
    facts = values.factorial_table(_numbers(spark, [4, 3, 2]))
    lines = {r.line for r in facts.select(factorial_line().alias("line")).collect()}
    assert lines == {"(4,(4,24))", "(3,(3,6))", "(2,(2,2))"}


def test_value_count_lines(spark):
    counts = values.value_counts(_numbers(spark, [4, 4, 2]))
    lines = {r.line for r in counts.select(count_line().alias("line")).collect()}
    assert lines == {"(4,2)", "(2,1)"}


def test_distinct_comes_before_factorial(spark):
    assert values.factorial_table(_numbers(spark, [5, 5, 5])).count() == 1
    assert values.factorial_table(_numbers(spark, [0, 1])).count() == 2


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for df in (values.factorial_table(empty), values.value_counts(empty),
               values.distinct_values(empty)):
        assert df.count() == 0
    assert values.factorial_table(empty).columns == ["num_val", "factorial"]
    assert values.value_counts(empty).columns == ["num_val", "cnt"]


def test_null_is_its_own_group(spark):
    counts = values.value_counts(_numbers(spark, [None, None, 1]))
    assert as_multiset(counts.collect()) == as_multiset([(None, 2), (1, 1)])
    lines = {r.line for r in counts.select(count_line().alias("line")).collect()}
    assert lines == {"(null,2)", "(1,1)"}


def test_null_and_negative_factorial_lines(spark):
    facts = values.factorial_table(_numbers(spark, [None, -3, 5]))
    lines = {r.line for r in facts.select(factorial_line().alias("line")).collect()}
    assert lines == {"(null,(null,null))", "(-3,(-3,1))", "(5,(5,120))"}


def test_counts_sum_to_rows_and_are_64_bit(spark):
    df = _numbers(spark, [1, 2, 2, None, -7, 1, 1])
    counts = values.value_counts(df)
    assert dict(counts.dtypes)["cnt"] == "bigint"
    assert counts.agg(F.sum("cnt")).first()[0] == 7


def test_join_route_equals_factorial_table_without_null(spark):
    df = _numbers(spark, [3, 3, None, 0, -2, 12])
    joined = values.join_on_key(df).select("num_val", "factorial")
    table = values.factorial_table(df).where("num_val IS NOT NULL")
    assert as_multiset(joined.collect()) == as_multiset(table.collect())
    strs = {r.num_str: r.num_val for r in values.join_on_key(df).collect()}
    assert all(int(s) == v for s, v in strs.items())


def test_key_by_string_round_trips(spark):
    df = _numbers(spark, [0, -15, 1234567890123, None])
    rows = values.key_by_string(df).collect()
    for r in rows:
        assert (r.num_str is None and r.num_val is None) or int(r.num_str) == r.num_val
    assert {r.num_str for r in rows} == {"0", "-15", "1234567890123", None}


def test_with_factorial_keeps_every_row(spark):
    df = _numbers(spark, [2, 2, None, 3])
    got = {r.num_key: r.factorial for r in values.with_factorial(df).collect()}
    assert got == {0: "2", 1: "2", 2: None, 3: "6"}


def test_select_values_keeps_duplicates_and_nulls(spark):
    df = _numbers(spark, [1, 1, None])
    assert sorted(values.select_values(df).collect(), key=str) == sorted(
        [(1,), (1,), (None,)], key=str)


def test_result_does_not_depend_on_partitioning(spark):
    df = _numbers(spark, list(range(-5, 60)) * 3 + [None])
    one = values.factorial_table(df.coalesce(1)).collect()
    many = values.factorial_table(df.repartition(7)).collect()
    assert as_multiset(one) == as_multiset(many)
