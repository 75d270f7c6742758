"""Versions, daily counts and bad writes on a small log made up for the tests."""

from datetime import date, datetime

from pyspark.sql import functions as F

from kvtally import schema as S
from kvtally.operators import history
from kvtally.plans.log_queries import reconcile
from kvtally.streaming.quarantine import stream_quarantine
from kvtally.streaming.upserts import read_write_log_stream


def _at(day, hour=0):
    return datetime(2026, 3, day, hour)


ROWS = [
    (1, "NUM_ARR1\t", 5, 7, _at(2, 1), _at(9)),    # arrives after newer writes
    (2, "num_arr1", 5, 7, _at(2, 1), _at(2)),      # same moment, greater id
    (3, "num_arr1", 5, None, _at(3), _at(3)),
    (3, "num_arr1", 5, None, _at(3), _at(3)),      # replayed
    (4, "num_arr1", 6, 1, _at(3, 5), _at(3)),
    (5, "nowhere", 6, 1, _at(3), _at(3)),
    (6, " Nowhere", None, 1, _at(3), _at(3)),
]


def _tables(spark):
    catalog = spark.createDataFrame([(1, "num_arr1"), (2, "num_arr2")], "table_id int, table_name string")
    current = spark.createDataFrame([(1, 5, 1), (1, 8, None)], S.FAMILY_SCHEMA)
    return current, spark.createDataFrame(ROWS, S.WRITES_SCHEMA), catalog


def test_versions_of_a_key_follow_each_other(spark):
    rows = history.key_history(*_tables(spark)).orderBy("num_key", "version").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (5, 1, 1, None, _at(2, 1)), (5, 2, 7, _at(2, 1), _at(3)), (5, 3, None, _at(3), None),
        (6, 1, 1, _at(3, 5), None), (8, 1, None, None, None)]


def test_counts_change_on_the_day_of_the_last_write(spark):
    rows = {tuple(r)[1:] for r in history.daily_value_counts(*_tables(spark)).collect()}
    assert rows == {(1, date(2026, 3, 2), 0, -1), (7, date(2026, 3, 2), 1, 1), (7, date(2026, 3, 3), 0, -1),
                    (None, date(2026, 3, 3), 2, 1), (1, date(2026, 3, 3), 1, 1)}


def test_hot_keys_count_each_write_once(spark):
    _, log, catalog = _tables(spark)
    assert [tuple(r) for r in history.hot_keys(log, catalog, n=1).collect()] == [(1, 1, 5, 3, 4)]


def test_tables_that_agree_give_no_rows(spark):
    current, _, _ = _tables(spark)
    assert reconcile(current, current).count() == 0
    other = current.withColumn("num_val", F.when(F.col("num_key") == 5, F.col("num_val")).otherwise(0))
    assert [tuple(r) for r in reconcile(current, other).collect()] == [(1, 8, "changed", None, 0)]


def test_bad_writes_are_collected_once_over_restarts(spark, scratch):
    _, log, catalog = _tables(spark)
    for _ in range(2):  # the same writes arrive again after a stop
        log.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        bad = stream_quarantine(read_write_log_stream(spark, f"{scratch}/log"), catalog, f"{scratch}/stream")
        assert {(r.write_id, r.table_name, r.reason) for r in bad.collect()} == {
            (5, "nowhere", "unknown_table"), (6, " Nowhere", "no_key")}
        assert bad.count() == 2


def test_versions_go_on_across_hours_repeated_rows_and_missing_keys_or_times(spark):
    _, _, catalog = _tables(spark)
    current = spark.createDataFrame([(1, 5, 1), (1, 6, 2), (1, 6, 2), (1, None, 3), (None, 5, 4)], S.FAMILY_SCHEMA)
    minutes = [datetime(2026, 3, 2, 1, m) for m in (0, 10, 59)] + [datetime(2026, 3, 2, 3, m) for m in (0, 1)]
    log = spark.createDataFrame(
        [(i, "num_arr1", 5, 10 + i, at, at) for i, at in enumerate(minutes)]
        + [(9, "num_arr1", 5, 99, None, minutes[0]), (10, "num_arr1", 6, 100, minutes[1], minutes[1])], S.WRITES_SCHEMA)
    rows = [tuple(r)[1:] for r in history.key_history(current, log, catalog).orderBy("num_key", "version").collect()]
    first, *later = minutes
    assert rows == [
        (5, 1, 1, None, first), (5, 2, 99, None, first),
        *((5, 3 + i, 10 + i, a, b) for i, (a, b) in enumerate(zip(minutes, [*later, None], strict=True))),
        (6, 1, 2, None, minutes[1]), (6, 2, 2, None, minutes[1]), (6, 3, 100, minutes[1], None)]


def test_stored_rows_are_shuffled_once_for_their_history(spark):
    versions = history.key_history(*_tables(spark))
    versions.collect()
    final = versions._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    shuffles = [x for x in final.splitlines() if "Exchange hashpartitioning(table_id" in x and "ReusedExchange" not in x]
    assert len(shuffles) <= 3  # the writes, the first version of each hour, and hours with several versions
