"""Last-write-wins rules of the write log, on writes built here."""

import datetime as dt

from kvtally.operators import writes
from tests.conftest import as_multiset

WRITES = ("write_id bigint, table_name string, num_key bigint, num_val bigint, "
          "written_at timestamp, arrived_at timestamp")
CATALOG = "table_id int, table_name string"


def _t(minute):
    return dt.datetime(2026, 3, 1, 0, minute)


def _catalog(spark):
    return spark.createDataFrame([(0, "big_numbers1"), (1, "num_arr1")], CATALOG)


def _writes(spark):
    rows = [
        (1, "big_numbers1", 5, 10, _t(1), _t(1)),
        (2, " BIG_NUMBERS1 ", 5, 20, _t(2), _t(2)),
        (3, "Big_numbers1", 5, 30, _t(2), _t(9)),     # same time, greater id wins
        (4, "big_numbers1", 5, 40, _t(0), _t(30)),    # arrives late, older: loses
        (4, "big_numbers1", 5, 40, _t(0), _t(30)),    # a replayed copy
        (5, "num_arr1", 1, None, _t(3), _t(3)),       # a null value is stored
        (6, "num_arr1", None, 7, _t(3), _t(3)),       # no key
        (7, "num_arr_7", 1, 7, _t(3), _t(3)),         # unknown table
        (7, "num_arr_7", 1, 7, _t(3), _t(3)),
        (8, "tmp_numbers", None, 7, _t(3), _t(3)),    # both: no key
    ]
    return spark.createDataFrame(rows, WRITES)


def test_last_write_wins(spark):
    got = writes.load_keyed(_writes(spark), _catalog(spark)).collect()
    assert as_multiset(got) == as_multiset([(0, 5, 30, _t(2)), (1, 1, None, _t(3))])


def test_quarantine_lists_each_bad_write_once(spark):
    got = writes.validate_writes(_writes(spark), _catalog(spark)).collect()
    assert as_multiset(got) == as_multiset([
        (6, "num_arr1", "no_key"), (7, "num_arr_7", "unknown_table"),
        (8, "tmp_numbers", "no_key")])


def test_merge_keeps_untouched_rows_and_is_idempotent(spark):
    current = spark.createDataFrame([(0, 5, 1), (0, 6, 2), (1, 1, 3)],
                                    "table_id int, num_key bigint, num_val bigint")
    once = writes.upsert_writes(current, _writes(spark), _catalog(spark))
    assert as_multiset(once.collect()) == as_multiset([(0, 5, 30), (0, 6, 2), (1, 1, None)])
    twice = writes.upsert_writes(once, _writes(spark), _catalog(spark))
    assert as_multiset(twice.collect()) == as_multiset(once.collect())
