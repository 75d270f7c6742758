"""Text output and the keyspace store."""

import pytest
from pyspark.errors import AnalysisException

from kvtally.plans import jobs
from kvtally.operators import values
from kvtally.sinks import text
from kvtally.sources.keyspace import Keyspace, scan_table
from tests.conftest import as_multiset


def _counts(spark):
    return spark.createDataFrame([(1, 4, 2), (1, None, 1), (2, 4, 1), (3, -1, 5)],
                                 "table_id int, num_val bigint, cnt bigint")


def test_lines_per_table_read_back(spark, scratch):
    got = jobs.write_count_lines_per_table(_counts(spark), f"{scratch}/out").collect()
    assert as_multiset(got) == as_multiset(
        [(1, "(4,2)"), (1, "(null,1)"), (2, "(4,1)"), (3, "(-1,5)")])


def test_existing_folder_needs_overwrite(spark, scratch):
    lines = spark.createDataFrame([("a",)], "line string")
    text.write_lines(lines, f"{scratch}/out")
    with pytest.raises(AnalysisException):
        text.write_lines(lines, f"{scratch}/out")
    text.write_lines(lines, f"{scratch}/out", overwrite=True, single_file=True)
    assert [r.line for r in text.read_lines(spark, f"{scratch}/out").collect()] == ["a"]


def test_overwrite_leaves_no_stale_tables(spark, scratch):
    got = jobs.replace_output(_counts(spark), f"{scratch}/out", [1]).collect()
    assert as_multiset(got) == as_multiset([(1, "(4,2)"), (1, "(null,1)")])


def test_failing_factorial_writes_nothing(spark, scratch):
    numbers = spark.createDataFrame([(0, 3), (1, 10_001)], "num_key bigint, num_val bigint")
    with pytest.raises(Exception, match="above the limit"):
        jobs.factorial_job(numbers, f"{scratch}/out")
    import os
    assert not os.path.exists(f"{scratch}/out")


def test_reset_twice_leaves_one_copy(spark, scratch):
    catalog = spark.createDataFrame([(0, "big_numbers1"), (1, "num_arr1"), (2, "num_arr2")],
                                    "table_id int, table_name string")
    numbers = spark.createDataFrame([(1, 5), (2, None)], "num_key bigint, num_val bigint")
    ks = Keyspace(spark, f"{scratch}/ks", database="test_reset_ks")
    jobs.reset_tables(ks, catalog, numbers)
    got = jobs.reset_tables(ks, catalog, numbers)
    assert as_multiset(got.collect()) == as_multiset([(1, 5), (2, None)])
    assert sorted(ks.table_names()) == ["big_numbers1", "num_arr1", "num_arr2"]
    assert ks.table("num_arr2").count() == 0
    assert scan_table(spark, "test_reset_ks.big_numbers1").count() == 2
    content = ks.content()
    assert content.where("table_id = 0").count() == 2 and content.count() == 2


def test_checksums_see_changed_values_not_order(spark):
    rows = [(0, 1, 5), (0, 2, None), (1, 1, 7)]
    a = spark.createDataFrame(rows, "table_id int, num_key bigint, num_val bigint")
    b = spark.createDataFrame(list(reversed(rows)), "table_id int, num_key bigint, num_val bigint")
    c = spark.createDataFrame([(0, 1, 5), (0, 2, 0), (1, 1, 7)],
                              "table_id int, num_key bigint, num_val bigint")
    sums = [sorted(tuple(r) for r in jobs.table_checksums(x).collect()) for x in (a, b, c)]
    assert sums[0] == sums[1]
    assert sums[0] != sums[2]


def test_refresh_reuses_stored_factorials_and_drops_gone_values(spark):
    # The stored factorial of 5 is deliberately wrong, made up for the test: a
    # refresh that reuses stored values keeps it, one that recomputes would not.
    stored = spark.createDataFrame([(5, "not-recomputed"), (7, "5040"), (None, None)],
                                   "num_val bigint, factorial string")
    numbers = spark.createDataFrame([(1, 5), (2, 6), (3, None), (4, 6)],
                                    "num_key bigint, num_val bigint")
    got = jobs.refreshed_factorials(stored, numbers).collect()
    assert as_multiset(got) == as_multiset([(5, "not-recomputed"), (6, "720"), (None, None)])


def test_bucketed_keyspace_merges_without_shuffling_stored_rows(spark, scratch):
    import datetime as dt

    from kvtally.operators import writes
    from kvtally.sources.keyspace import bucketed_joins

    catalog = spark.createDataFrame([(0, "big_numbers1"), (1, "num_arr1")],
                                    "table_id int, table_name string")
    content = spark.createDataFrame([(t, k, k % 5) for t in (0, 1) for k in range(50)],
                                    "table_id int, num_key bigint, num_val bigint")
    t0 = dt.datetime(2026, 3, 1)
    log = spark.createDataFrame(
        [(1, "num_arr1", 3, 99, t0, t0), (2, "big_numbers1", 70, None, t0, t0),
         (3, "nope", 1, 1, t0, t0)],
        "write_id bigint, table_name string, num_key bigint, num_val bigint, "
        "written_at timestamp, arrived_at timestamp")
    plain = Keyspace(spark, f"{scratch}/plain", database="merge_plain_ks")
    plain.reset(catalog)
    plain.replace_content(content, catalog)
    bucketed = Keyspace(spark, f"{scratch}/bucketed", database="merge_bucketed_ks", buckets=4)
    bucketed.reset(catalog)
    bucketed.replace_content(content, catalog)
    assert as_multiset(bucketed.content().collect()) == as_multiset(content.collect())

    winners = writes.last_writes(writes.good_writes(writes.resolve_tables(log, catalog)))
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        with bucketed_joins(spark):
            plan = writes.merge_into(bucketed.content(), winners)._jdf.queryExecution() \
                .executedPlan().toString()
    finally:
        spark.conf.set(key, old)
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    assert "Exchange" not in lines[scan - 1]   # the stored rows are not shuffled
    assert "Exchange hashpartitioning(num_key" in plan   # the writes are

    a = jobs.upsert_writes_job(plain, log, catalog, f"{scratch}/w1").collect()
    b = jobs.upsert_writes_job(bucketed, log, catalog, f"{scratch}/w2").collect()
    assert as_multiset(a) == as_multiset(b)
    assert (1, 3, 99) in {tuple(r) for r in b} and (0, 70, None) in {tuple(r) for r in b}
    assert bucketed.table("num_arr1").count() == 50


def test_refreshing_factorials_keeps_the_other_tables(spark, scratch):
    columns = "table_id int, num_key bigint, num_val bigint"
    catalog = spark.createDataFrame([(0, "big_numbers1"), (1, "num_arr1")], "table_id int, table_name string")
    ks = jobs.store_keyspace(spark, f"{scratch}/ks", catalog, spark.createDataFrame([(0, 1, 3), (1, 1, 9)], columns),
                             "refresh_keeps_ks")
    ks.replace_table(jobs.FACTORIAL_TABLE, values.factorial_table(ks.table("big_numbers1")))
    log = spark.createDataFrame(
        [(1, "\tBIG_numbers1\n", 2, 4), (2, "num_arr1\t", 2, 5)], "write_id bigint, table_name string, num_key bigint, num_val bigint",
    ).selectExpr("*", "timestamp'2026-03-01' written_at", "timestamp'2026-03-01' arrived_at")
    refreshed = jobs.refresh_factorial_table(ks, log, catalog, f"{scratch}/first")
    assert as_multiset(refreshed.collect()) == as_multiset([(3, "6"), (4, "24")])
    got = jobs.upsert_writes_job(ks, log, catalog, f"{scratch}/second").select("table_id", "num_key", "num_val")
    assert as_multiset(got.collect()) == as_multiset([(0, 1, 3), (0, 2, 4), (1, 1, 9), (1, 2, 5)])
