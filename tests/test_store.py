"""The lasting store: merges in any order, small deltas, versions, and separate programs."""

import os
import random
import subprocess
import sys

import pytest

from kvtally.operators import effects
from kvtally.plans import store_jobs as t
from kvtally.sinks import text
from kvtally.sinks.publish import publish_lines, published_lines
from kvtally.sources.external import ExternalTables
from kvtally.sources.store import TableStore
from kvtally.sources.versions import VersionConflict
from tests.conftest import as_multiset, assert_same_as_sql

ROWS = "table_id int, num_key bigint, num_val bigint"
LOG = "write_id bigint, table_name string, num_key bigint, num_val bigint, written_at timestamp, arrived_at timestamp"


def _catalog(spark):
    return spark.createDataFrame([(0, "big_numbers1"), (1, "num_arr1"), (2, "num_arr2")], "table_id int, table_name string")


def _log(spark, rows):
    """Writes ``(id, table, key, value, second)``, made up for the test."""
    return spark.createDataFrame([(i, name, k, v, s) for i, name, k, v, s in rows],
                                 "write_id long, table_name string, num_key long, num_val long, s int").selectExpr(
        "write_id", "table_name", "num_key", "num_val", "timestamp_seconds(1772323200 + s) AS written_at",
        "timestamp_seconds(1772323200) AS arrived_at")


def _values(store, **options):
    return as_multiset(r[:3] for r in store.rows(**options).collect())


def test_parts_of_a_log_add_up_in_any_order(spark, scratch):
    rng = random.Random(5)
    start = [(t, k, k) for t in (0, 1) for k in range(6)]
    rows = [(i, rng.choice(["big_numbers1", " NUM_arr1", "nowhere"]), rng.choice([None, *range(9)]),
             rng.choice([None, 1, 2, 3]), rng.randint(0, 5)) for i in range(60)]
    best = {(t, k): (-1, -1, v) for t, k, v in start}
    for i, name, k, v, s in rows:
        if k is not None and name != "nowhere":
            key = (0 if name == "big_numbers1" else 1, k)
            best[key] = max(best.get(key, (-2,)), (s, i, v), key=lambda w: w[:2])
    expected = as_multiset((*key, w[2]) for key, w in best.items())
    for order, share in ((rows, 100), (rows[::-1], 0)):  # deltas kept apart, and merged into the rows each time
        folder = f"{scratch}/{share}"
        TableStore(spark, folder).replace(spark.createDataFrame(start, ROWS), _catalog(spark))
        for at in (0, 25, 35):
            t.merge_log(TableStore(spark, folder, compact_share=share), _log(spark, order[at:][:25 if at == 0 else 30]))
        found = TableStore(spark, folder)
        assert _values(found) == expected
        assert found.table("num_arr2").count() == 0
        assert found.table("NUM_ARR1").count() == sum(key[0] == 1 for key in best)


def test_a_merge_writes_no_more_than_the_log_holds(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(200_000).selectExpr("0 AS table_id", "id AS num_key", "id * 7919 % 100003 AS num_val"), _catalog(spark))
    base = store.log.size(f"{scratch}/data")
    t.merge_log(store, _log(spark, [(1, "big_numbers1", 5, 1, 1)]))
    assert store.log.size(f"{scratch}/data") - base < base / 20
    assert store.table("big_numbers1").filter("num_key = 5").first().num_val == 1


def test_versions_stay_readable_until_dropped(spark, scratch):
    store = TableStore(spark, scratch, keep=3, compact_share=0)
    store.replace(spark.createDataFrame([(0, 1, 0)], ROWS), _catalog(spark))
    for i in range(1, 6):
        t.merge_log(store, _log(spark, [(i, "big_numbers1", 1, i, i)]))
    assert store.versions() == [4, 5, 6] and store.unused_folders() == []
    assert len(os.listdir(f"{scratch}/data")) == 3
    assert [_values(store, version=v) for v in store.versions()] == [as_multiset([(0, 1, i)]) for i in (3, 4, 5)]
    with pytest.raises(LookupError):
        store.rows(version=2)
    store.roll_back(4)
    assert _values(TableStore(spark, scratch)) == as_multiset([(0, 1, 3)])


def test_two_programs_cannot_add_the_same_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.createDataFrame([(0, 1, 0)], ROWS), _catalog(spark))
    with pytest.raises(VersionConflict):
        store.log.add({}, after=0)


def test_taking_writes_back_repairs_the_stored_tables(spark, scratch):
    start = spark.createDataFrame([(0, 1, 10), (0, 2, None), (0, 3, 30)], ROWS)
    good = _log(spark, [(1, "", 1, 11, 0), (2, "", 1, 99, 90_000), (3, "", 2, 99, 90_000), (4, "", 4, 99, 90_000),
                        (5, "", 3, 99, 90_000), (6, "", 3, 31, 180_000)]).selectExpr("0 AS table_id", "*")
    store = TableStore(spark, scratch)
    store.replace(start, _catalog(spark))
    store.merge(good)
    found = t.revert_writes(store, start, good, "2026-03-02 00:00:00", "2026-03-03 00:00:00")
    assert as_multiset(found.collect()) == as_multiset(
        [(0, 1, "restore", 99, 11), (0, 2, "restore", 99, None), (0, 4, "remove", 99, None)])
    assert _values(store) == as_multiset([(0, 1, 11), (0, 2, None), (0, 3, 31)])


def test_agreement_of_a_table_with_its_copy(spark):
    family = spark.createDataFrame([(1, 1, 5), (2, 1, 5), (1, 2, None), (2, 2, None), (3, 2, 0), (4, 9, 1)], ROWS)
    assert as_multiset(effects.table_agreement(family).collect()) == as_multiset([(1, 2, 2, 2), (1, 3, 1, 0), (2, 3, 1, 0)])


def test_failed_runs_leave_the_earlier_lines(spark, scratch):
    old = spark.createDataFrame([(1, "old")], "table_id int, line string")
    broken = spark.range(4, numPartitions=4).selectExpr(
        "1 AS table_id", "if(id = 3, raise_error('broken off'), 'new') AS line")
    publish_lines(f"{scratch}/published", old)
    text.write_lines_per_table(old, f"{scratch}/plain")
    for write in (lambda: publish_lines(f"{scratch}/published", broken),
                  lambda: text.write_lines_per_table(broken, f"{scratch}/plain", overwrite=True)):
        with pytest.raises(Exception, match="broken off"):
            write()
    assert published_lines(spark, f"{scratch}/published").collect() == [(1, "old")]
    assert text.read_lines_per_table(spark, f"{scratch}/plain").collect() == [(1, "old")]
    assert len(os.listdir(f"{scratch}/published/lines")) == 1
    publish_lines(f"{scratch}/published", old.limit(0))
    assert published_lines(spark, f"{scratch}/published").collect() == []


def test_runs_appear_with_all_their_parts(spark, scratch):
    lines = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "table_id int, line string")
    publish_lines(scratch, lines.filter("table_id = 0"), lines.filter("table_id > 0"))
    assert as_multiset(published_lines(spark, scratch).collect()) == as_multiset(lines.collect())
    broken = lines.selectExpr("table_id", "raise_error('broken off') AS line")
    with pytest.raises(Exception, match="broken off"):
        publish_lines(scratch, lines.limit(1), broken)
    assert published_lines(spark, scratch).count() == 3


@pytest.mark.parametrize("fmt", ["orc", "parquet", "csv"])
def test_keyspace_moves_to_another_format(spark, scratch, fmt):
    store = TableStore(spark, f"{scratch}/store")
    rows = [(0, 1, None), (0, -2, (1 << 63) - 1), (1, 1, -(1 << 63))]
    store.replace(spark.createDataFrame(rows, ROWS), _catalog(spark))
    target = ExternalTables(spark, fmt, {"path": f"{scratch}/moved/{{keyspace}}/{{table}}"})
    for _ in range(2):
        assert as_multiset(t.migrate_keyspace(store, target).collect()) == as_multiset(rows)
    assert as_multiset(target.table("BIG_NUMBERS1").collect()) == as_multiset([r[1:] for r in rows[:2]])
    assert target.table("num_arr2").count() == 0
    with pytest.raises(ValueError, match="names the table"):
        ExternalTables(spark, fmt, {"path": scratch})


def test_three_programs_share_only_the_store(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for job in (["store-tables", "--tables", folder], ["merge-writes", "--log", f"{folder}/num_writes.parquet"],
                ["run-stored", "--out", f"{scratch}/out"]):
        done = subprocess.run([sys.executable, "-m", "kvtally", *job, "--store", f"{scratch}/store", "--master", "local[4]"],
                              cwd=repo, capture_output=True, text=True, timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]
    assert_same_as_sql(text.read_lines_per_table(spark, f"{scratch}/out"), t.RUN_STORED_KEYSPACE_SQL, folder)


def test_large_deltas_move_each_stored_row_once(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", compact_share=100)
    stored = spark.range(300).selectExpr("1 AS table_id", "id DIV 2 AS num_key", "5L AS num_val")  # every row twice
    store.replace(stored, _catalog(spark))
    store.merge(spark.range(100).selectExpr("1 AS table_id", "id AS num_key", "CAST(NULL AS long) AS num_val",
                                            "timestamp_seconds(id) AS written_at", "id AS write_id"))
    rows = store.rows()
    assert _values(store) == as_multiset([(1, k, None) for k in range(100)] + [(1, k, 5) for k in range(100, 150)] * 2)
    assert rows._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    compacted = TableStore(spark, f"{scratch}/store", compact_share=0)
    compacted.merge(spark.createDataFrame([], "table_id int, num_key long, num_val long, written_at timestamp, write_id long"))
    assert _values(compacted) == _values(store, version=2)
