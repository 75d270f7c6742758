"""The upsert stream: restarts, replayed batches and late writes."""

import datetime as dt

import pytest

from kvtally.operators import writes
from kvtally.streaming import upserts as u
from tests.conftest import as_multiset

WRITES = ("write_id bigint, table_name string, num_key bigint, num_val bigint, "
          "written_at timestamp, arrived_at timestamp")


def _t(minute):
    return dt.datetime(2026, 3, 1, 0, minute)


# Three files of writes in arrival order; the second holds a late, older write
# to key 1 and a replay of write 2; the third a write to an unknown table.
BATCHES = [
    [(1, "num_arr1", 1, 10, _t(5), _t(5)), (2, "big_numbers1", 7, 3, _t(6), _t(6))],
    [(3, "num_arr1", 1, 11, _t(1), _t(7)), (2, "big_numbers1", 7, 3, _t(6), _t(8)),
     (4, "NUM_ARR1 ", 2, 4, _t(8), _t(8))],
    [(5, "num_arr9", 1, 1, _t(9), _t(9)), (6, "num_arr1", 2, None, _t(9), _t(9))],
]


def _setup(spark, scratch):
    start = spark.createDataFrame([(0, 7, 1), (1, 1, 4), (1, 2, 4), (1, 3, 4)],
                                  "table_id int, num_key bigint, num_val bigint")
    catalog = spark.createDataFrame([(0, "big_numbers1"), (1, "num_arr1")],
                                    "table_id int, table_name string")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, WRITES).coalesce(1).write.parquet(f"{scratch}/log/part{i}")
    return start, catalog


def _expected(spark, start, catalog):
    log = spark.createDataFrame([r for rows in BATCHES for r in rows], WRITES)
    return writes.upsert_writes(start, log, catalog)


def test_stream_equals_batch_upsert_across_restarts(spark, scratch):
    start, catalog = _setup(spark, scratch)
    paths = u.UpsertStreamPaths(f"{scratch}/stream")
    log_dir = f"{scratch}/arriving"

    def arrive(i):
        spark.read.parquet(f"{scratch}/log/part{i}").write.mode("append").parquet(log_dir)

    # Two files arrive, the stream runs and stops; the third arrives and the
    # stream resumes from its checkpoint, one file per micro-batch.
    arrive(0)
    arrive(1)
    log = u.read_write_log_stream(spark, log_dir, max_files_per_trigger=1)
    u.start_upsert_stream(log, start, catalog, paths).awaitTermination()
    arrive(2)
    log = u.read_write_log_stream(spark, log_dir, max_files_per_trigger=1)
    u.start_upsert_stream(log, start, catalog, paths).awaitTermination()
    assert spark.read.parquet(paths.changes).select("batch_id").distinct().count() == 3

    want = _expected(spark, start, catalog).collect()
    assert as_multiset(u.keyed_tables(start, paths).collect()) == as_multiset(want)
    counts = u.value_counts_per_table(start, paths).collect()
    assert as_multiset(counts) == as_multiset([(0, 3, 1), (1, 10, 1), (1, None, 1), (1, 4, 1)])
    assert [(r.write_id, r.reason) for r in u.quarantined(spark, paths).collect()] == [
        (5, "unknown_table")]
    light = u.UpsertStreamPaths(f"{scratch}/light")
    log = spark.readStream.schema(WRITES).parquet(f"{scratch}/log/part*")
    u.start_upsert_stream(log, start, catalog, light, track_counts=False).awaitTermination()
    assert as_multiset(u.keyed_tables(start, light).collect()) == as_multiset(want)


def test_replayed_batch_changes_nothing(spark, scratch):
    start, catalog = _setup(spark, scratch)
    paths = u.UpsertStreamPaths(f"{scratch}/replay")
    batches = [spark.createDataFrame(rows, WRITES) for rows in BATCHES]
    u.apply_batch(batches[0], 0, start, catalog, paths)
    u.apply_batch(batches[1], 1, start, catalog, paths)
    u.apply_batch(batches[1], 1, start, catalog, paths)   # the batch runs again
    u.apply_batch(batches[2], 2, start, catalog, paths)
    want = _expected(spark, start, catalog).collect()
    assert as_multiset(u.keyed_tables(start, paths).collect()) == as_multiset(want)
    counts = u.value_counts_per_table(start, paths)
    assert sorted(r.cnt for r in counts.collect()) == [1, 1, 1, 1]


def test_a_batch_looks_up_old_values_once(spark, scratch):
    start, catalog = _setup(spark, scratch)
    read = spark.sparkContext.accumulator(0)

    def seen(rows):
        for row in rows:
            read.add(1)
            yield row

    counted = spark.createDataFrame(start.rdd.mapPartitions(seen), start.schema)
    paths = u.UpsertStreamPaths(f"{scratch}/once")
    u.apply_batch(spark.createDataFrame(BATCHES[0], WRITES), 0, counted, catalog, paths)
    assert read.value == start.count()
    deltas = spark.read.parquet(paths.deltas).select("table_id", "num_key", "num_val", "delta")
    assert as_multiset(deltas.collect()) == as_multiset([(1, 1, 10, 1), (1, 1, 4, -1), (0, 7, 3, 1), (0, 7, 1, -1)])


def test_a_batch_without_good_writes_changes_no_counts(spark, scratch):
    start, catalog = _setup(spark, scratch)
    paths = u.UpsertStreamPaths(f"{scratch}/bad")
    u.apply_batch(spark.createDataFrame(BATCHES[2][:1], WRITES), 0, start, catalog, paths)
    assert as_multiset(u.value_counts_per_table(start, paths).collect()) == as_multiset([(0, 1, 1), (1, 4, 3)])


def test_publish_steps_store_current_tables_and_counts(spark, scratch):
    from kvtally.sources.keyspace import Keyspace

    start, catalog = _setup(spark, scratch)
    ks = Keyspace(spark, f"{scratch}/ks", database="stream_publish_ks")
    ks.reset(catalog)
    ks.replace_content(start, catalog)
    ks.replace_table("starting_counts", u.starting_counts(start))
    paths = u.UpsertStreamPaths(f"{scratch}/published")
    keyed = u.publish_keyed_tables(ks, catalog, start, paths)
    counts = u.publish_value_counts(ks, "value_counts", ks.table("starting_counts"), paths)

    def both(batch_id):
        keyed(batch_id)
        counts(batch_id)

    log = spark.readStream.schema(WRITES).parquet(f"{scratch}/log/part*")
    u.start_upsert_stream(log, start, catalog, paths, on_batch=both).awaitTermination()
    want = _expected(spark, start, catalog).collect()
    assert as_multiset(ks.content().collect()) == as_multiset(want)
    assert as_multiset(ks.table("num_arr1").collect()) == as_multiset(
        [(k, v) for t, k, v in want if t == 1])
    assert as_multiset(ks.table("value_counts").collect()) == as_multiset(
        [(0, 3, 1), (1, 10, 1), (1, None, 1), (1, 4, 1)])


@pytest.mark.parametrize("as_folder", [True, False])
def test_the_stored_write_log_is_read_whole(spark, scratch, as_folder):
    start, catalog = _setup(spark, scratch)
    folder = f"{scratch}/tables"
    start.where("table_id = 0").drop("table_id").write.parquet(f"{folder}/big_numbers.parquet")
    start.where("table_id > 0").write.parquet(f"{folder}/num_arrays.parquet")
    spark.createDataFrame([(0, "big_numbers1", "lab2db", "numbers", 7, _t(0)), (1, "num_arr1", "lab2db", "array", 4, _t(0))],
                          "table_id int, table_name string, keyspace string, kind string, value_bits int, "
                          "created_at timestamp").write.parquet(f"{folder}/num_tables.parquet")
    with pytest.raises(FileNotFoundError):
        u.stream_load_writes(spark, folder, f"{scratch}/none")
    log = spark.createDataFrame([r for rows in BATCHES for r in rows], WRITES)
    if as_folder:
        log.repartition(3).write.parquet(f"{folder}/num_writes.parquet")
    else:
        log.toPandas().astype({"num_val": "Int64"}).to_parquet(
            f"{folder}/num_writes.parquet", coerce_timestamps="us")
    got = u.stream_load_writes(spark, folder, f"{scratch}/stream").select("table_id", "num_key", "num_val")
    want = _expected(spark, start, catalog).select("table_id", "num_key", "num_val")
    assert as_multiset(got.collect()) == as_multiset(want.collect())
