"""Applying the client write log as a stream of upserts.

The write log is read with Structured Streaming, in micro-batches of any size.
Every batch goes through the batch rules of ``kvtally.operators.writes``:
table names are trimmed and matched without case, writes without a key or to
an unknown table are quarantined, and per key the greatest ``(written_at,
write_id)`` wins, so a late write never overwrites a newer one.

Each batch appends, under the job's folder and tagged with the batch id:

* ``quarantine``: the batch's bad writes;
* ``changes``: the batch's winning write per touched key, with the key's
  previous value when value counts are tracked;
* ``deltas`` (when value counts are tracked): for keys whose value changed,
  ``-1`` for the old value and ``+1`` for the new one, so counts follow
  overwrites.  Only this step looks at earlier state: the previous value of
  each touched key, in the earlier batches and in the starting content.

Progress is recorded in the stream's checkpoint, so a stopped job resumes at
the first batch it did not commit.  A batch that ran but was not committed
runs again with the same input and the same earlier batches, so it appends
only rows that it appended before; readers drop such repeats (last-write-wins
is a maximum, deltas carry their batch id and key), which makes the result
exactly-once without deleting anything.

The keyed tables at any moment are the stored starting content with the
changes applied (:func:`keyed_tables`), and the value counts are the starting
counts plus the deltas (:func:`value_counts_per_table`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kvtally import schema as S
from kvtally.operators import writes
from kvtally.session import shared_dir
from kvtally.sources.keyspace import Keyspace


@dataclass(frozen=True)
class UpsertStreamPaths:
    """Folders of one upsert stream, all under ``root``."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def deltas(self) -> str:
        return f"{self.root}/deltas"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def read_write_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The write log as a streaming DataFrame: Parquet files in ``folder``
    (only those whose names match ``file_glob``, if given), picked up as they
    arrive, at most ``max_files_per_trigger`` per micro-batch."""
    reader = spark.readStream.schema(S.WRITES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_log_files(spark: SparkSession, folder: str) -> tuple[str, str | None]:
    """Where a file stream finds the ``num_writes`` table of ``folder``: a folder and a name pattern.

    A stored table is a folder of part files, or one file, which a stream can
    only reach through the folder above it.  A missing table raises an error, as
    a stream over no files would end without having applied anything.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/num_writes.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no write log at {path}")
    if files.getFileStatus(path).isDirectory():
        return str(path), None
    return folder, "num_writes.parquet"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # a folder no batch has written to yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


CHANGES_SCHEMA = ("table_id INT, num_key BIGINT, num_val BIGINT, written_at TIMESTAMP, "
                  "write_id BIGINT, batch_id BIGINT")
DELTAS_SCHEMA = "table_id INT, num_key BIGINT, num_val BIGINT, delta BIGINT, batch_id BIGINT"
QUARANTINE_SCHEMA = "write_id BIGINT, table_name STRING, reason STRING, batch_id BIGINT"


def changes(spark: SparkSession, paths: UpsertStreamPaths) -> DataFrame:
    """The winning write per key over all batches so far."""
    rows = _read_or_empty(spark, paths.changes, CHANGES_SCHEMA)
    return writes.last_writes(rows.select("table_id", "num_key", "num_val", "written_at",
                                          "write_id"))


def keyed_tables(start: DataFrame, paths: UpsertStreamPaths) -> DataFrame:
    """``table_id, num_key, num_val``: the starting content with all applied writes."""
    return writes.merge_into(start, changes(start.sparkSession, paths))


def starting_counts(start: DataFrame) -> DataFrame:
    """``table_id, num_val, cnt`` of the starting content; computed once per stream."""
    return start.groupBy("table_id", "num_val").agg(F.count(F.lit(1)).alias("cnt"))


def value_counts_per_table(start: DataFrame | None, paths: UpsertStreamPaths,
                           start_counts: DataFrame | None = None) -> DataFrame:
    """``table_id, num_val, cnt``: keys per value after all applied writes.

    The starting counts (``start_counts``, or counted from ``start``) plus the
    deltas of every batch, each batch's deltas counted once; values no key
    holds any more have no row.  With stored starting counts this reads only
    small inputs, whatever the size of the tables.
    """
    counts = start_counts if start_counts is not None else starting_counts(start)
    spark = counts.sparkSession
    base = counts.select("table_id", "num_val", F.col("cnt").alias("delta"))
    deltas = (_read_or_empty(spark, paths.deltas, DELTAS_SCHEMA)
              .dropDuplicates(["batch_id", "table_id", "num_key", "delta"])
              .select("table_id", "num_val", "delta"))
    return (base.unionByName(deltas).groupBy("table_id", "num_val")
            .agg(F.sum("delta").alias("cnt")).where(F.col("cnt") != 0))


def quarantined(spark: SparkSession, paths: UpsertStreamPaths) -> DataFrame:
    """``write_id, table_name, reason``: the bad writes seen so far, once each."""
    rows = _read_or_empty(spark, paths.quarantine, QUARANTINE_SCHEMA)
    return rows.select("write_id", "table_name", "reason").dropDuplicates(["write_id"])


def apply_batch(batch: DataFrame, batch_id: int, start: DataFrame, catalog: DataFrame,
                paths: UpsertStreamPaths, track_counts: bool = True) -> None:
    """Apply one micro-batch of writes (see the module documentation).

    Without ``track_counts`` a batch only appends its quarantine and its
    winning writes, work that grows with the batch alone.  With it, the batch
    also looks up the previous value of every key it touches, in the earlier
    batches and in the starting content, to append the count deltas.
    """
    spark = batch.sparkSession
    # The batch feeds several writes; keep it rather than reading it again.
    # A lost cache block is recomputed from the source files of the batch.
    batch = batch.persist()
    try:
        _apply(spark, batch, batch_id, start, catalog, paths, track_counts)
    finally:
        batch.unpersist()


def _apply(spark: SparkSession, batch: DataFrame, batch_id: int, start: DataFrame,
           catalog: DataFrame, paths: UpsertStreamPaths, track_counts: bool) -> None:
    resolved = writes.resolve_tables(batch, catalog)
    bid = F.lit(batch_id).cast("long").alias("batch_id")
    (writes.quarantine(resolved).select("*", bid)
     .write.mode("append").partitionBy("batch_id").parquet(paths.quarantine))

    incoming = writes.last_writes(writes.good_writes(resolved))
    if not track_counts:
        (incoming.select("table_id", "num_key", "num_val", "written_at", "write_id", bid)
         .write.mode("append").partitionBy("batch_id").parquet(paths.changes))
        return
    # The state before this batch: starting rows rank below every write, and
    # only batches before this one count, so a rerun of the batch sees the same.
    earlier = (_read_or_empty(spark, paths.changes, CHANGES_SCHEMA)
               .where(F.col("batch_id") < batch_id)
               .select("table_id", "num_key", "num_val", "written_at", "write_id",
                       F.lit(1).alias("rank")))
    keys = incoming.select("table_id", "num_key")
    stored = start.join(keys, ["table_id", "num_key"], "left_semi").select(
        "table_id", "num_key", "num_val", F.lit(None).cast("timestamp").alias("written_at"),
        F.lit(None).cast("long").alias("write_id"), F.lit(0).alias("rank"))
    before = (earlier.join(keys, ["table_id", "num_key"], "left_semi").unionByName(stored)
              .groupBy("table_id", "num_key")
              .agg(F.max(F.struct("rank", "written_at", "write_id", "num_val")).alias("old")))
    step = incoming.join(before, ["table_id", "num_key"], "left")
    wins = (F.col("old").isNull() | (F.col("old.rank") == 0)
            | (F.struct("written_at", "write_id")
               > F.struct(F.col("old.written_at"), F.col("old.write_id"))))
    # Looking up the old values reads the stored tables, so they are written beside
    # the new ones and the deltas are made from the written rows.
    (step.where(wins)
     .select("table_id", "num_key", "num_val", "written_at", "write_id", F.col("old").isNotNull().alias("had_old"),
             F.col("old.num_val").alias("old_val"), bid)
     .write.mode("append").partitionBy("batch_id").parquet(paths.changes))

    def delta(value: str, by: int) -> Column:
        return F.struct(F.col(value).alias("num_val"), F.lit(by).cast("long").alias("delta"))

    moves = F.array_compact(F.array(delta("num_val", 1), F.when(F.col("had_old"), delta("old_val", -1))))
    (_read_or_empty(spark, paths.changes, f"{CHANGES_SCHEMA}, had_old BOOLEAN, old_val BIGINT")
     .where(F.col("batch_id") == batch_id).select("table_id", "num_key", F.inline(moves), "batch_id")
     .write.mode("append").partitionBy("batch_id").parquet(paths.deltas))


def publish_keyed_tables(ks: Keyspace, catalog: DataFrame, start: DataFrame,
                         paths: UpsertStreamPaths,
                         every: int = 1) -> Callable[[int], None]:
    """A per-batch step that rewrites the keyspace's tables with the current
    content every ``every`` batches: one partitioned write, then the tables are
    repointed, so readers of the keyspace see whole batches only.  Each publish
    rewrites the tables, so on large tables ``every`` trades freshness for
    cost; :func:`keyed_tables` is always current."""
    def publish(batch_id: int) -> None:
        if (batch_id + 1) % every == 0:
            # The winners feed both sides of the merge; checkpoint them to the
            # shared folder so the changes are aggregated once per publish.
            shared_dir(start.sparkSession)
            winners = changes(start.sparkSession, paths).checkpoint(eager=True)
            ks.replace_content(writes.merge_into(start, winners), catalog)
    return publish


def publish_value_counts(ks: Keyspace, table_name: str, start_counts: DataFrame,
                         paths: UpsertStreamPaths) -> Callable[[int], None]:
    """A per-batch step that stores the current value counts as ``table_name``
    of the keyspace's database; it reads the stored starting counts and the
    deltas only."""
    def publish(batch_id: int) -> None:
        ks.replace_table(table_name, value_counts_per_table(None, paths, start_counts))
    return publish


def start_upsert_stream(log_stream: DataFrame, start: DataFrame, catalog: DataFrame,
                        paths: UpsertStreamPaths, available_now: bool = True,
                        processing_time: str | None = None,
                        track_counts: bool = True,
                        on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start applying ``log_stream`` to the keyed tables whose starting content is
    ``start`` (``table_id, num_key, num_val``).

    With ``available_now`` the stream processes what is there and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.  Starting
    again with the same ``paths`` resumes after the last committed batch.
    ``track_counts`` keeps the value-count deltas current (see
    :func:`apply_batch`); a stream started without it must keep going without.
    ``on_batch`` runs after each applied batch, for example a publish step.
    """
    def each_batch(df: DataFrame, batch_id: int) -> None:
        apply_batch(df, batch_id, start, catalog, paths, track_counts)
        if on_batch is not None:
            on_batch(batch_id)

    writer = (log_stream.writeStream
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(each_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"upsert stream failed: {err}")


def stream_load_writes(spark: SparkSession, folder: str, root: str,
                       log_folder: str | None = None, log_glob: str | None = None,
                       max_files_per_trigger: int | None = None,
                       track_counts: bool = False,
                       on_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Stream the write log into the keyed tables stored in ``folder`` until the
    log is consumed; returns the resulting keyed tables.

    The log is the ``num_writes`` table of ``folder`` unless ``log_folder`` (and
    ``log_glob``) name other files.  Progress lives under ``root``: calling
    again with the same ``root`` resumes where the last call stopped.
    """
    from kvtally.sources import tables as src

    start = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    paths = UpsertStreamPaths(root)
    if log_folder is None:
        log_folder, log_glob = write_log_files(spark, folder)
    log = read_write_log_stream(spark, log_folder, log_glob, max_files_per_trigger)
    _run_to_end(start_upsert_stream(log, start, src.catalog(spark, folder), paths,
                                    track_counts=track_counts, on_batch=on_batch))
    return keyed_tables(start, paths)


def _run_location(spark: SparkSession, job: str) -> tuple[str, str]:
    from kvtally.schema import DEFAULT_KEYSPACE
    from kvtally.session import run_dir

    location = run_dir(spark, job)
    return location, f"{DEFAULT_KEYSPACE}_{location.rsplit('/', 1)[-1][:12]}"


def stream_load_writes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into a keyspace holding the stored tables, publishing the
    keyed tables after each batch; returns the published tables."""
    from kvtally.sources import tables as src

    location, db = _run_location(spark, "stream_load_writes")
    catalog = src.catalog(spark, folder)
    start = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    ks = Keyspace(spark, f"{location}/keyspace", database=db)
    ks.reset(catalog)
    ks.replace_content(start, catalog)
    paths = UpsertStreamPaths(f"{location}/stream")
    stream_load_writes(spark, folder, paths.root,
                       on_batch=publish_keyed_tables(ks, catalog, start, paths))
    return ks.content()


def stream_value_counts_per_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log with value counts tracked, publishing the counts after
    each batch as a table; returns the published counts."""
    from kvtally.sources import tables as src

    location, db = _run_location(spark, "stream_value_counts_per_table")
    ks = Keyspace(spark, f"{location}/keyspace", database=db)
    ks.create()
    start = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    ks.replace_table("starting_counts", starting_counts(start))
    paths = UpsertStreamPaths(f"{location}/stream")
    publish = publish_value_counts(ks, "value_counts", ks.table("starting_counts"), paths)
    publish(-1)   # the counts before any write, in case the log is empty
    stream_load_writes(spark, folder, paths.root, track_counts=True, on_batch=publish)
    return ks.table("value_counts")


def _expected_sql() -> tuple[str, str]:
    from kvtally.plans.jobs import UPSERT_WRITES_SQL

    counts = f"""
SELECT table_id, num_val, count(*) AS cnt FROM ({UPSERT_WRITES_SQL}) GROUP BY table_id, num_val
"""
    return UPSERT_WRITES_SQL, counts


# DuckDB statements of the final results: the batch upsert of the whole log,
# and the keys per value of its tables.
STREAM_LOAD_WRITES_SQL, STREAM_VALUE_COUNTS_PER_TABLE_SQL = _expected_sql()
