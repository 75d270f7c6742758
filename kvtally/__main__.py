"""Command line for the main jobs.

    python -m kvtally run-all   --tables FOLDER --out FOLDER
    python -m kvtally factorials --tables FOLDER --out FOLDER
    python -m kvtally counts     --tables FOLDER --out FOLDER
    python -m kvtally load-dump  --tables FOLDER --keyspace-dir FOLDER [--database NAME]
    python -m kvtally upsert     --tables FOLDER --keyspace-dir FOLDER [--database NAME]
    python -m kvtally store-tables --tables FOLDER --store FOLDER
    python -m kvtally merge-writes --log FILE_OR_FOLDER --store FOLDER
    python -m kvtally run-stored   --store FOLDER --out FOLDER
    python -m kvtally stream     --tables FOLDER --log-dir FOLDER --keyspace-dir FOLDER
                                 [--trigger 30 seconds] [--publish-every N]

``--tables`` is a folder of the stored tables as Parquet (big_numbers,
num_arrays, num_tables, num_writes, dump_lines).  Output folders are replaced.
``--store`` is a lasting store: ``store-tables`` fills it, ``merge-writes`` merges
a write log or any part of one, and ``run-stored`` runs both workloads on the
tables it holds, found by name; each may run in a program of its own.
``stream`` applies the write-log files arriving in ``--log-dir`` to a keyspace
loaded from ``--tables``, publishing the keyed tables every ``--publish-every``
batches; it runs until stopped, and a restart with the same
``--keyspace-dir`` resumes after the last committed batch.
Under ``spark-submit`` the cluster's master and settings are used; ``--master``
sets one for a run outside it.
"""

from __future__ import annotations

import argparse

from kvtally.plans import jobs, store_jobs
from kvtally.session import build_session, run_dir
from kvtally.sources import tables as src
from kvtally.sources.keyspace import Keyspace
from kvtally.sources.store import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kvtally")
    parser.add_argument("job", choices=["run-all", "factorials", "counts", "load-dump", "upsert",
                                        "store-tables", "merge-writes", "run-stored", "stream"])
    parser.add_argument("--tables")
    parser.add_argument("--store")
    parser.add_argument("--log")
    parser.add_argument("--out")
    parser.add_argument("--keyspace-dir")
    parser.add_argument("--database", default="lab2db")
    parser.add_argument("--master")
    parser.add_argument("--log-dir")
    parser.add_argument("--trigger", default="30 seconds")
    parser.add_argument("--publish-every", type=int, default=1)
    args = parser.parse_args(argv)

    stored = args.job in ("store-tables", "merge-writes", "run-stored")
    if stored and not args.store:
        parser.error("--store is required for this job")
    if args.job == "merge-writes" and not args.log:
        parser.error("--log is required for this job")
    if args.job not in ("merge-writes", "run-stored") and not args.tables:
        parser.error("--tables is required for this job")
    if args.job in ("run-all", "factorials", "counts", "run-stored") and not args.out:
        parser.error("--out is required for this job")
    if args.job in ("load-dump", "upsert", "stream") and not args.keyspace_dir:
        parser.error("--keyspace-dir is required for this job")
    if args.job == "stream" and not args.log_dir:
        parser.error("--log-dir is required for this job")

    spark = build_session(args.master, shuffle_partitions=None)
    folder = args.tables
    if stored:
        run_on_store(spark, args)
        return
    if args.job == "stream":
        run_stream(spark, folder, args)
        return

    if args.job == "run-all":
        result = jobs.run_all(src.number_table(spark, folder), src.family_tables(spark, folder),
                              args.out)
    elif args.job == "factorials":
        result = jobs.factorial_job(src.number_table(spark, folder), args.out)
    elif args.job == "counts":
        result = jobs.value_counts_job(src.family_tables(spark, folder), args.out)
    elif args.job == "load-dump":
        ks = Keyspace(spark, args.keyspace_dir, database=args.database)
        result = jobs.load_dump(src.dump_lines(spark, folder), src.catalog(spark, folder), ks,
                                run_dir(spark, "load_dump"))
    else:
        catalog = src.catalog(spark, folder)
        content = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
        ks = jobs.store_keyspace(spark, args.keyspace_dir, catalog, content, args.database)
        result = jobs.upsert_writes_job(ks, src.write_log(spark, folder), catalog,
                                        run_dir(spark, "upsert_writes"))
    print(f"{args.job}: {result.count()} rows")
    spark.stop()


def run_on_store(spark, args: argparse.Namespace) -> None:
    store = TableStore(spark, args.store)
    if args.job == "store-tables":
        content = src.all_tables(src.number_table(spark, args.tables), src.family_tables(spark, args.tables))
        print(f"store-tables: version {store.replace(content, src.catalog(spark, args.tables))}")
    elif args.job == "merge-writes":
        print(f"merge-writes: version {store_jobs.merge_log(store, spark.read.parquet(args.log))}")
    else:
        print(f"run-stored: {store_jobs.run_stored(store, args.out).count()} rows")
    spark.stop()


def run_stream(spark, folder: str, args: argparse.Namespace) -> None:
    from kvtally.streaming import upserts as u

    catalog = src.catalog(spark, folder)
    start = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    ks = Keyspace(spark, f"{args.keyspace_dir}/keyspace", database=args.database)
    paths = u.UpsertStreamPaths(f"{args.keyspace_dir}/stream")
    if not ks.exists():
        ks.reset(catalog)
    # Publish what the earlier runs applied (nothing on a first start) before
    # resuming, so the keyspace is current from the start.
    u.publish_keyed_tables(ks, catalog, start, paths)(-1)
    query = u.start_upsert_stream(
        u.read_write_log_stream(spark, args.log_dir), start, catalog, paths,
        available_now=False, processing_time=args.trigger, track_counts=False,
        on_batch=u.publish_keyed_tables(ks, catalog, start, paths, every=args.publish_every))
    query.awaitTermination()


if __name__ == "__main__":
    main()
