"""The bad writes of the log, collected as a stream so that clients can correct and resend them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally import schema as S
from kvtally.operators.writes import resolve_tables
from kvtally.session import run_dir
from kvtally.sources import tables as src
from kvtally.streaming.upserts import read_write_log_stream, write_log_files


def stream_quarantine(log: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Append the stream's bad writes to ``<root>/bad_writes`` until the log is consumed.

    Returns every bad write once, as received, with its ``reason``.  Progress lies
    in ``<root>/checkpoint``: a later call with the same root goes on after the
    last committed batch, and the file sink lists each batch's files once.
    A write may come again in any later batch, so repeats are dropped on reading
    instead of in a state that would have to remember every id for ever.
    """
    columns = [*S.WRITES_SCHEMA.names, "reason"]
    bad = resolve_tables(log, catalog).where(F.col("reason").isNotNull()).select(*columns)
    path = f"{root}/bad_writes"
    (bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return log.sparkSession.read.schema(bad.schema).parquet(path).dropDuplicates(["write_id"])


def write_quarantine_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    log = read_write_log_stream(spark, *write_log_files(spark, folder))
    return stream_quarantine(log, src.catalog(spark, folder), run_dir(spark, "write_quarantine_stream"))
