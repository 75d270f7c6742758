"""Reading the stored tables of a keyspace from a folder of Parquet files.

A folder holds one Parquet dataset per table: ``big_numbers`` (the number
table), ``num_arrays`` (all family tables in one dataset, tagged by
``table_id``), ``num_tables`` (the catalog), ``num_writes`` (the client write
log) and ``dump_lines`` (lines of INSERT dump files).  Reads are lazy and
column-pruned: a query that needs ``num_val`` only makes the scan read that
column, and filters on ``table_id`` reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvtally import schema as S


def read_table(spark: SparkSession, folder: str, name: str,
               struct: T.StructType | None = None) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; with ``struct``, select and type its columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if struct is None:
        return df
    cols = []
    for field in struct.fields:
        c = F.col(field.name)
        found = df.schema[field.name].dataType
        if isinstance(field.dataType, T.IntegralType) and not isinstance(found, T.IntegralType):
            raise TypeError(f"{name}.{field.name} holds {found.simpleString()}, not whole numbers")
        if found != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def number_table(spark: SparkSession, folder: str) -> DataFrame:
    """The number table: ``num_key bigint, num_val bigint``."""
    return read_table(spark, folder, "big_numbers", S.KEYED_SCHEMA)


def family_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All family tables in one scan: ``table_id int, num_key bigint, num_val bigint``."""
    return read_table(spark, folder, "num_arrays", S.FAMILY_SCHEMA)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The keyspace catalog, one row per table."""
    return read_table(spark, folder, "num_tables", S.CATALOG_SCHEMA)


def write_log(spark: SparkSession, folder: str) -> DataFrame:
    """The client write log."""
    return read_table(spark, folder, "num_writes", S.WRITES_SCHEMA)


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of INSERT dump files: ``file_name, line_no, line``."""
    return read_table(spark, folder, "dump_lines", S.DUMP_LINES_SCHEMA)


def all_tables(numbers: DataFrame, family: DataFrame) -> DataFrame:
    """The whole keyspace as one DataFrame: the number table as ``table_id`` 0
    followed by the family tables, ``table_id int, num_key bigint, num_val bigint``."""
    tagged = numbers.select(F.lit(S.NUMBER_TABLE_ID).cast("int").alias("table_id"),
                            "num_key", "num_val")
    return tagged.unionByName(family.select("table_id", "num_key", "num_val"))
