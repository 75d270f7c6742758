"""Names, column types and limits of a keyspace of keyed integer tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Default keyspace, number table name and family table prefix, as the dumps
# and the write log spell them.
DEFAULT_KEYSPACE = "lab2db"
NUMBER_TABLE = "big_numbers1"
FAMILY_PREFIX = "num_arr"
FAMILY_SIZE = 100

# table_id 0 is the number table, 1..FAMILY_SIZE the family tables.
NUMBER_TABLE_ID = 0

# Largest n whose factorial is computed; a larger value fails the job, so one
# row cannot tie up a task for minutes.
MAX_FACTORIAL_N = 10_000

KEYED_SCHEMA = T.StructType([
    T.StructField("num_key", T.LongType()),
    T.StructField("num_val", T.LongType()),
])

FAMILY_SCHEMA = T.StructType([
    T.StructField("table_id", T.IntegerType()),
    T.StructField("num_key", T.LongType()),
    T.StructField("num_val", T.LongType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_id", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("keyspace", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value_bits", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

WRITES_SCHEMA = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("num_key", T.LongType()),
    T.StructField("num_val", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def family_table_name(table_id: int) -> str:
    return f"{FAMILY_PREFIX}{table_id}"
