"""Writing keyed tables as an INSERT dump, one statement per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvtally.functions.text import insert_statement


def insert_lines(tables: DataFrame, catalog: DataFrame, keyspace: str) -> DataFrame:
    """``line``: one ``INSERT INTO <keyspace>.<table> (num_key, num_val) VALUES (k, v);``
    per row of ``tables`` (``table_id, num_key, num_val``), named through ``catalog``."""
    names = catalog.select("table_id", "table_name")
    return tables.join(names, "table_id", "inner").select(
        insert_statement(keyspace, F.col("table_name")).alias("line"))


def write_dump(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write statement lines as text files under ``path``."""
    lines.select("line").write.mode("overwrite" if overwrite else "errorifexists").text(path)
