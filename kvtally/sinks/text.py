"""Writing results as text lines and reading them back.

``write_lines`` writes one line per row into a folder; ``write_lines_per_table``
writes each table's lines into its own folder ``table_id=<i>`` under one root,
in a single job.  Writing into an existing folder fails unless ``overwrite``
is set; an overwrite replaces the whole folder or root, so folders of tables
that are no longer present do not survive it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally.session import shared_dir


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def _ready(lines: DataFrame, overwrite: bool) -> DataFrame:
    """Lines that no longer depend on a computation, if earlier output goes for them.

    Spark deletes the old files before it writes the new ones, so anything that can
    fail has to be over by then.
    """
    if not overwrite:
        return lines
    shared_dir(lines.sparkSession)
    return lines.checkpoint()


def write_lines(lines: DataFrame, path: str, overwrite: bool = False,
                single_file: bool = False) -> None:
    """Write the ``line`` column as text files under ``path``.

    ``single_file`` gathers the lines into one file with a shuffle into one
    partition, so the stages before it keep their parallelism.
    """
    out = _ready(lines.select("line"), overwrite)
    if single_file:
        out = out.repartition(1)
    out.write.mode(_mode(overwrite)).text(path)


def write_lines_per_table(lines: DataFrame, root: str, overwrite: bool = False) -> None:
    """Write ``table_id, line`` rows as text, one folder ``table_id=<i>`` per table.

    Overwriting uses static partition overwrite: the whole root is replaced.
    Rows are rebalanced by ``table_id`` first: adaptive execution gives each
    task the rows of one table, splitting a large table over several tasks and
    merging small ones, so a folder holds a few files, not one per task.
    """
    out = _ready(lines.select("table_id", "line"), overwrite).hint("rebalance", "table_id")
    (out.write.mode(_mode(overwrite)).option("partitionOverwriteMode", "static")
     .partitionBy("table_id").text(root))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The ``line`` column of every text file under ``path``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_lines_per_table(spark: SparkSession, root: str) -> DataFrame:
    """``table_id int, line`` from a root written by :func:`write_lines_per_table`; no rows if no table had any."""
    df = spark.read.text(root)
    if "table_id" not in df.columns:
        return spark.createDataFrame([], "table_id int, line string")
    return df.select(F.col("table_id").cast("int").alias("table_id"),
                     F.col("value").alias("line"))
