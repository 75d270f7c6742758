"""Keyed tables in any data source that Spark can write and read, found by keyspace and table name."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvtally import schema as S

#: Tables written at the same time: most are small, so a job's fixed cost counts more than its rows.
WRITERS = 16


class ExternalTables:
    """The tables of a keyspace in the data source ``fmt``.

    ``options`` go to the source for every table, with ``{keyspace}`` and ``{table}`` replaced
    by its names: ``{"path": "/exports/{keyspace}/{table}"}`` for files, or
    ``{"keyspace": "{keyspace}", "table": "{table}"}`` for a store with tables of its own.
    """

    def __init__(self, spark: SparkSession, fmt: str, options: dict[str, str], keyspace: str = S.DEFAULT_KEYSPACE):
        if not any("{table}" in value for value in options.values()):
            raise ValueError("no option names the table, so all tables would be stored as one")
        self.spark = spark
        self.fmt = fmt
        self.options = options
        self.keyspace = keyspace

    def _options(self, name: str) -> dict[str, str]:
        return {key: value.replace("{keyspace}", self.keyspace).replace("{table}", name.lower())
                for key, value in self.options.items()}

    def write(self, name: str, rows: DataFrame) -> None:
        """Store ``num_key, num_val`` rows as the whole content of a table."""
        (rows.select(*S.KEYED_SCHEMA.names).write.format(self.fmt).options(**self._options(name))
         .mode("overwrite").save())

    def write_all(self, rows: DataFrame, catalog: DataFrame) -> None:
        """Store ``table_id, num_key, num_val`` rows under the names of ``catalog``, also of tables without rows."""
        tables = catalog.select("table_id", "table_name").collect()
        with ThreadPoolExecutor(WRITERS) as pool:
            list(pool.map(lambda t: self.write(t.table_name, rows.filter(F.col("table_id") == t.table_id)), tables))

    def table(self, name: str) -> DataFrame:
        """One table by name: ``num_key, num_val``."""
        return self.spark.read.format(self.fmt).schema(S.KEYED_SCHEMA).options(**self._options(name)).load()

    def tables(self, catalog: DataFrame) -> DataFrame:
        """All tables of ``catalog``: ``table_id, num_key, num_val``."""
        found = [self.table(t.table_name).select(F.lit(t.table_id).cast("int").alias("table_id"), "num_key", "num_val")
                 for t in catalog.select("table_id", "table_name").collect()]
        return reduce(DataFrame.unionByName, found)
