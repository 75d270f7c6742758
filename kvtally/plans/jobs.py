"""Jobs that store or publish results: text output, keyed tables, dumps.

Each job is a function of DataFrames and target locations that performs its
writes and returns what it wrote, read back lazily.  Below each job is a
query of ``(spark, folder)`` that runs it on the tables stored in ``folder``,
writing under a fresh folder of the session's shared folder
(``spark.checkpoint.dir``).

Small results that many writes depend on (the factorial table, the winning
writes) are checkpointed to the shared folder first: that cuts their lineage,
so a lost executor recomputes from the checkpoint rather than from the scan,
and a failing factorial stops the job before any output is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvtally import schema as S
from kvtally.functions.text import count_line, factorial_line
from kvtally.operators import family as fam
from kvtally.operators import values, writes
from kvtally.session import run_dir, setting, shared_dir
from kvtally.sinks import dump as dump_sink
from kvtally.sinks import text
from kvtally.sinks.publish import publish_lines, published_lines
from kvtally.sources import dump as dump_src
from kvtally.sources import tables as src
from kvtally.sources.keyspace import Keyspace, scan_table
from kvtally.plans import queries as q


def _staged(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# --- text output ------------------------------------------------------------

def write_factorial_lines(factorials: DataFrame, path: str, overwrite: bool = False,
                          single_file: bool = False) -> DataFrame:
    """Write ``(n,(n,f))`` lines of a factorial table; returns the lines read back."""
    text.write_lines(factorials.select(factorial_line().alias("line")), path,
                     overwrite=overwrite, single_file=single_file)
    return text.read_lines(factorials.sparkSession, path)


def write_count_lines_per_table(counts: DataFrame, root: str,
                                overwrite: bool = False) -> DataFrame:
    """Write ``(v,c)`` lines of per-table counts, one folder per table; read back."""
    lines = counts.select("table_id", count_line().alias("line"))
    text.write_lines_per_table(lines, root, overwrite=overwrite)
    return text.read_lines_per_table(counts.sparkSession, root)


def factorial_job(numbers: DataFrame, out: str) -> DataFrame:
    """Factorial lines of the number table's distinct values into ``out``,
    replacing earlier output.  A value above the factorial limit fails the job
    before anything is written."""
    facts = _staged(values.factorial_table(numbers))
    return write_factorial_lines(facts, out, overwrite=True)


def value_counts_job(family: DataFrame, root: str) -> DataFrame:
    """Per-table value-count lines, one folder per table with rows, replacing
    earlier output: all 100 tables in one scan and one aggregation."""
    return write_count_lines_per_table(fam.value_counts_per_table(family), root,
                                       overwrite=True)


def run_lines(numbers: DataFrame, family: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``table_id, line`` of each workload: factorial lines under 0, count lines under each family table.

    The factorials are computed at once, so a value above the limit fails here, before anything is written.
    """
    facts = _staged(values.factorial_table(numbers))
    counts = fam.value_counts_per_table(family)
    return (facts.select(F.lit(S.NUMBER_TABLE_ID).alias("table_id"), factorial_line().alias("line")),
            counts.select("table_id", count_line().alias("line")))


def run_all(numbers: DataFrame, family: DataFrame, root: str) -> DataFrame:
    """Both workloads from stored tables to text, in one write job.

    Factorial lines go to the folder ``table_id=0`` and count lines to
    ``table_id=<i>`` of each family table with rows.  The root is replaced as a
    whole, so no earlier output survives, not even folders of tables that have
    since become empty.  Returns ``table_id, line`` read back.
    """
    facts, counts = run_lines(numbers, family)
    text.write_lines_per_table(facts.unionByName(counts), root, overwrite=True)
    return text.read_lines_per_table(numbers.sparkSession, root)


def publish_run(numbers: DataFrame, family: DataFrame, root: str) -> DataFrame:
    """Both workloads as a run that readers of ``root`` see whole or not at all.

    A run that fails leaves the earlier one readable.  Returns ``table_id, line`` read back.
    """
    publish_lines(root, *run_lines(numbers, family))
    return published_lines(numbers.sparkSession, root)


def factorial_job_query(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "factorial_job")
    return factorial_job(src.number_table(spark, folder), out)


def value_counts_job_query(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "value_counts_job")
    return value_counts_job(src.family_tables(spark, folder), out)


def run_all_query(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "run_all")
    return run_all(src.number_table(spark, folder), src.family_tables(spark, folder), out)


def write_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The factorial table written as lines into a new folder."""
    out = run_dir(spark, "write_text")
    facts = values.factorial_table(src.number_table(spark, folder))
    return write_factorial_lines(facts, out, overwrite=False)


def write_text_per_table_query(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "write_text_per_table")
    counts = fam.value_counts_per_table(src.family_tables(spark, folder))
    return write_count_lines_per_table(counts, out, overwrite=False)


def replace_output(counts: DataFrame, root: str, keep_tables: list[int]) -> DataFrame:
    """Write every table's count lines, then overwrite the same root with the
    lines of ``keep_tables`` only; returns what the root holds afterwards."""
    write_count_lines_per_table(counts, root, overwrite=False)
    kept = counts.where(F.col("table_id").isin(keep_tables))
    return write_count_lines_per_table(kept, root, overwrite=True)


def replace_output_query(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "replace_output")
    counts = fam.value_counts_per_table(src.family_tables(spark, folder))
    return replace_output(counts, out, list(range(1, 11)))


# --- keyed tables -----------------------------------------------------------

def store_keyspace(spark: SparkSession, location: str, catalog: DataFrame,
                   content: DataFrame, database: str | None = None,
                   name: str = S.DEFAULT_KEYSPACE) -> Keyspace:
    """A fresh keyspace at ``location`` holding ``content`` (``table_id, num_key, num_val``)."""
    ks = Keyspace(spark, location, name=name, database=database)
    ks.reset(catalog)
    ks.replace_content(content, catalog)
    return ks


def _run_keyspace(spark: SparkSession, job: str) -> tuple[str, str]:
    location = run_dir(spark, job)
    return location, f"{S.DEFAULT_KEYSPACE}_{location.rsplit('/', 1)[-1][:12]}"


def scan_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store the number table as ``big_numbers1`` and scan it back by name."""
    location, db = _run_keyspace(spark, "scan_table")
    catalog = src.catalog(spark, folder)
    ks = Keyspace(spark, location, database=db)
    ks.reset(catalog.where(F.col("table_id") == S.NUMBER_TABLE_ID))
    ks.insert(S.NUMBER_TABLE, src.number_table(spark, folder))
    return scan_table(spark, f"`{db}`.`{S.NUMBER_TABLE}`")


def scan_table_family_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store each family table under its name and read them all back in one scan."""
    location, db = _run_keyspace(spark, "scan_table_family")
    catalog = src.catalog(spark, folder).where(F.col("kind") == "array")
    ks = store_keyspace(spark, location, catalog, src.family_tables(spark, folder), db)
    return ks.content()


def reset_tables(ks: Keyspace, catalog: DataFrame, numbers: DataFrame) -> DataFrame:
    """Drop and recreate the keyspace's typed tables, then load the number table."""
    ks.reset(catalog)
    content = numbers.select(F.lit(S.NUMBER_TABLE_ID).cast("int").alias("table_id"),
                             "num_key", "num_val")
    ks.replace_content(content, catalog)
    return ks.table(S.NUMBER_TABLE)


def reset_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Reset and load the number table twice; one copy remains."""
    location, db = _run_keyspace(spark, "reset_tables")
    ks = Keyspace(spark, location, database=db)
    catalog = src.catalog(spark, folder)
    numbers = src.number_table(spark, folder)
    reset_tables(ks, catalog, numbers)
    return reset_tables(ks, catalog, numbers)


# --- dumps ------------------------------------------------------------------

def parse_dump_staged(lines: DataFrame, work: str) -> DataFrame:
    """Parse numbered dump lines once into the table ``<work>/statements``
    (partitioned by status) and return it; later steps read that table instead
    of parsing again."""
    path = f"{work}/statements"
    tasks = lines.count() // dump_src.TASK_LINES + 1
    # A task keeps a file open per status, so that it need not sort its statements by status.
    with setting(lines.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(len(dump_src.STATUSES))):
        dump_src.parse_dump(lines, tasks=tasks).write.mode("errorifexists").partitionBy("status").parquet(path)
    return lines.sparkSession.read.parquet(path)


def read_insert_dump(lines: DataFrame, work: str) -> DataFrame:
    """Rows of the well-formed INSERTs of numbered dump lines.

    The quarantined statements, with file name, first line and reason, are
    written as the table ``<work>/quarantine``.
    """
    parsed = parse_dump_staged(lines, work)
    dump_src.quarantined(parsed).write.mode("errorifexists").parquet(f"{work}/quarantine")
    return dump_src.insert_rows(parsed)


def read_insert_dump_query(spark: SparkSession, folder: str) -> DataFrame:
    return read_insert_dump(src.dump_lines(spark, folder), run_dir(spark, "read_insert_dump"))


def dump_winners(rows: DataFrame, catalog: DataFrame, keyspace: str) -> DataFrame:
    """``table_id, num_key, num_val``: per table and key, the INSERT latest in
    file order (file name, then statement number).  Rows of other keyspaces or
    unknown tables are left out (see :func:`dump_rejects`)."""
    names = catalog.select(
        F.lower("table_name").alias("table_name"), "table_id")
    known = rows.where(F.col("keyspace") == keyspace.lower()).join(names, "table_name", "inner")
    # Numbers instead of file names: a maximum of numbers is kept in a hash table, one of texts needs a sort.
    files = rows.select("file_name").distinct().select(
        "file_name", F.row_number().over(Window.orderBy("file_name")).cast("long").alias("file"))
    place = F.shiftleft("file", 40) + F.col("stmt")
    return (known.join(F.broadcast(files), "file_name").groupBy("table_id", "num_key")
            .agg(F.max_by("num_val", place).alias("num_val")))


def dump_rejects(rows: DataFrame, catalog: DataFrame, keyspace: str) -> DataFrame:
    """Well-formed INSERTs that name another keyspace or a table not in the catalog."""
    names = catalog.select(F.lower("table_name").alias("table_name"))
    other = rows.where(F.col("keyspace") != keyspace.lower())
    unknown = rows.where(F.col("keyspace") == keyspace.lower()).join(
        names, "table_name", "left_anti")
    return (other.unionByName(unknown)
            .select("file_name", "line_no", F.lit("unknown_table").alias("reason"),
                    F.concat_ws(".", "keyspace", "table_name").alias("text")))


def load_dump(lines: DataFrame, catalog: DataFrame, ks: Keyspace,
              work: str) -> DataFrame:
    """Validate dump statements, recreate the keyspace and load the rows.

    Malformed INSERTs and INSERTs into unknown tables are written to
    ``<work>/quarantine`` with file name and first line; the keyspace is reset
    and loaded with the last statement per table and key.  Returns the loaded
    content, ``table_id, num_key, num_val``.
    """
    parsed = parse_dump_staged(lines, work)
    good = parsed.where(F.col("status") == dump_src.STATUS_ROW)
    (dump_src.quarantined(parsed).unionByName(dump_rejects(good, catalog, ks.name))
     .write.mode("errorifexists").parquet(f"{work}/quarantine"))
    ks.reset(catalog)
    ks.replace_content(dump_winners(good, catalog, ks.name), catalog)
    return ks.content()


def load_dump_query(spark: SparkSession, folder: str) -> DataFrame:
    location, db = _run_keyspace(spark, "load_dump")
    ks = Keyspace(spark, f"{location}/keyspace", database=db)
    return load_dump(src.dump_lines(spark, folder), src.catalog(spark, folder), ks,
                     f"{location}/work")


def dump_quarantine(lines: DataFrame, catalog: DataFrame, keyspace: str,
                    work: str) -> DataFrame:
    """``file_name, line_no, reason``: every statement a load of the dump would
    reject, at its first line: INSERTs that are malformed, unterminated, too
    long or out of range, other non-DDL statements, and well-formed INSERTs
    into another keyspace or a table the catalog does not list.

    The statements are parsed once into a table under ``work``.
    """
    parsed = parse_dump_staged(lines, work)
    good = parsed.where(F.col("status") == dump_src.STATUS_ROW)
    return (dump_src.quarantined(parsed).unionByName(dump_rejects(good, catalog, keyspace))
            .select("file_name", "line_no", "reason"))


def dump_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    return dump_quarantine(src.dump_lines(spark, folder), src.catalog(spark, folder),
                           S.DEFAULT_KEYSPACE, run_dir(spark, "dump_quarantine"))


def load_and_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump files into fresh keyed tables, then run both workloads on them."""
    location, db = _run_keyspace(spark, "load_and_run")
    ks = Keyspace(spark, f"{location}/keyspace", database=db)
    content = load_dump(src.dump_lines(spark, folder), src.catalog(spark, folder), ks,
                        f"{location}/work")
    numbers = content.where(F.col("table_id") == S.NUMBER_TABLE_ID)
    family = content.where(F.col("table_id") != S.NUMBER_TABLE_ID)
    return run_all(numbers, family, f"{location}/output")


def write_insert_dump(tables: DataFrame, catalog: DataFrame, keyspace: str,
                      path: str) -> DataFrame:
    """Export ``tables`` as INSERT statement lines under ``path``; returns the lines read back."""
    dump_sink.write_dump(dump_sink.insert_lines(tables, catalog, keyspace), path)
    return text.read_lines(tables.sparkSession, path)


def write_insert_dump_query(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "write_insert_dump")
    tables = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    return write_insert_dump(tables, src.catalog(spark, folder), S.DEFAULT_KEYSPACE, out)


def table_checksums(content: DataFrame) -> DataFrame:
    """``table_id, rows, checksum`` of keyed content: per table, the row count
    and the sum of a 64-bit hash of each ``(num_key, num_val)``, summed as a
    decimal so it cannot overflow.  Equal content gives equal checksums in any
    row order; one map-side aggregate, no shuffle of the rows."""
    row_hash = F.xxhash64("num_key", F.coalesce(F.col("num_val").cast("string"), F.lit("null")))
    return content.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"))


def copy_keyspace(source: Keyspace, catalog: DataFrame, target: Keyspace,
                  work: str) -> DataFrame:
    """Copy a keyspace through an INSERT dump and check the copy.

    The source content is exported as a dump under ``<work>/dump``, read back
    as numbered lines, and loaded into the reset target keyspace.  Raises if
    any table's row count or checksum differs between source and copy.
    Returns the target's content.
    """
    spark = source.spark
    dump_path = f"{work}/dump"
    dump_sink.write_dump(dump_sink.insert_lines(source.content(), catalog, target.name),
                         dump_path)
    # Number the dump's lines once; the statement parse reads them twice.
    dump_src.read_text_lines(spark, dump_path).write.mode("errorifexists").parquet(
        f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    copied = load_dump(lines, catalog, target, f"{work}/load")
    # One row per table on each side: small enough to compare on the driver.
    before = {r.table_id: (r.rows, r.checksum) for r in table_checksums(source.content()).collect()}
    after = {r.table_id: (r.rows, r.checksum) for r in table_checksums(copied).collect()}
    differ = sorted(t for t in before.keys() | after.keys() if before.get(t) != after.get(t))
    if differ:
        raise RuntimeError(f"copy differs from the source in tables {differ}")
    return copied


def copy_keyspace_query(spark: SparkSession, folder: str) -> DataFrame:
    location, db = _run_keyspace(spark, "copy_keyspace")
    catalog = src.catalog(spark, folder)
    content = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    source = store_keyspace(spark, f"{location}/source", catalog, content, f"{db}_src")
    target = Keyspace(spark, f"{location}/target", database=f"{db}_dst")
    return copy_keyspace(source, catalog, target, f"{location}/work")


# --- the write log ----------------------------------------------------------

def load_keyed_job(writes_log: DataFrame, catalog: DataFrame, ks: Keyspace,
                   work: str) -> DataFrame:
    """Load the write log into fresh keyed tables, last write per key; bad
    writes go to ``<work>/quarantine``.  Returns ``table_id, num_key, num_val,
    written_at`` of the loaded keys."""
    resolved = writes.resolve_tables(writes_log, catalog)
    writes.quarantine(resolved).write.mode("errorifexists").parquet(f"{work}/quarantine")
    winners_path = f"{work}/winners"
    writes.last_writes(writes.good_writes(resolved)).write.mode("errorifexists").parquet(
        winners_path)
    winners = ks.spark.read.parquet(winners_path)
    ks.reset(catalog)
    ks.replace_content(winners, catalog)
    return winners.select("table_id", "num_key", "num_val", "written_at")


def load_keyed_query(spark: SparkSession, folder: str) -> DataFrame:
    location, db = _run_keyspace(spark, "load_keyed")
    ks = Keyspace(spark, f"{location}/keyspace", database=db)
    return load_keyed_job(src.write_log(spark, folder), src.catalog(spark, folder), ks,
                          f"{location}/work")


def validate_writes_job(writes_log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Write the quarantine of the write log as a table; returns it read back."""
    writes.validate_writes(writes_log, catalog).write.mode("errorifexists").parquet(out)
    return writes_log.sparkSession.read.parquet(out)


def validate_writes_query(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "validate_writes")
    return validate_writes_job(src.write_log(spark, folder), src.catalog(spark, folder), out)


def upsert_writes_job(ks: Keyspace, writes_log: DataFrame, catalog: DataFrame,
                      work: str) -> DataFrame:
    """Merge the write log into the keyspace: last write per key wins, stored
    rows lose to any write, bad writes go to ``<work>/quarantine``.  The merged
    content replaces the old one; returns it read back.  Applying the same log
    again changes nothing."""
    resolved = writes.resolve_tables(writes_log, catalog)
    writes.quarantine(resolved).write.mode("errorifexists").parquet(f"{work}/quarantine")
    # The winners feed both sides of the merge (the keys to drop and the rows to
    # add); writing them once keeps the log, the largest input, to one scan.
    winners_path = f"{work}/winners"
    writes.last_writes(writes.good_writes(resolved)).write.mode("errorifexists").parquet(
        winners_path)
    winners = ks.spark.read.parquet(winners_path)
    ks.replace_content(writes.merge_into(ks.content(), winners), catalog)
    return ks.content()


def upsert_writes_query(spark: SparkSession, folder: str) -> DataFrame:
    location, db = _run_keyspace(spark, "upsert_writes")
    catalog = src.catalog(spark, folder)
    content = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    ks = store_keyspace(spark, f"{location}/keyspace", catalog, content, db)
    return upsert_writes_job(ks, src.write_log(spark, folder), catalog, f"{location}/work")


FACTORIAL_TABLE = "factorials"


def refreshed_factorials(stored_facts: DataFrame, numbers: DataFrame) -> DataFrame:
    """The factorial table of ``numbers``, reusing the factorials in
    ``stored_facts`` and computing only values not present there.  Values no
    longer held by any key drop out."""
    wanted = numbers.select("num_val").distinct()
    known = stored_facts.select("num_val", "factorial", F.lit(True).alias("known"))
    matched = wanted.join(known, wanted["num_val"].eqNullSafe(known["num_val"]), "left").select(
        wanted["num_val"], known["factorial"], known["known"])
    reused = matched.where(F.col("known")).select("num_val", "factorial")
    fresh = values.factorials_of(matched.where(F.col("known").isNull()).select("num_val"))
    return reused.unionByName(fresh)


def refresh_factorial_table(ks: Keyspace, writes_log: DataFrame, catalog: DataFrame,
                            work: str) -> DataFrame:
    """Bring the stored factorial table of ``ks`` up to date after the writes.

    ``ks`` holds the number table and its factorial table (``factorials``).
    The winning writes to the number table are merged into it (the merged
    table replaces the stored one, all other tables keep their rows), then the factorial table is refreshed from
    the merged values and replaces the stored one.  Writes to other tables do
    not matter here; bad writes go to ``<work>/quarantine``.  Returns the
    refreshed factorial table.
    """
    resolved = writes.resolve_tables(writes_log, catalog)
    writes.quarantine(resolved).write.mode("errorifexists").parquet(f"{work}/quarantine")
    winners_path = f"{work}/winners"
    (writes.last_writes(writes.good_writes(resolved))
     .where(F.col("table_id") == S.NUMBER_TABLE_ID)
     .write.mode("errorifexists").parquet(winners_path))
    winners = ks.spark.read.parquet(winners_path)
    # the content of all tables is replaced together, so the family is carried over
    stored = catalog.where(F.lower("table_name").isin(ks.table_names()))
    ks.replace_content(writes.merge_into(ks.content(), winners), stored)
    refreshed = refreshed_factorials(ks.table(FACTORIAL_TABLE), ks.table(S.NUMBER_TABLE))
    ks.replace_table(FACTORIAL_TABLE, refreshed)
    return ks.table(FACTORIAL_TABLE)


def refresh_factorial_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store the number table and its factorial table, then refresh them with the log."""
    location, db = _run_keyspace(spark, "refresh_factorial_table")
    catalog = src.catalog(spark, folder)
    numbers = src.number_table(spark, folder).select(
        F.lit(S.NUMBER_TABLE_ID).cast("int").alias("table_id"), "num_key", "num_val")
    ks = store_keyspace(spark, f"{location}/keyspace", catalog.where(
        F.col("table_id") == S.NUMBER_TABLE_ID), numbers, db)
    ks.replace_table(FACTORIAL_TABLE, values.factorial_table(ks.table(S.NUMBER_TABLE)))
    return refresh_factorial_table(ks, src.write_log(spark, folder), catalog, f"{location}/work")


# --- expected results in SQL (DuckDB, over views named after the tables) ----

FACTORIAL_LINES_SQL = q.FACTORIALS_SQL + f"""
SELECT '(' || coalesce(num_val::VARCHAR, 'null') || ',(' || coalesce(num_val::VARCHAR, 'null')
       || ',' || coalesce(factorial, 'null') || '))' AS line
FROM (SELECT d.num_val, {q.fact_of('d.num_val')} AS factorial
      FROM (SELECT DISTINCT num_val FROM big_numbers) d)
"""

COUNT_LINES_SQL = """
SELECT table_id, '(' || coalesce(num_val::VARCHAR, 'null') || ',' || count(*)::VARCHAR || ')' AS line
FROM num_arrays GROUP BY table_id, num_val
"""

RUN_ALL_SQL = f"""
SELECT 0 AS table_id, line FROM ({FACTORIAL_LINES_SQL})
UNION ALL SELECT table_id, line FROM ({COUNT_LINES_SQL})
"""

REPLACE_OUTPUT_SQL = f"SELECT * FROM ({COUNT_LINES_SQL}) WHERE table_id BETWEEN 1 AND 10"

WRITE_INSERT_DUMP_SQL = """
WITH t AS (SELECT 0 AS table_id, num_key, num_val FROM big_numbers
           UNION ALL SELECT table_id, num_key, num_val FROM num_arrays)
SELECT 'INSERT INTO lab2db.' || c.table_name || ' (num_key, num_val) VALUES ('
       || t.num_key::VARCHAR || ', ' || coalesce(t.num_val::VARCHAR, 'null') || ');' AS line
FROM t JOIN num_tables c USING (table_id)
"""

# Statements of the dump: lines without carriage returns, comments and blanks,
# cut at ';', numbered by the count of statement ends before them, joined.
DUMP_ROWS_SQL = r"""
WITH k AS (
  SELECT file_name, line_no, replace(line, chr(13), '') AS text FROM dump_lines
  WHERE trim(replace(line, chr(13), '')) <> ''
    AND NOT starts_with(ltrim(replace(line, chr(13), '')), '--')),
p AS (SELECT file_name, line_no, string_split(text, ';') AS parts FROM k),
s AS (SELECT file_name, line_no, len(parts) AS n, unnest(parts) AS seg,
             unnest(range(1, len(parts) + 1)) AS pos FROM p),
e AS (SELECT *, pos < n AS ends FROM s WHERE pos < n OR trim(seg) <> ''),
st AS (SELECT *, coalesce(sum(ends::INT) OVER (PARTITION BY file_name ORDER BY line_no, pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stmt FROM e),
g AS (SELECT file_name, stmt, min(line_no) AS line_no, bool_or(ends) AS terminated,
             count(*) AS segments,
             trim(regexp_replace(string_agg(seg, ' ' ORDER BY line_no, pos), '\s+', ' ', 'g')) AS text
      FROM st GROUP BY file_name, stmt),
m AS (SELECT file_name, stmt, line_no, terminated, segments, text,
             lower(regexp_extract(text, '^([A-Za-z]+)', 1)) AS word,
             regexp_matches(text, '{P}') AS ok,
             lower(regexp_extract(text, '{P}', 1)) AS keyspace,
             lower(regexp_extract(text, '{P}', 2)) AS table_name,
             TRY_CAST(regexp_extract(text, '{P}', 3) AS BIGINT) AS num_key,
             lower(regexp_extract(text, '{P}', 4)) AS raw_val
      FROM g),
dump_rows AS (
  SELECT file_name, stmt, line_no, keyspace, table_name, num_key,
         CASE WHEN raw_val = 'null' THEN NULL ELSE TRY_CAST(raw_val AS BIGINT) END AS num_val
  FROM m
  WHERE ok AND terminated AND num_key IS NOT NULL
    AND (raw_val = 'null' OR TRY_CAST(raw_val AS BIGINT) IS NOT NULL))
""".replace("{P}", dump_src.INSERT_PATTERN)

DUMP_QUARANTINE_SQL = DUMP_ROWS_SQL + """
SELECT file_name, line_no,
       CASE WHEN word <> 'insert' THEN 'not_an_insert'
            WHEN NOT terminated THEN 'unterminated'
            WHEN NOT ok THEN 'malformed'
            ELSE 'number_out_of_range' END AS reason
FROM m
WHERE text <> '' AND word NOT IN ('drop', 'create')
  AND NOT (ok AND terminated AND num_key IS NOT NULL
           AND (raw_val = 'null' OR TRY_CAST(raw_val AS BIGINT) IS NOT NULL))
UNION ALL
SELECT file_name, line_no, 'unknown_table' FROM dump_rows
WHERE keyspace <> 'lab2db' OR table_name NOT IN (SELECT lower(table_name) FROM num_tables)
"""

READ_INSERT_DUMP_SQL = DUMP_ROWS_SQL + """
SELECT file_name, line_no, table_name, num_key, num_val FROM dump_rows
"""

LOADED_DUMP_SQL = DUMP_ROWS_SQL + """,
loaded AS (
  SELECT table_id, num_key, num_val FROM (
    SELECT c.table_id, r.num_key, r.num_val,
           row_number() OVER (PARTITION BY c.table_id, r.num_key
                              ORDER BY r.file_name DESC, r.stmt DESC) AS rk
    FROM dump_rows r JOIN num_tables c ON r.table_name = lower(c.table_name)
    WHERE r.keyspace = 'lab2db') WHERE rk = 1)
"""

LOAD_DUMP_SQL = LOADED_DUMP_SQL + "SELECT table_id, num_key, num_val FROM loaded"

LOAD_AND_RUN_SQL = LOADED_DUMP_SQL.replace("WITH k AS", "WITH RECURSIVE k AS", 1) + """,
fact(n, v) AS (
  SELECT 0::BIGINT, 1::BIGNUM
  UNION ALL
  SELECT n + 1, """ + q.FACTORIAL_STEP_SQL + """
  FROM fact
  WHERE n < (SELECT greatest(max(num_val), 1) FROM loaded WHERE table_id = 0)),
facts AS (SELECT n AS num_val, v::VARCHAR AS factorial FROM fact),
numbers AS (SELECT DISTINCT num_val FROM loaded WHERE table_id = 0)
SELECT 0 AS table_id,
       '(' || coalesce(num_val::VARCHAR, 'null') || ',(' || coalesce(num_val::VARCHAR, 'null')
       || ',' || coalesce(CASE WHEN num_val IS NULL THEN NULL WHEN num_val <= 1 THEN '1'
                               ELSE (SELECT factorial FROM facts f WHERE f.num_val = d.num_val) END,
                          'null') || '))' AS line
FROM numbers d
UNION ALL
SELECT table_id, '(' || coalesce(num_val::VARCHAR, 'null') || ',' || count(*)::VARCHAR || ')'
FROM loaded WHERE table_id <> 0 GROUP BY table_id, num_val
"""

COPY_KEYSPACE_SQL = """
SELECT 0 AS table_id, num_key, num_val FROM big_numbers
UNION ALL SELECT table_id, num_key, num_val FROM num_arrays
"""

# Trimmed, case-blind table names matched to the catalog.
RESOLVED_WRITES_SQL = """
WITH resolved AS (
  SELECT w.*, c.table_id,
         CASE WHEN w.num_key IS NULL THEN 'no_key'
              WHEN c.table_id IS NULL THEN 'unknown_table' END AS reason
  FROM num_writes w LEFT JOIN num_tables c ON lower(trim(w.table_name)) = lower(c.table_name)),
winners AS (
  SELECT table_id, num_key, num_val, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY table_id, num_key
                                 ORDER BY written_at DESC, write_id DESC) AS rk
    FROM resolved WHERE reason IS NULL) WHERE rk = 1)
"""

VALIDATE_WRITES_SQL = RESOLVED_WRITES_SQL + """
SELECT DISTINCT write_id, table_name, reason FROM resolved WHERE reason IS NOT NULL
"""

# written_at as a plain UTC timestamp, the type Spark returns.
LOAD_KEYED_SQL = RESOLVED_WRITES_SQL + """
SELECT table_id, num_key, num_val, timezone('UTC', written_at) AS written_at FROM winners
"""

UPSERT_WRITES_SQL = RESOLVED_WRITES_SQL + """,
stored AS (SELECT 0 AS table_id, num_key, num_val FROM big_numbers
           UNION ALL SELECT table_id, num_key, num_val FROM num_arrays)
SELECT table_id, num_key, num_val FROM winners
UNION ALL
SELECT s.table_id, s.num_key, s.num_val FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.table_id = s.table_id AND w.num_key = s.num_key)
"""

REFRESH_FACTORIAL_TABLE_SQL = RESOLVED_WRITES_SQL.replace("WITH resolved", "WITH RECURSIVE resolved") + """,
merged AS (
  SELECT num_val FROM winners WHERE table_id = 0
  UNION ALL
  SELECT b.num_val FROM big_numbers b
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.table_id = 0 AND w.num_key = b.num_key)),
fact(n, v) AS (
  SELECT 0::BIGINT, 1::BIGNUM
  UNION ALL
  SELECT n + 1, """ + q.FACTORIAL_STEP_SQL + """
  FROM fact WHERE n < (SELECT greatest(max(num_val), 1) FROM merged)),
facts AS (SELECT n AS num_val, v::VARCHAR AS factorial FROM fact)
SELECT d.num_val, CASE WHEN d.num_val IS NULL THEN NULL WHEN d.num_val <= 1 THEN '1'
       ELSE (SELECT factorial FROM facts f WHERE f.num_val = d.num_val) END AS factorial
FROM (SELECT DISTINCT num_val FROM merged) d
"""
