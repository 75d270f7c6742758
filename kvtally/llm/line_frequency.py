"""Quality rules: boilerplate lines go, and documents that consist of them are rejected.

A line is boilerplate if too large a share of its host's documents has it.
Lines are compared without white space, with A to Z in lower case and every digit
read as 0, by a 128-bit hash.  A document is counted once per line, before anything is
shuffled, so a line that every document has reaches the shuffle as one row per
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A line is removed if more than this share of its host's documents has it ...
MAX_SHARE = 0.01
#: ... and more than this many documents, so that hosts with few documents keep chance repeats.
MAX_DOCUMENTS = 10
#: Documents that keep less than this share of their characters are rejected.
MIN_LEFT = 0.5

MIN_WORDS = 50
# In these expressions transform(array(x), name -> ...)[0] computes x once, however often its name is used.
_WORDS = r"transform(array(btrim(text, ' \t\n\u000B\f\r')), t -> if(t = '', CAST(array() AS array<string>), split(t, '[ \\t-\\r]+')))[0]"
_RUN_KEYS = """transform(slice(sequence(0, size(words)), 1, greatest(size(words) - 2, 0)),
    i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)))"""
# Equal runs become neighbours by sorting, so the work grows with the words, not with their pairs.
_REPEATED_PLACES = """transform(array(array_sort_runs), runs -> transform(array(transform(runs, r -> r.key)), keys ->
    sort_array(transform(filter(runs, (r, i) -> coalesce(get(keys, i - 1) = r.key, false) OR coalesce(get(keys, i + 1) = r.key, false)),
                         r -> r.at)))[0])[0]""".replace(
    "array_sort_runs", "sort_array(transform(run_keys, (k, i) -> struct(k AS key, i AS at)))")
_REPEATED_WORDS = f"""transform(array({_RUN_KEYS}), run_keys -> if(size(array_distinct(run_keys)) = size(run_keys), 0,
    aggregate({_REPEATED_PLACES}, struct(0 AS reached, 0 AS words),
              (s, at) -> struct(at + 3 AS reached, s.words + at + 3 - greatest(at, s.reached) AS words), s -> s.words)))[0]"""
_REPEATED_LINES = r"""transform(array(filter(split(text, '\n'), line -> btrim(line, ' \t\n\u000B\f\r') <> '')),
    lines -> size(lines) - size(array_distinct(lines)))[0]"""

#: The text's lines as they are compared: without white space, A to Z in lower case, digits as 0.
_PLAIN_LINES = r"""split(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789 \t\u000B\f\r', 'abcdefghijklmnopqrstuvwxyz000000000'), '\n')"""
_LINE_HASHES = "xxhash64(1, line) AS line_a, xxhash64(2, line) AS line_b"
#: Rows that are equal in id, host and text are treated alike, so they may share a key.
_ROW_KEY = [f"xxhash64({seed}, doc_id IS NULL, host IS NULL, text IS NULL, doc_id, host, text) AS {name}"
            for seed, name in ((1, "row_a"), (2, "row_b"))]


def text_measures(text: Column) -> Column:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text; null counts as empty.

    ``n_dup_lines`` counts lines equal to an earlier line of the text, blank ones
    apart, ``n_repeat_words`` the words in runs of three that stand more than once in it.
    """
    measures = F.expr(f"""text -> transform(array({_WORDS}), words -> struct(
        CAST(size(words) AS long) AS n_words, CAST(length(array_join(words, '')) AS long) AS word_chars,
        CAST(regexp_count(text, '[#*$%&|<>]') AS long) AS n_symbols,
        CAST({_REPEATED_LINES} AS long) AS n_dup_lines, CAST({_REPEATED_WORDS} AS long) AS n_repeat_words))[0]""")
    return F.call_function("transform", F.array(F.coalesce(text, F.lit(""))), measures)[0]


def _lines(rows: DataFrame) -> DataFrame:
    """``host, row_a, row_b, at, line_a, line_b, chars``: every line that is not blank."""
    lines = rows.selectExpr("host", *_ROW_KEY, f"posexplode({_PLAIN_LINES}) AS (at, line)").filter("line <> ''")
    return lines.selectExpr("host", "row_a", "row_b", "at", "xxhash64(1, line) AS line_a", "xxhash64(2, line) AS line_b",
                            "CAST(length(line) AS long) AS chars")


def frequent_lines(rows: DataFrame, max_share: float = MAX_SHARE, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``host, line_a, line_b, documents``: the lines of ``host, text`` that too many documents of a host have."""
    own = f"array_distinct(transform(filter({_PLAIN_LINES}, line -> line <> ''), line -> struct({_LINE_HASHES})))"
    counts = (rows.selectExpr("host", f"inline({own})").groupBy("host", "line_a", "line_b")
              .agg(F.count("*").alias("documents")).filter(F.col("documents") > max_documents))
    hosts = rows.groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("all_documents"))
    return (counts.join(hosts, F.expr("host <=> of_host"))
            .filter(F.col("documents") > F.col("all_documents") * max_share)
            .select("host", "line_a", "line_b", "documents"))


def without_lines(text: str, places: str) -> str:
    """SQL for a text without its lines at ``places`` (ascending, from 0): the stretches between them, joined."""
    return f"""transform(array(split({text}, '\\n')), lines -> transform(array(concat({places}, array(size(lines)))), gone ->
        array_join(flatten(transform(gone, (at, i) -> slice(
            lines, coalesce(get(gone, i - 1) + 2, 1), at - coalesce(get(gone, i - 1) + 1, 0)))), '\\n'))[0])[0]"""


def judge_documents(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                    max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT) -> DataFrame:
    """Every row of ``docs`` with its measures, what the removal of boilerplate leaves, and a verdict.

    Columns: ``doc_id``, those of :func:`text_measures`, ``base_failed`` (under 50
    words, or over half of them in repeated runs of three), ``lines_removed``,
    ``share_left`` (of the characters), ``kept``, and ``row``: the row as it was,
    apart from its ``text``, which lacks the boilerplate lines.

    Null and empty texts have no words and fail.  Rows that repeat an id are
    documents of their own; a null host is a host like any other.  Columns that
    ``docs`` has beside ``doc_id``, ``text`` and ``host`` stay in ``row`` and may
    have any name.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), "text", F.struct(*docs.columns).alias("row"))
    removed = (_lines(rows).alias("l").join(
        frequent_lines(rows, max_share, max_documents).alias("f"),
        F.expr("l.line_a = f.line_a AND l.line_b = f.line_b AND l.host <=> f.host"))
        .groupBy("row_a", "row_b").agg(F.sort_array(F.collect_set(F.struct("at", "chars"))).alias("removed"))
        .selectExpr("row_a AS of_a", "row_b AS of_b", "removed.at AS places",
                    "aggregate(removed, 0L, (n, x) -> n + x.chars) AS chars_removed"))
    measured = rows.select("doc_id", "row", *map(F.expr, _ROW_KEY), text_measures(F.col("text")).alias("m"))
    return (measured.join(removed, F.expr("row_a = of_a AND row_b = of_b"), "left").selectExpr(
        "doc_id", "row", "m.*", "places", f"m.n_words < {MIN_WORDS} OR 2 * m.n_repeat_words > m.n_words AS base_failed",
        "if(m.word_chars > 0, (m.word_chars - coalesce(chars_removed, 0)) / m.word_chars, 0D) AS share_left")
        .selectExpr("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "coalesce(CAST(size(places) AS long), 0L) AS lines_removed", "share_left",
                    f"NOT base_failed AND share_left >= {min_left} AS kept", "row", "places")
        .withColumn("row", F.when(F.col("places").isNull(), F.col("row")).otherwise(
            F.col("row").withField("text", F.expr(without_lines("row.text", "places"))))).drop("places"))


def documents_without_boilerplate(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, without their boilerplate lines, in the columns of ``docs``."""
    return judge_documents(docs, **options).filter("kept").select("row.*")


def line_frequency_query(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; its source stands for the host."""
    found = judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.drop("row")
