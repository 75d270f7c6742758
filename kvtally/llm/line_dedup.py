"""Remove lines that repeat earlier lines, exactly or with a small edit.

Equal lines meet by hash.  For nearly equal ones a line is cut into one segment
more than the edits allowed, so two such lines agree in at least one whole
segment, moved by no more than the edits.  Each line is filed under its own
segments and looked up under the places where a shorter or equal line's segment
may lie in it.  Pairs found this way are checked by a banded edit distance
whose band is held in the bits of one number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines below this many characters always stay: they repeat by chance.
MIN_CHARACTERS = 20
MAX_EDITS = 1


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions and replacements apart.

    Column ``j`` of the edit table is computed for the ``2 * edits + 1`` rows
    around its diagonal at once: ``vp`` and ``vn`` have a bit for each row where
    the distance rises or falls from the row above.
    """
    band = 2 * edits + 1
    full = (1 << band) - 1
    m, n = F.length(a), F.length(b)

    def bits(value: Column) -> Column:
        return value.bitwiseAND(F.lit(full).cast("long"))

    def step(state: Column, at: Column) -> Column:
        letter = F.substring(b, at, F.lit(1))
        same = F.lit(0).cast("long")
        for k in range(band):
            row = at - edits + k
            same = same + F.when((row >= 1) & (row <= m) & (F.substring(a, row, F.lit(1)) == letter), 1 << k).otherwise(0)
        return F.struct(state["vp"].alias("vp"), state["vn"].alias("vn"), state["d"].alias("d"),
                        same.alias("same"), at.alias("at"))

    def diagonal(s: Column) -> Column:
        zero = bits(((s["same"].bitwiseAND(s["vp"]) + s["vp"]).bitwiseXOR(s["vp"]))
                    .bitwiseOR(s["same"]).bitwiseOR(s["vn"]))
        return F.struct(s["vp"].alias("vp"), s["vn"].alias("vn"), s["d"].alias("d"), s["at"].alias("at"), zero.alias("zero"))

    def across(s: Column) -> Column:
        rise = bits(s["vn"].bitwiseOR(F.bitwise_not(s["zero"].bitwiseOR(s["vp"]))))
        fall = s["zero"].bitwiseAND(s["vp"])
        return F.struct(s["d"].alias("d"), s["at"].alias("at"), s["zero"].alias("zero"), rise.alias("rise"), fall.alias("fall"))

    def down(s: Column) -> Column:
        below = F.shiftright(s["zero"], 1)
        bottom = m - s["at"] + edits  # the bit of the last row, once the band has reached it
        bit = F.when(bottom >= band - 1, F.lit(0)).otherwise(bottom)
        moved = F.when(s["at"] <= m - edits, 1 - F.shiftright(s["zero"], band - 1)).otherwise(
            F.getbit(s["rise"], bit) - F.getbit(s["fall"], bit))
        return F.struct(
            bits(s["fall"].bitwiseOR(F.bitwise_not(below.bitwiseOR(s["rise"])))).alias("vp"),
            below.bitwiseAND(s["rise"]).alias("vn"), (s["d"] + moved).cast("long").alias("d"))

    def column(state: Column, at: Column) -> Column:
        for part in (diagonal, across, down):
            # one-element arrays name the intermediate values, so that each is computed once
            state = F.transform(F.array(step(state, at) if part is diagonal else state), part)[0]
        return state

    start = F.struct(F.lit(full - (1 << edits) + 1).cast("long").alias("vp"), F.lit(0).cast("long").alias("vn"),
                     F.lit(edits).cast("long").alias("d"))
    distance = F.aggregate(F.sequence(F.lit(1), n), start, column, lambda s: s["d"])
    return (F.abs(m - n) <= edits) & F.when(
        F.least(m, n) <= edits, F.levenshtein(a, b) <= edits).otherwise(distance <= edits)


def _shared_start(a: Column, b: Column) -> Column:
    """How many characters two strings share at their start, found by halving."""
    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(30, -1, -1)]), F.lit(0), lambda done, more: F.when(
        (done + more <= F.least(F.length(a), F.length(b)))
        & (F.substring(a, done + 1, more) == F.substring(b, done + 1, more)), done + more).otherwise(done))


def _near_pairs(pairs: DataFrame, edits: int) -> DataFrame:
    """The pairs whose ``line`` and ``line_b`` are within ``edits``; the table is kept small by
    leaving out what both lines share at their start and end."""
    for _ in range(2):
        pairs = (pairs.withColumn("shared", _shared_start(F.col("line"), F.col("line_b")))
                 .checkpoint()  # else the filter below would compute it again for every letter
                 .withColumn("line", F.reverse(F.expr("substring(line, shared + 1)")))
                 .withColumn("line_b", F.reverse(F.expr("substring(line_b, shared + 1)"))))
    # what is left differs in its first and in its last character
    apart = F.least(F.length("line"), F.length("line_b"))
    return pairs.filter((apart < 2) | F.lit(edits > 1)).filter(within_edits(F.col("line"), F.col("line_b"), edits))


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """Start (from 0) and length of each segment of a line; the later ones take what is left over."""
    count = edits + 1
    size, left = F.floor(length / count).cast("int"), (length % count).cast("int")
    return [(size * i + F.greatest(F.lit(0), F.lit(i - count) + left), size + (F.lit(i) >= F.lit(count) - left).cast("int"))
            for i in range(count)]


def _key(line: Column, length: Column, number: int, start: Column, size: Column, shift: int) -> Column:
    """A segment's key, and hashes of the two ends of what lies outside it.

    Where one edit is allowed, one of these two ends is equal as well.
    """
    outside = F.when(F.lit(number) == 0, start + size).otherwise(F.lit(0))
    half = F.floor((length - size) / 2).cast("int")
    whole = F.length(line)
    last = F.when(F.lit(number) == 0, whole - half).otherwise(start + shift - half)
    return F.struct(
        F.xxhash64(length, F.lit(number), F.substring(line, start + shift + 1, size)).alias("key"),
        F.hash(F.substring(line, outside + 1, half)).alias("head"),
        F.hash(F.substring(line, last + 1, half)).alias("tail"))


def _keys(line: Column, edits: int) -> Column:
    """A line's own keys, and those under which it meets a shorter or equal line near it.

    The second kind comes by length difference, segment and shift; a line's own
    segments are the case without difference and shift.
    """
    keys = []
    for longer in range(edits + 1):
        length = F.length(line) - longer
        for i, (start, size) in enumerate(_segments(length, edits)):
            # i edits at most lie before the segment and edits - i behind it
            for shift in range(max(-i, longer - (edits - i)), min(i, longer + edits - i) + 1):
                keys.append(F.struct(_key(line, length, i, start, size, shift).alias("k"),
                                     F.lit(longer == 0 and shift == 0).alias("own")))
    return F.array(*keys)


def _near_kept_lines(pairs: DataFrame) -> DataFrame:
    """The ``later`` lines to remove so that each is near a line that stays, for pairs ``earlier, later``.

    A line that is later in no pair stays, and those near it go with all their pairs.
    This repeats until no pair is left, so only pairs still undecided are read again.
    """
    removed = pairs.select("later").limit(0)
    pairs = pairs.checkpoint()
    while not pairs.isEmpty():
        waiting = pairs.select(F.col("later").alias("earlier"))
        gone = pairs.join(waiting, "earlier", "left_anti").select("later").distinct().checkpoint()
        removed = removed.union(gone)
        pairs = (pairs.join(gone, "later", "left_anti")
                 .join(gone.select(F.col("later").alias("earlier")), "earlier", "left_anti").checkpoint())
    return removed


def repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, edits: int = MAX_EDITS) -> DataFrame:
    """``line_hash, first_doc, near``: the lines that repeat, by the hash of their text.

    ``first_doc`` is the smallest id of a document with the line.  ``near`` is
    true if a line that stays, first seen in an earlier document (or in the same one
    with a smaller hash), is within ``edits`` of it.
    """
    line = F.col("line")
    lines = (docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), F.explode(F.split("text", "\n")).alias("line"))
             .filter(F.length("line") >= min_characters))
    seen = lines.groupBy(F.xxhash64("line").alias("line_hash")).agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("times")).checkpoint()

    keyed = (lines.select(F.xxhash64("line").alias("id"), F.explode(_keys(line, edits)).alias("k"))
             .select("id", "k.k.*", "k.own").distinct())
    # "own" is asked of both sides together: both then read the same shuffled rows
    near_ends = "(l.head = r.head OR l.tail = r.tail)" if edits == 1 else "true"
    pairs = (keyed.alias("l").join(keyed.alias("r"), F.expr(
        f"l.key = r.key AND l.id < r.id AND (l.own OR r.own) AND {near_ends}"))
        .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct().checkpoint())
    wanted = pairs.select("a").union(pairs.select("b")).distinct()
    texts = (lines.withColumn("a", F.xxhash64("line")).join(wanted, "a", "left_semi")
             .groupBy("a").agg(F.min("line").alias("line"), F.min("doc_id").alias("first_doc")))
    left, right = texts.alias("l"), texts.select(F.col("a").alias("b"), F.col("line").alias("line_b"),
                                                 F.col("first_doc").alias("first_b"))
    in_order = F.struct("first_doc", "a") < F.struct("first_b", "b")
    near = (_near_kept_lines(_near_pairs(pairs.join(left, "a").join(right, "b"), edits).select(
        F.when(in_order, F.col("a")).otherwise(F.col("b")).alias("earlier"),
        F.when(in_order, F.col("b")).otherwise(F.col("a")).alias("later")))
        .select(F.col("later").alias("line_hash"), F.lit(True).alias("near")))
    return (seen.join(near, "line_hash", "left").filter("times > 1 OR near")
            .select("line_hash", "first_doc", F.coalesce("near", F.lit(False)).alias("near")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_characters: int = MIN_CHARACTERS,
                        edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` with ``text`` reduced to lines not seen before, and ``lines, lines_dropped``.

    Documents come in order of ``doc_id``, null last.  A line stays where it
    stands first; a line near an earlier one that stays goes everywhere.  Lines shorter
    than ``min_characters`` always stay.  A null text stays null with no lines.
    Documents that share an id count as one document, of which each copy keeps
    its lines.  Other columns are passed on as they are.
    """
    repeated = repeated_lines(docs, min_characters, edits)
    own = docs.select("doc_id", F.explode(F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.length(x) >= min_characters), lambda x: F.xxhash64(x)))).alias("line_hash"))
    drops = (own.join(repeated, "line_hash")
             .filter(F.col("near") | (F.coalesce("doc_id", F.lit((1 << 63) - 1)) > F.col("first_doc")))
             .groupBy(F.col("doc_id").alias("drop_id")).agg(F.collect_set("line_hash").alias("drop_lines")))

    def reduced(own: Column) -> Column:
        kept = F.filter(F.arrays_zip(own["lines"], own["hashes"]), lambda x, i: x["hashes"].isNull() | (
            (F.array_position(own["hashes"], x["hashes"]) == i + 1)
            & ~F.coalesce(F.array_contains(own["drop"], x["hashes"]), F.lit(False))))
        return F.struct(F.transform(kept, lambda x: x["lines"]).alias("kept"), F.size(own["lines"]).alias("lines"))

    lines = F.split("text", "\n")
    hashes = F.transform(lines, lambda x: F.when(F.length(x) >= min_characters, F.xxhash64(x)))
    # a one-element array gives a text's lines and hashes a name, so that they are computed once for all lines
    found = F.transform(F.array(F.struct(lines.alias("lines"), hashes.alias("hashes"), F.col("drop_lines").alias("drop"))),
                        reduced)[0]
    result = F.transform(F.array(found), lambda r: F.struct(
        F.array_join(r["kept"], "\n").alias("text"), F.greatest(r["lines"], F.lit(0)).alias("lines"),
        F.greatest(r["lines"] - F.size(r["kept"]), F.lit(0)).alias("lines_dropped")))
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("drop_id")), "left")
    others = [F.col(c) for c in docs.columns if c != "text"]
    return (joined.select(*others, F.inline(result).alias("text", "lines", "lines_dropped"))
            .select(*docs.columns, "lines", "lines_dropped"))


def documents_without_repeats(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents with repeated lines removed; those that had only such lines go."""
    kept = drop_repeated_lines(spark, docs, **options)
    return (kept.filter((F.length(F.trim("text")) > 0) | (F.col("lines_dropped") == 0) | F.col("text").isNull())
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def line_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that no earlier document has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_repeated_lines(spark, docs).select("doc_id", "text", "lines", "lines_dropped")
