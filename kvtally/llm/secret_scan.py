"""Find credentials in texts, and weak hints that form a credential together.

Three kinds of secret stand on their own: a value assigned to a password-like
name, an access key id and a long hexadecimal string.  Other strings are only
candidates: a short access id, a short secret, an endpoint.  They are reported
when the parts that complete a credential lie within the same scope, a stretch
of text around the candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind -> pattern, least length of what the pattern's last group matches, the part it plays
BASE = {
    "assign": (ASSIGN, 12, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 18, "id"),
    "hex": (r"[0-9a-f]{16,}", 16, "secret"),
}
#: Fewest characters of a short value that is a candidate.
SHORT = 3
#: Candidates, reported only next to the parts that complete them; short matches of the base patterns join them.
WEAK = {
    "weak_id": (r"""\b(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", "id"),
    "weak_secret": (r"""\b(?i:pass|pwd|pin|key|auth)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}""", "secret"),
    "endpoint": (r"\b(?:https?://[A-Za-z0-9.-]+|(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b)", "endpoint"),
}
#: Characters around a candidate in which complementary parts are looked for.
SCOPE = 200


def pattern_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and not overlapping, as ``start, kind, end, found``.

    The text between matches and the matches themselves are known from a split
    and an extraction; adding up their lengths gives the positions in characters.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:string,end:int,found:string>>").alias("spans"))
    walked = F.aggregate(pieces, start, lambda done, piece: F.struct(
        (done["at"] + F.length(piece["gap"]) + F.coalesce(F.length(piece["found"]), F.lit(0))).alias("at"),
        F.when(piece["found"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
            (done["at"] + F.length(piece["gap"])).alias("start"), F.lit(kind).alias("kind"),
            (done["at"] + F.length(piece["gap"]) + F.length(piece["found"])).alias("end"),
            piece["found"].alias("found"))))).alias("spans")))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,found:string>>")
    return F.when(text.rlike(pattern), walked["spans"]).otherwise(none)


def _base_spans(text: Column) -> Column:
    """Matches of the base patterns; one that is too short to stand on its own is a weak candidate of its part."""
    def spans(kind: str, pattern: str, least: int, part: str) -> Column:
        value = 1 if kind == "assign" else 0  # the group whose length counts
        sized = F.transform(pattern_spans(text, kind, pattern), lambda span: F.struct(
            span["start"], span["kind"], span["end"], F.length(F.regexp_extract(span["found"], pattern, value)).alias("size")))
        return F.transform(F.filter(sized, lambda span: span["size"] >= SHORT), lambda span: F.struct(
            span["start"], F.when(span["size"] >= least, span["kind"]).otherwise(f"weak_{part}").alias("kind"), span["end"]))

    return F.concat(*[spans(kind, *rule) for kind, rule in BASE.items()])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def linked_candidates(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak candidates whose complementary parts lie within ``scope`` characters.

    ``spans`` has ``doc_key, start, kind, end, part, weak``.  An access id needs
    a secret near it and a secret an access id; an endpoint needs both.  This is a join of
    points with intervals: positions are cut into cells as long as the scope,
    each cell is reduced to its first and last position of every part, and a
    candidate looks into its own cell and the two beside it.  However many parts
    a text has, each candidate meets three rows.
    """
    cell = F.floor(F.col("start") / scope)
    parts = ("id", "secret")
    cells = spans.groupBy("doc_key", cell.alias("cell")).agg(
        *[f(F.when(F.col("part") == part, F.col("start"))).alias(f"{name}_{part}")
          for part in parts for name, f in (("first", F.min), ("last", F.max))])
    weak = spans.filter("weak").withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    near = {part: F.max(F.least(F.abs(F.col(f"first_{part}") - F.col("start")),
                                F.abs(F.col(f"last_{part}") - F.col("start"))) <= scope) for part in parts}
    met = (weak.join(cells, ["doc_key", "cell"]).groupBy("doc_key", "start", "kind", "end", "part")
           .agg(*[F.coalesce(found, F.lit(False)).alias(f"near_{part}") for part, found in near.items()]))
    complete = (F.when(F.col("part") == "id", F.col("near_secret")).when(F.col("part") == "secret", F.col("near_id"))
                .otherwise(F.col("near_id") & F.col("near_secret")))
    return met.filter(complete).select("doc_key", "start", "kind", "end")


def scan_secrets(spark: SparkSession, docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, base, linked`` for every row: spans with ``start, kind, end`` in characters.

    ``base`` has the secrets that stand on their own, ``linked`` the candidates
    completed by parts near them.  A null text is an empty one and has neither.
    Rows with equal ids and texts get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    part_of = {kind: part for kind, (_, _, part) in BASE.items()} | {kind: part for kind, (_, part) in WEAK.items()}
    weak = F.concat(*[pattern_spans(text, kind, pattern) for kind, (pattern, _) in WEAK.items()])
    found = docs.select(
        "doc_id", F.xxhash64("doc_id", text).alias("doc_key"), _base_spans(text).alias("matches"),
        F.transform(weak, lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("weak_spans"),
    ).select(
        "doc_id", "doc_key", F.filter("matches", lambda s: s["kind"].isin(*BASE)).alias("base"),
        F.concat("weak_spans", F.filter("matches", lambda s: ~s["kind"].isin(*BASE))).alias("weak_spans"),
    ).checkpoint()
    kinds = F.create_map(*[F.lit(x) for pair in part_of.items() for x in pair])

    def rows(spans: str, is_weak: bool) -> DataFrame:
        return (found.select("doc_key", F.explode(spans).alias("s")).select("doc_key", "s.*").distinct()
                .withColumn("part", kinds[F.col("kind")]).withColumn("weak", F.lit(is_weak)))

    linked = linked_candidates(rows("base", False).union(rows("weak_spans", True)), scope)
    linked = linked.groupBy("doc_key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("linked"))
    return found.join(linked, "doc_key", "left").select(
        "doc_id", "base", F.coalesce("linked", F.array().cast("array<struct<start:int,kind:string,end:int>>")).alias("linked"))


def secret_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of secrets in every document, and where they are."""
    found = scan_secrets(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    order = F.create_map(*[F.lit(x) for pair in ((k, i) for i, k in enumerate([*BASE, *WEAK])) for x in pair])
    ordered = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]].alias("o"), s["kind"], s["end"]))),
        lambda s: F.struct(s["start"], s["kind"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE), F.sha2(_joined(ordered(F.col("base"))).cast("binary"), 256).alias("base_sha256"),
                        _joined(ordered(F.concat("base", "linked"))).alias("spans"))
