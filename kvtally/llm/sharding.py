"""Deal documents to shards of equal length, copies together.

Documents with equal texts are linked.  Shards start from a hash; then, round by
round, the members of a group ask to move to the shard that most of the group is
in, and each shard admits as many as its quota leaves room for.  Groups that are
still apart after that ask for shards with room.  Only linked documents count
against the quota: a last step evens out the numbers of documents to differ by one
at most, and moves unlinked ones first and then whole groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
ROUNDS = 3
#: Rows that one task numbers.
NUMBERED_TOGETHER = 200_000


def _chance(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(F.lit(4), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _per_shard(values: list, shard: Column | str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col(shard) if isinstance(shard, str) else shard) + 1)


def _counts(rows: DataFrame, shard: str, shards: int) -> list[int]:
    """Rows per shard: one number for each shard reaches the driver."""
    found = dict(rows.groupBy(shard).count().collect())
    return [found.get(i, 0) for i in range(shards)]


def _drawn(chance: Column, room: list[float]) -> Column:
    """A shard, drawn in proportion to the room in each."""
    point = chance * sum(room)
    return sum(((point >= sum(room[:i])).cast("int") for i in range(1, len(room))), F.lit(0))


def propagate_shards(rows: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``row, group, shard, linked, whole`` from ``row, group``: groups gather as far as the quotas allow.

    ``whole`` is true for members of a group that is small against a shard and so moves as one.
    """
    sizes = rows.groupBy("group").agg(F.count("*").alias("members")).filter("members > 1")
    placed = (rows.join(sizes, "group", "left").withColumn("shard", F.floor(_chance("row") * shards).cast("int"))
              .checkpoint())
    quota = placed.count() / shards
    whole = F.coalesce(F.col("members") * 20 < quota, F.lit(False))
    for turn in range(rounds):
        linked = placed.filter("members > 1")
        votes = linked.groupBy("group", "shard").agg(F.count("*").alias("n"), F.first("members").alias("members"))
        # ties are broken by chance, so that no shard is asked for more than others
        most = F.max(F.struct("n", _chance("group", "shard").alias("luck"), "shard"))
        goal = votes.groupBy("group").agg(most.alias("most"), F.first("members").alias("members"))
        wanted = F.col("most")["shard"]
        if turn:
            room = [max(0.0, quota - n) for n in _counts(linked, "shard", shards)]
            if any(room):
                wanted = F.when(whole & (F.col("most")["n"] < F.col("members")),
                                _drawn(_chance("group", F.lit(turn)), room)).otherwise(wanted)
        goal = goal.select("group", wanted.alias("goal"))
        asking = placed.join(goal, "group", "left").withColumn("goal", F.coalesce("goal", "shard")).checkpoint()
        here = _counts(asking.filter("members > 1 AND goal = shard"), "shard", shards)
        coming = _counts(asking.filter("goal <> shard"), "goal", shards)
        if not any(coming):
            break
        admitted = [min(1.0, max(0.0, quota - h) / c) if c else 0.0 for h, c in zip(here, coming)]
        # a group is admitted as a whole unless it is itself large against a shard
        luck = F.when(whole, _chance("group", F.lit(turn), F.lit("admitted"))).otherwise(_chance("row", F.lit(turn)))
        placed = asking.withColumn("shard", F.when(luck < _per_shard(admitted, "goal"), F.col("goal")).otherwise(
            F.col("shard"))).drop("goal")
    return placed.select("row", "group", "shard", F.col("members").isNotNull().alias("linked"), whole.alias("whole")).checkpoint()


def even_out(placed: DataFrame, shards: int) -> DataFrame:
    """``row, shard, slot``: counts at most one apart and slots without gaps from 0.

    Rows are numbered in two steps, within small buckets and across the buckets'
    totals.  Unlinked rows get the highest numbers and so are the ones to move.
    Groups that move as one have neighbouring numbers.
    """
    counts = _counts(placed, "shard", shards)
    total = sum(counts)
    order = sorted(range(shards), key=lambda i: (-counts[i], i))
    quota = [total // shards] * shards
    for i in order[:total % shards]:
        quota[i] += 1
    buckets = total // (shards * NUMBERED_TOGETHER) + 1
    rows = placed.withColumn("near", F.when(F.col("whole"), F.col("group")).otherwise(F.xxhash64("row"))).withColumn(
        "bucket", F.pmod(F.xxhash64("near"), F.lit(buckets)) + F.when(F.col("linked"), 0).otherwise(buckets))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = rows.join(offsets, ["shard", "bucket"]).withColumn(
        "slot", F.col("offset") + F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("near", "row")) - 1)
    # surplus rows, counted through all shards, fill the free slots in turn
    surplus = [max(0, counts[i] - quota[i]) for i in range(shards)]
    room = [max(0, quota[i] - counts[i]) for i in range(shards)]
    number = F.col("slot") - _per_shard(quota, "shard") + _per_shard([sum(surplus[:i]) for i in range(shards)], "shard")
    to, slot = F.lit(0), F.lit(0).cast("long")
    for i in range(shards):
        start = sum(room[:i])
        inside = (number >= start) & (number < start + room[i])
        to = F.when(inside, i).otherwise(to)
        slot = F.when(inside, number - start + counts[i]).otherwise(slot)
    over = F.col("slot") >= _per_shard(quota, "shard")
    return numbered.select("row", F.when(over, to).otherwise(F.col("shard")).alias("shard"),
                           F.when(over, slot).otherwise(F.col("slot")).cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 8 bytes for the id.  A null text
    counts as an empty one, and null ids and repeated rows are dealt like any
    others.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"), F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    dealt = even_out(propagate_shards(rows.select("row", "group"), shards, rounds), shards)
    return rows.join(dealt, "row").select("doc_id", "size", "text_crc32", "shard", "slot")


def sharding_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard and its place there; shards hold equally many documents."""
    return balanced_shards(spark, spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
