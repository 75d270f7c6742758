"""Estimates checked against exact counts on the stored tables."""

from pyspark.sql import functions as F

from kvtally.operators import family as fam
from kvtally.operators import sketches
from kvtally.sources import tables as src


def test_approx_distinct_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tables = src.all_tables(src.number_table(spark, folder), src.family_tables(spark, folder))
    est = sketches.approx_distinct_values(tables)
    exact = tables.groupBy("table_id").agg(F.countDistinct("num_val").alias("exact"))
    rows = est.join(exact, "table_id").collect()
    assert len(rows) == tables.select("table_id").distinct().count()
    ok = [abs(r.approx_distinct - r.exact) <= round(0.05 * r.exact) for r in rows]
    assert sum(ok) >= 0.95 * len(rows)
    assert all(r.approx_distinct >= 0 for r in rows)


def test_null_only_table_estimates_zero(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, None), (2, 1, 5)],
                               "table_id int, num_key bigint, num_val bigint")
    got = {r.table_id: r.approx_distinct for r in sketches.approx_distinct_values(df).collect()}
    assert got == {1: 0, 2: 1}


def test_count_min_never_undercounts(spark, data_dir):
    family = src.family_tables(spark, f"{data_dir}/sf0.01")
    eps = 0.001
    est = sketches.approx_value_counts_per_table(family, eps=eps).alias("e")
    exact = fam.value_counts_per_table(family).alias("x")
    sizes = family.groupBy("table_id").agg(F.count(F.lit(1)).alias("n")).alias("s")
    on = (F.col("x.table_id") == F.col("e.table_id")) & F.col("x.num_val").eqNullSafe(
        F.col("e.num_val"))
    rows = (exact.join(est, on, "full_outer")
            .join(sizes, F.col("x.table_id") == F.col("s.table_id"), "left")
            .select("x.cnt", "e.approx_cnt", "s.n").collect())
    assert len(rows) == exact.count()
    assert all(r.approx_cnt is not None and r.cnt is not None for r in rows)
    assert all(r.approx_cnt >= r.cnt for r in rows)
    within = [r.approx_cnt <= r.cnt + eps * r.n for r in rows]
    assert sum(within) >= 0.99 * len(rows)
