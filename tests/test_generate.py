"""Seeded generation does not depend on partitioning."""

from pyspark.sql import functions as F

from kvtally.sources import generate
from tests.conftest import as_multiset


def test_numbers_are_the_same_for_any_partition_count(spark):
    one = generate.generate_numbers(spark, 7, partitions=1).collect()
    many = generate.generate_numbers(spark, 7, partitions=5).collect()
    assert as_multiset(one) == as_multiset(many)
    assert len(one) == 700
    assert all(0 <= r.num_val < 128 for r in one)


def test_family_shape(spark):
    df = generate.generate_table_family(spark, 6, partitions=3)
    per_table = {r.table_id: r.n for r in df.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("num_key"), F.max("num_key")).collect()}
    assert per_table == {t: 6 for t in range(1, 101)}
    assert df.agg(F.max("num_val")).first()[0] < 16
    other = generate.generate_table_family(spark, 6, seed=7, partitions=1)
    assert as_multiset(df.collect()) != as_multiset(other.collect())
