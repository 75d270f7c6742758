"""Plan shapes that matter at scale: pruned scans, map-side aggregation, the
factorial computed after the distinct, one shuffle for all family tables."""

from kvtally.operators import family as fam
from kvtally.operators import values
from kvtally.sources import tables as src


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_factorial_runs_after_the_final_distinct(spark, data_dir):
    df = values.factorial_table(src.number_table(spark, f"{data_dir}/sf0.001"))
    plan = _plan(df)
    assert "ArrowEvalPython" in plan
    # The Python step sits above (printed before) the aggregates.
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate")
    assert "ReadSchema: struct<num_val:bigint>" in plan


def test_family_counts_need_one_shuffle_and_no_python(spark, data_dir):
    df = fam.value_counts_per_table(src.family_tables(spark, f"{data_dir}/sf0.001"))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan
    assert plan.count("HashAggregate") == 2   # partial and final


def test_filters_reach_the_scan(spark, data_dir):
    family = src.family_tables(spark, f"{data_dir}/sf0.001").where("table_id = 3")
    plan = _plan(fam.value_counts_per_table(family))
    assert "PushedFilters: [IsNotNull(table_id), EqualTo(table_id,3)]" in plan
