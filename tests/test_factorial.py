import decimal
import math

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from kvtally.functions.factorial import exact_factorial


def _facts(spark, values, max_n=10_000):
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    return {r.n: r.f for r in df.select("n", exact_factorial("n", max_n).alias("f")).collect()}


def test_small_values_match_the_known_table(spark):
    got = _facts(spark, range(0, 11))
    assert [got[n] for n in range(11)] == [
        "1", "1", "2", "6", "24", "120", "720", "5040", "40320", "362880", "3628800"]


def test_negative_is_one_and_null_stays_null(spark):
    got = _facts(spark, [-3, -1, None, 5])
    assert got[-3] == "1" and got[-1] == "1" and got[5] == "120"
    assert got[None] is None


def test_edges_of_fixed_width_types(spark):
    got = _facts(spark, [20, 21, 34, 127])
    assert got[20] == "2432902008176640000"
    assert got[21] == "51090942171709440000"
    assert got[34] == "295232799039604140847618609643520000000"
    assert len(got[127]) == 214 and got[127].startswith("30126600184576595448")


def test_beyond_the_default_integer_printing_limit(spark):
    got = _facts(spark, [1558, 1559, 10_000])
    assert len(got[1558]) == 4300 and len(got[1559]) == 4303
    for n in (1559, 10_000):
        assert got[n] == str(decimal.Decimal(math.factorial(n)))
    assert len(got[10_000]) == 35660


def test_exact_for_a_range(spark):
    got = _facts(spark, range(0, 300))
    for n in range(2, 300):
        assert got[n] == str(math.factorial(n))


def test_value_above_limit_fails(spark):
    df = spark.createDataFrame([(3,), (11,)], "n bigint")
    with pytest.raises(PythonException, match="above the limit"):
        df.select(exact_factorial("n", 10)).collect()


def test_integer_input_types_are_accepted(spark):
    df = spark.createDataFrame([(5,)], "n int")
    assert df.select(exact_factorial(F.col("n")).alias("f")).first().f == "120"
