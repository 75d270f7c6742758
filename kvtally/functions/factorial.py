"""Exact factorials as a column function.

No Spark number type holds ``n!`` for the values this library sees: the
built-in ``factorial`` returns null from 21 on, doubles lose digits from 23!,
and ``DECIMAL(38, 0)`` overflows at 34!.  The factorial is therefore returned
as a string of decimal digits, computed by an Arrow-batched Python function
that runs on the executors.  It is meant to be applied to *distinct* values
(see ``kvtally.operators.values.factorial_table``), so its cost grows with the
number of distinct values, not with the number of rows.  Within a batch each
value's factorial continues from that of the next smaller value, in decimal
arithmetic, so that no long number is multiplied from 1 or converted.

Semantics: ``n! = 1 * 2 * ... * n``; ``"1"`` for every ``n <= 1`` (negative
values included); null for null; a value above ``max_n`` raises an error that
fails the Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvtally.schema import MAX_FACTORIAL_N


def _make_factorial_udf(max_n: int):
    # Built in a closure so the function ships to Python workers by value and
    # needs nothing of this package there.
    def exact_factorial_batch(values):
        import decimal
        import math

        import pyarrow as pa

        exact = decimal.Context(prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX, traps=[decimal.Inexact])

        def product(first, last):
            """``first * ... * last``, halved until the parts are short."""
            if last - first < 32:
                return decimal.Decimal(math.prod(range(first, last + 1)))
            middle = (first + last) // 2
            return exact.multiply(product(first, middle), product(middle + 1, last))

        given = values.to_pylist()
        found = {None: None}
        done, factorial = 1, decimal.Decimal(1)
        for v in sorted({v for v in given if v is not None}):
            if v > max_n:
                raise ValueError(
                    f"factorial argument {v} is above the limit of {max_n}")
            if v > done:
                # each value continues from the one below it
                factorial = exact.multiply(factorial, product(done + 1, v))
                done = v
            found[v] = str(factorial)
        return pa.array([found[v] for v in given], type=pa.string())

    return F.arrow_udf(exact_factorial_batch, "string")


_UDFS: dict[int, object] = {}


def exact_factorial(col: Column | str, max_n: int = MAX_FACTORIAL_N) -> Column:
    """Column of ``n!`` as decimal digits for an integral column ``col``."""
    udf = _UDFS.get(max_n)
    if udf is None:
        udf = _UDFS[max_n] = _make_factorial_udf(max_n)
    c = F.col(col) if isinstance(col, str) else col
    return udf(c.cast("long"))
