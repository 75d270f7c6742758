"""Text renderings of results: tuple lines and INSERT statements.

All are built-in string expressions, so they stay inside whole-stage code
generation.  Integers print in plain decimal with a leading minus sign when
negative; a null prints as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_text(col: Column | str) -> Column:
    """Decimal text of an integer column; null stays null."""
    return _c(col).cast("string")


def _or_null(col: Column | str) -> Column:
    return F.coalesce(_c(col).cast("string"), F.lit("null"))


def factorial_line(num_val: Column | str = "num_val",
                   factorial: Column | str = "factorial") -> Column:
    """``(n,(n,f))``, the line of one factorial row; ``(null,(null,null))`` for null."""
    n = _or_null(num_val)
    return F.concat(F.lit("("), n, F.lit(",("), n, F.lit(","), _or_null(factorial),
                    F.lit("))"))


def count_line(num_val: Column | str = "num_val", cnt: Column | str = "cnt") -> Column:
    """``(v,c)``, the line of one value-count row; ``(null,c)`` for a null value."""
    return F.concat(F.lit("("), _or_null(num_val), F.lit(","), _or_null(cnt), F.lit(")"))


def insert_statement(keyspace: str, table_name: Column | str,
                     num_key: Column | str = "num_key",
                     num_val: Column | str = "num_val") -> Column:
    """``INSERT INTO <keyspace>.<table> (num_key, num_val) VALUES (k, v);`` on one line."""
    return F.concat(
        F.lit(f"INSERT INTO {keyspace}."), _c(table_name),
        F.lit(" (num_key, num_val) VALUES ("), _or_null(num_key), F.lit(", "),
        _or_null(num_val), F.lit(");"))


def trim_space(c: Column | str) -> Column:
    """A string without white space of any kind at its ends."""
    return F.btrim(_c(c), F.lit(" \t\n\r\f\v"))
