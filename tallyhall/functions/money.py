"""Exact arithmetic on monetary amounts with two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(amount: Column | str) -> Column:
    """Replace null with 0 and cast the amount to `TOTAL_TYPE`."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def sum_or_null(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def split_debit_credit(net_col: str) -> dict[str, Column]:
    """Split a net amount into `debit` (if positive) and `credit` (if negative), both as absolute values."""
    amount = col(net_col)
    return {"debit": when(amount > 0, amount), "credit": when(amount < 0, -amount)}
