"""Sums of money that don't depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def exact_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum of amounts to a hundredth of a cent, added as decimals and returned as a double.

    Amounts that aren't finite numbers count as NULL.
    """
    total = F.sum((F.col(amount) if isinstance(amount, str) else amount).try_cast("decimal(28,4)"))
    return (total if over is None else total.over(over)).cast("double")
