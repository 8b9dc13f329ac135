"""Binding a value once inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines projected columns into later expressions (and pushed-down
    filters); an expression that used its input several times would grow with
    every stacked step.  A lambda variable keeps each step referencing its input
    once.
    """
    return F.transform(F.array(value), body).getItem(0)
