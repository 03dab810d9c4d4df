"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it.

    It keeps an expression within one projection. That matters beside a large table from a scalar subquery: Spark
    reads the table in place there, but copies it into every row that passes from one projection to the next.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
