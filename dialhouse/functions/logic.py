"""Column helpers for conditions and aggregations."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression without Spark recomputing that expression in every branch."""
    return F.get(F.transform(F.array(value), func), 0)


def total(values: Column | str, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``where``, returning 0 instead of null."""
    return F.coalesce(
        F.sum(values if where is None else F.when(where, as_column(values))), F.lit(0)
    )
