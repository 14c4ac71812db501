"""Small helpers for composing column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, coalesce, col, explode, lit

# A column, a column name or an integer literal.
Operand = Column | str | int


def as_column(value: Operand) -> Column:
    """Convert an operand to a column, treating strings as column names."""
    return col(value) if isinstance(value, str) else lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def int_div(dividend: Operand, divisor: Operand) -> Column:
    """Perform integer division. Unlike ``/``, this does not convert to floating point."""
    return call_function("div", as_column(dividend), as_column(divisor))


def evaluate_once(expr: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expensive expression. Use in ``select``.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark does
    not do this for generators, so the expression is wrapped in a single-row generator.
    """
    return explode(array(expr))
