"""Small helpers for building expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*names: str) -> Column:
    """Check whether all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression for ``select``, so downstream filters reuse its result instead of recomputing it."""
    return explode(array(expression))
