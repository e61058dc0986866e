"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def any_null(col_names: Iterable[str]) -> Column:
    return any_of(F.isnull(name) for name in col_names)


def all_not_null(*col_names: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return ~any_null(col_names)


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the conditions that are true, or an empty string if none are."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )
