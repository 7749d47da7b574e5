"""Helpers for filtering, sorting, projecting and ranking rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fleetledger.functions import Expression, as_column
from fleetledger.scale.numbering import number_rows


def sort_key(key: Expression) -> Column:
    """Build a sort key from a column or a string such as ``weight desc``. Nulls sort as the smallest value."""
    if isinstance(key, str) and (
        match := re.fullmatch(r"(.*\S)\s+(asc|desc)\s*", key, re.IGNORECASE | re.DOTALL)
    ):
        expr, direction = match.groups()
        return getattr(as_column(expr), direction.lower())()
    return as_column(key)


def select_rows(
    df: DataFrame,
    columns: Sequence[Expression] = (),
    where: Expression | None = None,
    order_by: Sequence[Expression] = (),
    limit: int = 0,
) -> DataFrame:
    """Filter, sort, limit and project a DataFrame. Each step is optional, and a ``limit`` of 0 means no limit."""
    if where is not None:
        df = df.where(where)
    if order_by:
        df = df.orderBy(*map(sort_key, order_by))
    if limit:
        df = df.limit(limit)
    return df.select(*map(as_column, columns)) if columns else df


def rank_rows(
    df: DataFrame, order_by: Sequence[Expression], rank_column: str, limit: int = 0
) -> DataFrame:
    """Return the first ``limit`` rows in sort order (all if 0), with a 1-based row number in ``rank_column``."""
    top_rows = select_rows(df, order_by=order_by, limit=limit) if limit else df
    return number_rows(top_rows, [sort_key(key) for key in order_by], rank_column)
