"""Composable row predicates. They can be nested to any depth and follow SQL's three-valued logic.

They can be combined with Spark's built-in ``Column`` operators for comparisons, ranges and null checks.
"""

import operator
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column
from fleetledger.functions.texts import ascii_lower
from fleetledger.functions.times import timestamp_lit


def literal(value: object) -> Column:
    """Convert a Python value to a literal. A ``datetime`` uses UTC like stored timestamps; a Column is unchanged."""
    return timestamp_lit(value) if isinstance(value, datetime) else F.lit(value)


def all_of(*conditions: Expression) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return (
        reduce(operator.and_, map(as_column, conditions)) if conditions else F.lit(True)
    )


def any_of(*conditions: Expression) -> Column:
    """Combine conditions with OR. Return false if there are none, so an empty delete filter deletes nothing."""
    return (
        reduce(operator.or_, map(as_column, conditions)) if conditions else F.lit(False)
    )


def not_all(*conditions: Expression) -> Column:
    """Check whether at least one condition is false."""
    return ~all_of(*conditions)


def equals(**values: object) -> Column:
    """Check whether each named column equals the given value. ``None`` matches null."""
    checks = (
        F.isnull(name) if value is None else F.col(name) == literal(value)
        for name, value in values.items()
    )
    return all_of(*checks)


def is_in(value: Expression, choices: Collection[object]) -> Column:
    """Check whether the value is in ``choices``. An empty collection matches nothing."""
    return as_column(value).isin(*map(literal, choices)) if choices else F.lit(False)


def is_between(value: Expression, lower_bound: object, upper_bound: object) -> Column:
    """Check whether the value is between the bounds, inclusive."""
    return as_column(value).between(literal(lower_bound), literal(upper_bound))


def matches_ilike(text: Expression, pattern: str) -> Column:
    """Match the full string against a LIKE pattern, ignoring ASCII case. Only ``%`` and ``_`` are special."""
    return F.like(ascii_lower(text), ascii_lower(F.lit(pattern.replace("\\", "\\\\"))))


def differing_fields(old_col: str, new_col: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two struct columns, using null-safe equality."""
    diff_exprs = ", ".join(
        f"IF({old_col}.{field} <=> {new_col}.{field}, NULL, '{field}')"
        for field in fields
    )
    return F.expr(f"concat_ws(',', {diff_exprs})")
