"""Encoding and decoding of the lists, flags, defaults and versions in stored columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column

DEFAULT_WEIGHT = 1.0


def affinity_names(affinity: Expression) -> Column:
    """Split a comma-separated list into its non-empty items, untrimmed and in order. Null returns an empty array."""
    return F.array_remove(F.split(F.coalesce(as_column(affinity), F.lit("")), ","), "")


def serialize_affinity(names: Expression) -> Column:
    """Join worker names with commas, skipping null elements. A null array returns an empty string."""
    return F.concat_ws(",", as_column(names))


def is_set(flag: Expression) -> Column:
    """Cast a numeric flag to boolean, treating zero and null as false."""
    return F.coalesce(as_column(flag).cast("boolean"), F.lit(False))


def effective_weight(weight: Expression) -> Column:
    """Return a job's load weight, falling back to the default if it is null or zero."""
    return F.coalesce(F.nullifzero(as_column(weight)), F.lit(DEFAULT_WEIGHT))


def version_number(value: Expression) -> Column:
    """Parse a stored schema version as an integer. Return null unless it consists of one to nine ASCII digits."""
    return F.when(
        as_column(value).rlike(r"\A[0-9]{1,9}\z"), as_column(value).try_cast("int")
    )
