"""Result types for operators with multiple outputs."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChangeResult:
    """An updated table and the side outputs of the requests applied to it.

    Attributes:
        table: the full updated table, sometimes with extra columns describing the change to each row.
        history: audit entries holding the state after each request, with the request's ``seq`` instead of an id.
        messages: commands to enqueue, with the originating request's ``seq`` instead of an id.
        outcomes: one row per request.
        rejected: the rejected requests, each with a ``reason``.
    """

    table: DataFrame
    history: DataFrame | None = None
    messages: DataFrame | None = None
    outcomes: DataFrame | None = None
    rejected: DataFrame | None = None


class ValidationResult(NamedTuple):
    """Input split into valid rows and rows to quarantine, the latter with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame
