"""Error message normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column


def ascii_lower(text: Expression) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(as_column(text), ascii_uppercase, ascii_lowercase)


def _normalize_first_line(error: Expression) -> Column:
    return ascii_lower(
        F.substring_index(F.coalesce(as_column(error), F.lit("")), "\n", 1)
    )


def error_signature(error: Expression) -> Column:
    """Return an error's lowercased first line (no stack trace), with numbers masked and spaces and tabs collapsed."""
    masked = F.regexp_replace(_normalize_first_line(error), "[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, "[ \t]+", " "))


def error_words(error: Expression) -> Column:
    """Tokenize an error's first line into a sorted array of distinct lowercase ASCII words."""
    return F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(_normalize_first_line(error), F.lit("[a-z]+"), 0)
        )
    )
