"""Input cleaning: detect retried calls and resolve names that a case-insensitive database used to accept."""

import unicodedata
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.texts import ascii_lower
from fleetledger.functions.times import interval_lit
from fleetledger.scale.folds import register_module_by_value
from fleetledger.scale.keyed import lookup, aggregate_by_key
from fleetledger.scale.timeline import Timeline, forward_fill, lag_value, running_count
from fleetledger.sources.folders import materialize

SPELLING_KEY = ("kind", "cluster_id", "spelling")


def number_attempts(
    feed: DataFrame, delay: timedelta, tolerance: timedelta
) -> DataFrame:
    """Assign each distinct call a 1-based ``attempt`` number and the ``first_seq`` of its retry chain.

    A call is a retry if the previous identical call, ignoring ``seq`` and ``ts``, came ``delay`` earlier, plus or
    minus ``tolerance``. Calls are compared by SHA-256 digest, so configs and payloads are never shuffled.
    """
    content = F.to_json(
        F.struct(*feed.drop("seq", "ts").columns), {"ignoreNullFields": "false"}
    )
    calls = materialize(
        feed.select(
            "seq", "cluster_id", "ts", F.unhex(F.sha2(content, 256)).alias("call")
        )
    )
    timeline = Timeline.of(calls, ["call"], ["ts", "seq"], distinct=True).scan(
        before=lag_value("ts"), place=running_count()
    )
    timeline = timeline.derive(
        retries=F.expr("ts - before").between(
            interval_lit(delay - tolerance), interval_lit(delay + tolerance)
        )
    )
    timeline = timeline.scan(
        first=forward_fill("IF(retries, NULL, struct(seq, place))")
    )
    return timeline.rows.selectExpr(
        "seq",
        "cluster_id",
        "ts",
        "place - first.place + 1 AS attempt",
        "first.seq AS first_seq",
    )


def resolve_spellings(references: DataFrame, registered: DataFrame) -> DataFrame:
    """Match each unregistered ``spelling`` against the registered names of the same ``kind`` and cluster.

    Matching ignores case, accents and trailing spaces. ``outcome`` is ``resolved`` for exactly one match, and
    otherwise ``unknown`` or ``ambiguous``. Duplicate rows in ``references`` are counted once. Unregistered
    spellings are identified first, so that only their rows need to be deduplicated.
    """
    join_key = ["kind", "cluster_id", "folded"]
    names = registered.select(*SPELLING_KEY).distinct()
    unregistered = materialize(
        references.select(*SPELLING_KEY)
        .distinct()
        .join(names, list(SPELLING_KEY), "left_anti")
    )
    reference_counts = aggregate_by_key(
        lookup(references, unregistered, SPELLING_KEY, "left_semi").distinct(),
        SPELLING_KEY,
        n_references="count(*)",
    )
    matches = aggregate_by_key(
        _with_normalized_name(names), join_key, n="count(*)", name="min(spelling)"
    )
    return lookup(
        _with_normalized_name(materialize(reference_counts)), matches, join_key
    ).selectExpr(
        *SPELLING_KEY,
        "n_references",
        "zeroifnull(n) AS n_matches",
        "CASE WHEN n = 1 THEN 'resolved' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome",
        "IF(n = 1, name, NULL) AS resolved_to",
    )


def _with_normalized_name(names: DataFrame) -> DataFrame:
    """Add ``folded``, the normalized spelling. Only non-ASCII names go through the Python UDF."""
    register_module_by_value(_normalize_names)
    is_ascii = F.expr("octet_length(spelling) = length(spelling)")
    ascii_names = names.where(is_ascii).withColumn(
        "folded", ascii_lower(F.rtrim("spelling"))
    )
    return ascii_names.union(
        names.where(~is_ascii).withColumn(
            "folded", F.arrow_udf(_normalize_names, "string")("spelling")
        )
    )


def _normalize_names(names: pa.Array) -> pa.Array:
    """Lowercase names and strip their accents and trailing spaces.

    Spark has no Unicode decomposition, so this step runs in Python, and only on distinct names.
    """
    decomposed = (
        unicodedata.normalize("NFD", name.rstrip(" ").lower())
        for name in names.to_pylist()
    )
    unaccented = (
        "".join(char for char in name if unicodedata.category(char) != "Mn")
        for name in decomposed
    )
    return pa.array(unaccented, pa.string())
