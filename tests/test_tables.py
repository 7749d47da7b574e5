"""Tests for the generic selection and mutation operators, using a small example table."""

import pytest
from pyspark.sql import functions as F

from fleetledger.functions.predicates import (
    all_of,
    any_of,
    equals,
    matches_ilike,
    not_all,
    is_in,
    is_between,
)
from fleetledger.operators import history, mutations
from fleetledger.operators.selection import rank_rows, select_rows
from fleetledger.plans import search
from tests.support import at, frame, select_sorted, read_rows, rows_of, write_store


@pytest.fixture(scope="module")
def table(spark):
    return spark.sql("""
        SELECT * FROM VALUES
            (1L, 1, 'x', 'y', 123.456D), (2L, 1, 'x1', 'y', 45D), (3L, 2, 'baaab', NULL, 45D),
            (4L, 3, NULL, 'z', NULL), (5L, 2, 'aaa', 'z', 0D), (6L, 4, 'x', 'z', 1D)
        AS example(id, a, b, c, n)""")


def ids(df) -> list[int]:
    return [row.id for row in df.collect()]


CONDITIONS = {
    "none": (lambda: None, [1, 2, 3, 4, 5, 6]),
    "no values": (equals, [1, 2, 3, 4, 5, 6]),
    "text": (lambda: equals(b="x"), [1, 6]),
    "number": (lambda: equals(n=123.456), [1]),
    "null": (lambda: equals(b=None), [4]),
    "two values": (lambda: equals(b="x", c="y"), [1]),
    "pattern": (lambda: matches_ilike("b", "%AAA%"), [3, 5]),
    "negated pattern": (lambda: ~matches_ilike("b", "x_"), [1, 3, 5, 6]),
    "list": (lambda: is_in("b", ["x1", "x2", "x3"]), [2]),
    "empty list": (lambda: is_in("b", []), []),
    "comparison": (lambda: F.col("b") > "aaa", [1, 2, 3, 6]),
    "range": (lambda: is_between("n", 1, 45), [2, 3, 6]),
    "outside a range": (lambda: ~is_between("n", 1, 45), [1, 5]),
    "either": (lambda: any_of(equals(b="x"), equals(c="y")), [1, 2, 6]),
    "no alternatives": (any_of, []),
    "not both": (lambda: not_all(equals(a=2), equals(c="z")), [1, 2, 4, 6]),
    "nested": (
        lambda: all_of("a < 4", any_of(equals(c=None), all_of("n = 0", equals(c="z")))),
        [3, 5],
    ),
    "sql text": (lambda: "a * 2 > id", [1, 3, 4, 6]),
}


@pytest.mark.parametrize("case", CONDITIONS)
def test_select_filters_by_condition(table, case):
    make_condition, expected = CONDITIONS[case]
    assert ids(select_rows(table, where=make_condition())) == expected


def test_select_accepts_aliased_expressions(table):
    assert rows_of(select_rows(table, ["a", "upper(b) AS loud"], equals(id=1))) == [
        {"a": 1, "loud": "X"}
    ]


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(12, [2, 1, 3, 5, 4, 6]), (0, [2, 1, 3, 5, 4, 6]), (2, [2, 1])],
)
def test_order_and_limit(table, limit, expected):
    assert ids(select_rows(table, order_by=["a", "b desc"], limit=limit)) == expected
    ranked_rows = rows_of(rank_rows(table, ["a", "b desc"], "place", limit))
    assert select_sorted(ranked_rows, "place", "id") == list(enumerate(expected, 1))


def test_insert_fills_omitted_fields_with_null_and_keeps_quotes(spark, table):
    record_df = spark.range(1).select(F.col("id").alias("seq"), F.lit("\"'").alias("b"))
    inserted_rows = rows_of(mutations.insert_rows(table, record_df).where("id > 6"))
    assert inserted_rows == [{"id": 7, "a": None, "b": "\"'", "c": None, "n": None}]


def test_update_reads_original_values_and_can_set_id(table):
    updated_df = mutations.update_where(
        table, equals(n=45), {"id": 1, "n": 0, "a": F.col("id")}
    )
    assert select_sorted(rows_of(updated_df.where("matched")), "id", "a", "n") == [
        (1, 2, 0.0),
        (1, 3, 0.0),
    ]


def test_patch_applies_latest_change_and_writes_nulls(spark, table):
    changes_df = spark.sql(
        "SELECT * FROM VALUES (2, 2L, NULL), (1, 2L, 'early'), (3, 99L, 'stray') AS changes(seq, id, b)"
    )
    patched_rows = rows_of(mutations.patch(table, changes_df, ["id"]))
    assert select_sorted(patched_rows, "id", "b", "n_requests")[:3] == [
        (1, "x", 0),
        (2, None, 2),
        (3, "baaab", 0),
    ]
    assert len(patched_rows) == 6


def test_delete_keeps_rows_where_condition_is_null(table):
    assert ids(mutations.delete_where(table, "b <> 'x'")) == [1, 4, 6]


def test_deleting_all_rows_requires_explicit_condition(table):
    empty_df = mutations.delete_where(table, "true")
    assert (empty_df.collect(), empty_df.schema) == ([], table.schema)
    with pytest.raises(ValueError, match="needs a condition"):
        mutations.delete_where(table, None)


def test_search_without_conditions_returns_all_rows(spark, sample):
    result_df = search.search_job_errors(
        spark, sample, fields=["id"], values={}, patterns=[], excluded=[]
    )
    assert result_df.count() == len(read_rows(sample, "job_history"))


def test_recent_history_supports_large_row_limit(either_spark):
    history_df = frame(
        either_spark,
        "worker_history",
        *({"id": n, "name": "w", "ts": at(n // 2)} for n in range(1500)),
    )
    recent_rows = rows_of(
        history.get_recent_rows(history_df, ["cluster_id", "name"], rows=1200)
    )
    assert select_sorted(recent_rows, "recency", "id") == [
        (rank, 1500 - rank) for rank in range(1, 1201)
    ]


@pytest.mark.parametrize("key", ["id desc ", "id\tdesc", " id \n DESC"])
def test_sort_direction_is_parsed_after_any_whitespace(table, key):
    assert ids(select_rows(table, order_by=[key])) == [6, 5, 4, 3, 2, 1]


@pytest.mark.parametrize(("stored", "given"), [("1L", "1"), ("1", "1L")])
def test_mutations_match_join_keys_of_different_integer_types(spark, stored, given):
    target_df = spark.sql(f"SELECT {stored} AS id, 'old' AS value")
    changes_df = spark.sql(f"SELECT 1 AS seq, {given} AS id, 'new' AS value")
    partial_changes_df = changes_df.withColumn("value", F.array("value"))
    for patched_df in (
        mutations.patch(target_df, changes_df, ["id"]),
        mutations.patch_fields(target_df, partial_changes_df, ["id"]),
    ):
        assert select_sorted(rows_of(patched_df), "id", "value") == [(1, "new")]
    assert select_sorted(
        rows_of(mutations.upsert(target_df, changes_df, ["id"])), "value", "effect"
    ) == [("new", "updated")]


def test_searches_accept_custom_conditions(spark, tmp_path):
    row = {
        "ts": at(-14 * 86_400),
        "uuid": "a",
        "status": "error",
        "weight": 5.0,
        "enabled": 1,
        "pid": 2000,
    }
    source = write_store(
        tmp_path,
        {
            "job_history": [
                {"id": n, "worker": name, **row}
                for n, name in enumerate((None, "w", "v"))
            ]
        },
    )
    assert ids(search.filter_history_ranges(spark, source, excluded_workers=[])) == [
        1,
        2,
    ]
    assert ids(
        search.filter_and_or(
            spark, source, "job_history", [["id > 0", "worker = 'v'"], ["id = 0"]]
        )
    ) == [0, 2]
    assert ids(
        search.filter_not(spark, source, "job_history", ["pid > 0", "worker = 'v'"])
    ) == [1]
