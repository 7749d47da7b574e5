"""Tests for column functions. The session time zone observes DST, which must not affect any result."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions import documents, fields, texts, times
from fleetledger.functions.predicates import literal, matches_ilike

# Falls in the session time zone's DST gap, when clocks jump from 02:00 to 03:00.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 10)


def evaluate(spark: SparkSession, *columns: Column) -> list:
    return list(spark.range(1).select(*columns).first())


def apply(spark: SparkSession, function, *values) -> list:
    return evaluate(spark, *(function(literal(value)) for value in values))


def parse_documents(spark: SparkSession, cases, comments: bool = False):
    df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("text"))
    return documents.with_parsed_json(df, "text", comments=comments)


def test_epoch_millis_rounds_down_and_round_trips(spark):
    timestamps = [
        datetime(2016, 8, 5, 12, 34, 56),
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    assert apply(spark, times.epoch_millis, *timestamps) == [
        1470400496000,
        1741487410000,
        -1,
    ]
    assert apply(
        spark, times.from_epoch_millis, 1470400496000, 1741487410000, 2**62
    ) == [*timestamps[:2], None]


def test_timestamp_arithmetic_ignores_dst(spark):
    start = times.timestamp_lit(DST_GAP_TIMESTAMP - timedelta(hours=1))
    end = times.timestamp_lit(DST_GAP_TIMESTAMP)
    results = evaluate(
        spark,
        times.seconds_between(start, end),
        times.floor_timestamp(end, times.MINUTE),
        times.add_millis(start, F.lit(3_600_000)),
    )
    assert results == [3600.0, datetime(2025, 3, 9, 2, 30), DST_GAP_TIMESTAMP]


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    aware_ts = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, times.timestamp_lit(aware_ts)) == [datetime(2025, 1, 1, 10)]


def test_adding_max_millis_does_not_overflow(spark):
    now = times.timestamp_lit(DST_GAP_TIMESTAMP)
    far_future, far_past = (
        times.add_millis(now, F.lit(millis))
        for millis in (times.MAX_MILLIS, -times.MAX_MILLIS)
    )
    assert evaluate(spark, far_future > now, far_past < now) == [True, True]


def test_ilike_treats_backslash_as_literal(spark):
    values = (r"in C:\temp\x", "in C:temp_", "in C:\temp\\x")
    assert apply(spark, lambda text: matches_ilike(text, r"%C:\temp\_"), *values) == [
        True,
        False,
        False,
    ]


def test_affinity_names_drops_empty_items_without_trimming(spark):
    assert apply(spark, fields.affinity_names, None, "", "a,,b, c") == [
        [],
        [],
        ["a", "b", " c"],
    ]


def test_weight_defaults_and_flag_values(spark):
    assert apply(spark, fields.effective_weight, None, 0.0, -2.5) == [1.0, 1.0, -2.5]
    assert apply(spark, fields.is_set, None, 0, 2, -1) == [False, False, True, True]


def test_version_number_accepts_only_digits(spark):
    assert apply(
        spark, fields.version_number, "017", " 17", "17\n", "+1", "", "1234567890"
    ) == [17, *[None] * 5]


def test_case_folding_is_ascii_only(spark):
    assert apply(spark, texts.error_signature, " DÉJÀ\t 404x7 \nat 12", None) == [
        "dÉjÀ #x#",
        "",
    ]
    assert apply(spark, texts.error_words, "Read b_2 READ\nstack") == [["b", "read"]]
    assert apply(
        spark,
        lambda text: matches_ilike(text, "ok_"),
        "OK\n",
        "O\N{KELVIN SIGN}!",
        "ok",
    ) == [True, False, False]


def test_json_parser_accepts_only_a_single_valid_object(spark):
    # These inputs are intentionally invalid.
    invalid_inputs = [
        "",
        "null",
        "[{}]",
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{},1]",
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        "{} // note",
    ]
    parse_results = dict(
        parse_documents(spark, [" {} ", '{"a":1,"a":2}', *invalid_inputs])
        .select("text", F.isnotnull("doc"))
        .collect()
    )
    assert {text for text, is_valid in parse_results.items() if is_valid} == {
        " {} ",
        '{"a":1,"a":2}',
    }


def test_json_comments_are_stripped_only_outside_strings(spark):
    cases = [
        '/* "a": "no" */ {"a": "http://x/*y*/"} // end',
        '{"a": "x"} /* never closed',
    ]
    values_df = parse_documents(spark, cases, comments=True).select(
        documents.json_string("doc", "a")
    )
    assert [value for (value,) in values_df.collect()] == ["http://x/*y*/", None]


def test_json_getters_do_not_coerce_types(spark):
    getters = (
        documents.json_string,
        documents.json_integer,
        documents.json_number,
        documents.json_flag,
        documents.has_value,
        documents.has_field,
    )
    cases = {
        '{"a": "7"}': ("7", None, None, None, True, True),
        '{"a": 7}': (None, 7, 7.0, True, True, True),
        '{"a": 0.0}': (None, None, 0.0, False, True, True),
        '{"a": 1e2}': (None, None, 100.0, True, True, True),
        '{"a": 99999999999999999999}': (None, None, 1e20, True, True, True),
        '{"a": false}': (None, None, None, False, True, True),
        '{"a": [7]}': (None, None, None, None, True, True),
        '{"a": null}': (None, None, None, None, False, True),
        '{"A": 7}': (None, None, None, None, False, False),
    }
    rows = (
        parse_documents(spark, cases)
        .select("text", *(getter("doc", "a") for getter in getters))
        .collect()
    )
    assert {row[0]: tuple(row[1:]) for row in rows} == cases
