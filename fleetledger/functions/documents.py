"""Strict JSON parsing and compact JSON serialization.

Documents are parsed into variants, which preserve the JSON type of every value. The getters return null on a type
mismatch instead of coercing, so ``"7"`` is never read as a number, nor ``7`` as a string. Each getter takes a variant
and a path such as ``general.weight``; without a path it reads the root value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import Expression, as_column
from fleetledger.functions.times import from_epoch_millis

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_json(df: DataFrame, json_col: str, comments: bool = False) -> DataFrame:
    """Parse ``json_col`` into the variant column ``doc``, which is null unless the input is a valid JSON object.

    If ``comments`` is true, ``//`` and ``/* */`` comments are allowed outside strings.

    For duplicate keys, the last value is used. Spark only supports this through a config that tasks read at execution
    time, so it is enabled on the DataFrame's session and left enabled.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    # Spark stops parsing after the first complete value and would accept '{} junk'. To reject trailing content, wrap
    # the input in an array whose second element, a checksum of the input, is only reached if there is none.
    wrapped_json = f"concat('[', {json_col}, '\\n,', xxhash64({json_col}), ']')"
    options = f"map('allowComments', '{comments}', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    # The generator blocks predicate pushdown, so the JSON is parsed once no matter how many fields are filtered on.
    parsed_df = df.selectExpr(
        "*",
        f"explode(array(from_json({wrapped_json}, 'variant', {options}))) AS _enclosed",
    )
    document = F.expr(f"""
        CASE WHEN try_variant_get(_enclosed, '$[1]', 'bigint') = xxhash64({json_col})
              AND try_variant_get(_enclosed, '$[0]', 'struct<>') IS NOT NULL
             THEN variant_get(_enclosed, '$[0]') END""")
    return parsed_df.withColumn("doc", document).drop("_enclosed")


def to_json_string(value: Expression, keep_nulls: bool = False) -> Column:
    """Serialize a struct, map or array to compact JSON. A null value becomes the string ``null``."""
    serialized = F.to_json(as_column(value), {"ignoreNullFields": str(not keep_nulls)})
    return F.coalesce(serialized, F.lit("null"))


def has_field(doc: Expression, path: str) -> Column:
    """Check whether the field is present, even as an explicit null."""
    return F.isnotnull(_get_variant(doc, path))


def has_value(doc: Expression, path: str = "") -> Column:
    """Check whether the value is present and not null."""
    value = _get_variant(doc, path)
    return F.isnotnull(value) & ~F.is_variant_null(value)


def is_object(doc: Expression, path: str = "") -> Column:
    """Check whether the value is a JSON object."""
    return F.isnotnull(_try_variant_get(doc, path, "struct<>"))


def json_string(doc: Expression, path: str = "") -> Column:
    """Extract a string, decoding escape sequences."""
    return _get_if_json_type(doc, path, "string", "STRING")


def json_integer(doc: Expression, path: str = "", kind: str = "bigint") -> Column:
    """Extract an integer, or null if it does not fit the Spark type ``kind``."""
    return _get_if_json_type(doc, path, kind, "BIGINT")


def json_number(doc: Expression, path: str = "") -> Column:
    """Extract a number as a double."""
    return _get_if_json_type(doc, path, "double", "BIGINT|DECIMAL|DOUBLE")


def json_flag(doc: Expression, path: str = "") -> Column:
    """Extract a boolean. Numbers are also accepted and are true if non-zero."""
    return _get_if_json_type(doc, path, "boolean", "BOOLEAN|BIGINT|DECIMAL|DOUBLE")


def json_array(doc: Expression, path: str = "") -> Column:
    """Extract an array of variants."""
    return _try_variant_get(doc, path, "array<variant>")


def json_members(doc: Expression, path: str = "") -> Column:
    """Extract an object as a map of variants. Much faster than path lookups when many requested fields are missing."""
    return _try_variant_get(doc, path, "map<string,variant>")


def json_as_type(kind: str, doc: Expression, path: str = "") -> Column:
    """Extract a value as the Spark type ``kind``, or null if it does not fit. Timestamps are read from epoch millis."""
    if kind == "string":
        return json_string(doc, path)
    if kind == "double":
        return json_number(doc, path)
    if kind == "timestamp_ntz":
        return from_epoch_millis(json_integer(doc, path))
    return json_integer(doc, path, kind)


def _try_variant_get(doc: Expression, path: str, kind: str) -> Column:
    return F.try_variant_get(as_column(doc), f"$.{path}" if path else "$", kind)


def _get_variant(doc: Expression, path: str) -> Column:
    return _try_variant_get(doc, path, "variant") if path else as_column(doc)


def _get_if_json_type(
    doc: Expression, path: str, kind: str, type_pattern: str
) -> Column:
    return F.when(
        F.rlike(
            F.schema_of_variant(_get_variant(doc, path)), F.lit(f"^({type_pattern})")
        ),
        _try_variant_get(doc, path, kind),
    )
