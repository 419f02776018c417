"""Strict JSON reading of text columns into VARIANT values, without leaving the JVM.

A text is JSON when all of it, white space around allowed, is exactly one JSON value.
NaN, Infinity and -Infinity count as numbers, and a repeated object key keeps its last value.
Spark's own parser stops after the first value and ignores what follows, rejects the three
non-finite literals, and by default rejects repeated keys. This module closes those gaps
with built-in expressions only:

* Non-finite literals standing as values outside strings are rewritten to the number 0 (only
  their JSON type matters downstream), with look-arounds that leave string contents and
  malformed neighbours alone.
* The text is parsed inside an array with one trailing sentinel element. Text after the first
  value then either breaks the parse or, when it closes the array early, hides the sentinel.
  Lines that contain ']' are parsed a second time with a different sentinel: a prefix that
  closed the array early cannot produce both sentinels, so exactly one value is proven.
* Repeated keys keep their last value through the session setting
  spark.sql.variant.allowDuplicateKeys, which `enable_last_duplicate_key_wins` turns on.

`json_value` gives SQL NULL for text that is not JSON, and a VARIANT otherwise; a JSON
`null` is a VARIANT null, which `json_type` names 'null'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Non-finite number literals accepted as JSON numbers.
_NON_FINITE = r"-?Infinity|NaN"
# The rest of the text holds an even number of unescaped double quotes: the token is not
# inside a string. Every repetition is possessive, so the matcher loops instead of recursing
# and strings of any length are safe.
_OUTSIDE_STRING = r'(?=[^"]*+(?:"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"[^"]*+)*+\z)'
_NON_FINITE_VALUE = r"(?<=^|[\[:,\s])(?:" + _NON_FINITE + r")(?=$|[\]},\s])" + _OUTSIDE_STRING

def enable_last_duplicate_key_wins(spark: SparkSession) -> None:
    """Make JSON parsing keep the last value of a repeated object key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(text: Column) -> Column:
    has_literal = text.contains("NaN") | text.contains("Infinity")
    return F.when(has_literal, F.regexp_replace(text, _NON_FINITE_VALUE, "0")).otherwise(text)


def _wrapped(text: Column, sentinel: int) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f"\n,{sentinel}]")))


def _sentinel_ok(wrapped: Column, sentinel: int) -> Column:
    second = F.try_variant_get(wrapped, "$[1]", "bigint")
    third = F.try_variant_get(wrapped, "$[2]", "variant")
    return wrapped.isNotNull() & (second == F.lit(sentinel)) & third.isNull()


def json_value(text: Column | str) -> Column:
    """The VARIANT value of a text that is exactly one JSON value, else SQL NULL."""
    t = _finite(_col(text))
    first = _wrapped(t, 0)
    proven = _sentinel_ok(first, 0) & (~t.contains("]") | _sentinel_ok(_wrapped(t, 1), 1))
    return F.when(proven, F.try_variant_get(first, "$[0]", "variant"))


def with_json_value(df: DataFrame, text: Column | str, out: str = "_value") -> DataFrame:
    """`df` plus column `out`, the `json_value` of `text`, parsed once per row.

    The rewritten text and its wrapped parse are staged as their own columns, so every
    generated method stays small enough to compile. The value is then emitted by a one-row
    generator: Catalyst cannot push a filter on anything derived from the value below a
    generator that produces it, so later filters never re-run the parse in an uncompiled
    filter below the projection.
    """
    keep = df.columns
    staged = df.withColumn("_json_text", _finite(_col(text)))
    t = F.col("_json_text")
    staged = staged.withColumns(
        {"_json_wrapped": _wrapped(t, 0), "_json_recheck": F.when(t.contains("]"), _wrapped(t, 1))}
    )
    recheck_ok = t.contains("]") & _sentinel_ok(F.col("_json_recheck"), 1)
    proven = _sentinel_ok(F.col("_json_wrapped"), 0) & (~t.contains("]") | recheck_ok)
    value = F.when(proven, F.try_variant_get(F.col("_json_wrapped"), "$[0]", "variant"))
    return staged.select(*keep, F.inline_outer(F.array(F.struct(value.alias(out)))))


def json_type(value: Column | str) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean or null.

    SQL NULL (a missing member) stays NULL.
    """
    v = _col(value)
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def is_json_object(value: Column | str) -> Column:
    """True when the VARIANT is a JSON object; NULL for SQL NULL."""
    return F.schema_of_variant(_col(value)).startswith("OBJECT")


def json_text(value: Column | str, path: str = "$") -> Column:
    """The text at `path` when it is a JSON string, else NULL (absent, null, number, ...)."""
    m = F.try_variant_get(_col(value), path, "variant")
    return F.when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string"))


def utf8_text(binary: Column | str) -> Column:
    """UTF-8 text of a BINARY value, NULL when the bytes are not valid UTF-8."""
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.try_validate_utf8(b.cast("string"))


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where `condition` holds, evaluated after the projection that computes it.

    Catalyst pushes filters below projections by substituting their expressions; for the
    JSON checks that would re-run the parse many times per row in an uncompiled filter. The
    flag is therefore emitted by a generator (one row in, one row out), and a filter on a
    generator's output stays above it.
    """
    flagged = df.select("*", F.inline_outer(F.array(F.struct(condition.alias("_keep")))))
    return flagged.where(F.col("_keep")).drop("_keep")
