"""Reading the landed input tables and the declared web-event schema.

Inputs live in one folder as `<name>.parquet`. Every reader selects only the columns its
callers need, so the Parquet scan prunes the rest and pushes filters down.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The declared web event: every field optional, all leaves strings, user one level deep.
USER_TYPE = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("ip", T.StringType()),
    ]
)
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user", USER_TYPE),
        T.StructField("action", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

WEB_EVENTS = "web_events"
EVENT_LINES = "event_lines"
TOPIC_MESSAGES = "topic_messages"
LATER_TOPIC_MESSAGES = "topic_messages_later"
TRADE_SNAPSHOT = "trade_snapshot"
EVENT_CONTRACTS = "event_contracts"


def table_path(tables_dir: str, name: str) -> str:
    """Location of input table `name` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def web_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed web events: event_id, user{session_id,id,ip}, action, url, timestamp,
    landed_at, source_file."""
    return read_table(spark, tables_dir, WEB_EVENTS)


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON Lines text: source_file, line_no, line."""
    return read_table(spark, tables_dir, EVENT_LINES)


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker message log with the columns of a Kafka source."""
    return read_table(spark, tables_dir, TOPIC_MESSAGES)


def trade_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published daily snapshots: ds, month_bucket, trade, search_frequency."""
    return read_table(spark, tables_dir, TRADE_SNAPSHOT)


def event_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event contract documents: contract_id, published_at, schema_json."""
    return read_table(spark, tables_dir, EVENT_CONTRACTS)


def json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files with the file each stands in: source_file, line. A line ends with
    LF, CR or CR LF; blank lines count."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = EVENT_SCHEMA) -> DataFrame:
    """The JSON objects of JSON Lines files, read as strictly as the validator reads them.

    With a schema of strings and structs, a member is its string value, or null when it is
    absent or of another type. With `schema` None a nested schema is inferred from all objects.
    Lines that aren't exactly one object give no row here; see `malformed_json_lines`.
    """
    from tradepulse.functions.jsonvalues import enable_last_duplicate_key_wins, filter_computed, json_text, json_type, with_json_value

    lines = json_lines(spark, path)
    if schema is None:
        return infer_json_lines(spark, lines, "line")
    enable_last_duplicate_key_wins(spark)

    def member(field: T.StructField, above: str) -> Column:
        at = f"{above}.{field.name}"
        if not isinstance(field.dataType, T.StructType):
            return json_text("_doc", at).alias(field.name)
        inner = F.try_variant_get(F.col("_doc"), at, "variant")
        whole = F.struct(*[member(f, at) for f in field.dataType.fields])
        return F.when(json_type(inner) == "object", whole).alias(field.name)

    parsed = with_json_value(lines, F.col("line"), out="_doc")
    objects = filter_computed(parsed, F.coalesce(json_type("_doc") == "object", F.lit(False)))
    return objects.select(*[member(f, "$") for f in schema.fields])


def malformed_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of JSON Lines files that aren't exactly one JSON object: line."""
    from tradepulse.functions.jsonvalues import enable_last_duplicate_key_wins, filter_computed, json_type, with_json_value

    enable_last_duplicate_key_wins(spark)
    parsed = with_json_value(json_lines(spark, path), F.col("line"), out="_doc")
    return filter_computed(parsed, F.coalesce(json_type("_doc") != "object", F.lit(True))).select("line")


def _struct_type_text(variant_schema: str) -> str:
    # A merged VARIANT schema writes objects as OBJECT<...>, members only ever null as VOID and
    # members seen with conflicting types as VARIANT; conflicts widen to text, as in Spark's
    # own JSON inference.
    text = variant_schema.replace("OBJECT<", "STRUCT<")
    # A member may itself have one of these names, which is then followed by a colon.
    return re.sub(r"\b(VOID|VARIANT)\b(?!`?:)", "STRING", text)


def infer_json_lines(spark: SparkSession, lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Typed rows of JSON text with a nested schema inferred from all object lines.

    Lines are parsed strictly (see `functions.jsonvalues`), the schemas of all objects are
    merged by one aggregate on the executors, and the merged schema (one short string) is
    applied to each of them. A line that is not a JSON object gives no row.
    """
    from tradepulse.functions.jsonvalues import enable_last_duplicate_key_wins, json_type, with_json_value

    enable_last_duplicate_key_wins(spark)
    parsed = with_json_value(lines, F.col(text_col), out="_doc")
    objects = parsed.where(json_type(F.col("_doc")) == "object")
    merged = objects.agg(F.schema_of_variant_agg("_doc").alias("s")).first()["s"]
    if merged is None:
        return lines.select(text_col).limit(0)
    struct_text = _struct_type_text(merged)
    return objects.select(F.try_variant_get(F.col("_doc"), "$", struct_text).alias("_row")).select("_row.*")
