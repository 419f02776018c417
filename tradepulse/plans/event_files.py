"""The daily batch over a folder of landed JSON Lines files, with every line accounted for.

Each line is parsed once. JSON objects are events and make the run date's tables; all other
lines are kept, with their file, in a table of rejects. Outputs beside the published tables:

* rejected_lines: source_file, line
* invalid_events: source_file, line and the reasons, for events that break the contract (they count)
* file_validity: lines, malformed and invalid ones of each file
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.functions.jsonvalues import is_json_object
from tradepulse.operators.validation import check_lines, typed_event_columns
from tradepulse.plans.daily_batch import run_daily_batch
from tradepulse.sources import tables
from tradepulse.workspace import run_folder


def read_checked_lines(spark: SparkSession, input_folder: str, schema_json: str) -> DataFrame:
    """Every line of the folder's files, checked against a contract and parsed: source_file, line,
    is_json, is_valid, reasons, is_event and the declared event fields."""
    lines = tables.json_lines(spark, input_folder)
    checked = check_lines(spark, lines, schema_json)
    field = typed_event_columns(F.col("_value"))
    user = F.struct(field["session_id"].alias("session_id"), field["user_id"].alias("id"), field["ip"].alias("ip"))
    reasons = F.transform("violations", lambda v: F.concat(v["path"], F.lit(":"), v["rule"]))
    return checked.select(
        "source_file", "line", "is_json", "is_valid", F.array_sort(F.array_distinct(reasons)).alias("reasons"),
        F.coalesce(is_json_object(F.col("_value")), F.lit(False)).alias("is_event"),
        field["event_id"].alias("event_id"), user.alias("user"), *(field[c].alias(c) for c in ("action", "url", "timestamp")),
    )


def run_event_files(
    spark: SparkSession, input_folder: str, output_root: str, ds: str, previous_ds: str | None, schema_json: str, relocate: bool = False
) -> DataFrame:
    """Publish the tables of run date `ds` from the files of a folder; returns the row count of
    each table. A rerun replaces all outputs of the same run date."""
    root = output_root.rstrip("/")
    stored = f"{run_folder(spark, 'event_files')}/lines"
    read_checked_lines(spark, input_folder, schema_json).write.parquet(stored)
    lines = spark.read.parquet(stored)
    lines.where("NOT is_event").select("source_file", "line").write.mode("overwrite").parquet(f"{root}/rejected_lines")
    lines.where("is_event AND NOT is_valid").select("source_file", "line", "reasons").write.mode("overwrite").parquet(f"{root}/invalid_events")
    lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(~F.col("is_json")).alias("malformed_count"), F.count_if(~F.col("is_valid")).alias("invalid_count")
    ).write.mode("overwrite").parquet(f"{root}/file_validity")
    return run_daily_batch(spark, lines.where("is_event"), root, ds, previous_ds, relocate)
