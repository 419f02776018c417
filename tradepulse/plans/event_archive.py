"""Landed events kept in an archive split by event date, whatever day they landed on.

Landing files are added some at a time. A step works out the new content of every date that its
files touch and stores it as one staged table; only then are the archive's partitions of these dates
replaced. A run that was stopped while replacing them puts the staged table in place again, so
no row is lost or repeated. Each date is written as a whole, so its number of files follows its
size and not the number of landing files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepulse.functions import times
from tradepulse.sources import tables
from tradepulse.sources.published import overwrite_partition
from tradepulse.workspace import checkpointed, is_complete, run_folder

FILES_PER_STEP = 32
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
CONTENTS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("events", T.LongType()), T.StructField("event_date", T.DateType())]
)


def _replace_dates(rows: DataFrame, path: str) -> None:
    """Write `rows` over exactly the dates they hold. Rebalancing spreads a large date over many tasks."""
    (
        rows.hint("rebalance", F.col("event_date"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)
    )


def _on_dates(dates: list[dt.date | None]) -> Column:
    """Rows of these event dates, as a filter that lets the scan skip all other partitions."""
    return F.col("event_date").isin([d for d in dates if d]) | (F.col("event_date").isNull() if None in dates else F.lit(False))


def _archive_schema(events: T.StructType) -> T.StructType:
    return T.StructType([*events.fields, T.StructField("event_date", T.DateType())])


def read_archive(spark: SparkSession, root: str, events: T.StructType) -> DataFrame:
    """The archived events, with the columns in `events` and event_date. A filter on event_date
    opens the partitions of these dates only."""
    return spark.read.schema(_archive_schema(events)).parquet(f"{root}/events")


def read_contents(spark: SparkSession, root: str) -> DataFrame:
    """How many events of each landing file the archive holds by date."""
    return spark.read.schema(CONTENTS_SCHEMA).parquet(f"{root}/contents")


def _put_in_place(spark: SparkSession, root: str, events: T.StructType) -> None:
    """Replace the dates of the staged table in the archive. Doing it again changes nothing."""
    staged = spark.read.schema(_staged_schema(events)).parquet(f"{root}/staged")
    rows = staged.where("event IS NOT NULL").select("event.*", "event_date")
    _replace_dates(rows, f"{root}/events")
    counts = checkpointed(staged.groupBy("event.source_file", "event_date").agg(F.count("event").alias("events")))
    _replace_dates(counts.where("events > 0"), f"{root}/contents")
    emptied = counts.groupBy("event_date").agg(F.sum("events").alias("events")).where("events = 0")
    for row in emptied.collect():
        for table, none in (("events", rows.limit(0)), ("contents", spark.createDataFrame([], CONTENTS_SCHEMA))):
            overwrite_partition(none, f"{root}/{table}", "event_date", str(row["event_date"] or NO_DATE))
    # Readers skip names that begin with an underscore, and the next staged table replaces the mark.
    spark.range(0).write.mode("overwrite").parquet(f"{root}/staged/_placed")


def _staged_schema(events: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("event_date", T.DateType()), T.StructField("event", events)])


def _prepare(spark: SparkSession, root: str, events: T.StructType) -> None:
    """Create the archive's tables where they are missing, and finish a step that was cut off."""
    for table, schema in (("events", _archive_schema(events)), ("contents", CONTENTS_SCHEMA)):
        if not is_complete(spark, f"{root}/{table}") and not is_complete(spark, f"{root}/staged"):
            spark.createDataFrame([], schema).write.mode("append").partitionBy("event_date").parquet(f"{root}/{table}")
    if is_complete(spark, f"{root}/staged") and not is_complete(spark, f"{root}/staged/_placed"):
        _put_in_place(spark, root, events)


def _dates_of_files(events: DataFrame) -> DataFrame:
    """The event dates that each landing file has rows for: source_file, event_date."""
    return events.select("source_file", times.event_date("timestamp").alias("event_date")).distinct()


def archive_files(
    spark: SparkSession, events: DataFrame, root: str, files: list[str], files_per_step: int = FILES_PER_STEP, file_dates: DataFrame | None = None
) -> None:
    """Archive the rows that `events` has for the landing files `files`. They replace what these files
    brought before, so archiving a file again changes nothing unless its rows changed. `file_dates`
    has the event dates of each file, if they are known already."""
    _prepare(spark, root, events.schema)
    file_dates = _dates_of_files(events) if file_dates is None else file_dates
    for start in range(0, len(files), files_per_step):
        step = F.col("source_file").isin(files[start:start + files_per_step])
        new = events.where(step).withColumn("event_date", times.event_date("timestamp"))
        touched = file_dates.where(step).select("event_date").union(read_contents(spark, root).where(step).select("event_date")).distinct()
        dates = [row["event_date"] for row in touched.collect()]
        kept = read_archive(spark, root, events.schema).where(_on_dates(dates) & ~step)
        whole = kept.unionByName(new).select("event_date", F.struct(*events.columns).alias("event"))
        # A row without an event stands for each touched date, also for one that has no events left.
        marks = spark.createDataFrame([(d, None) for d in dates], _staged_schema(events.schema))
        whole.unionByName(marks).write.mode("overwrite").parquet(f"{root}/staged")
        _put_in_place(spark, root, events.schema)


def archive_new_files(spark: SparkSession, events: DataFrame, root: str, files_per_step: int = FILES_PER_STEP) -> None:
    """Archive every landing file that the archive doesn't hold yet, in order of their names. Called
    again after a stop, it goes on with the first file that is missing."""
    _prepare(spark, root, events.schema)
    known = read_contents(spark, root).select("source_file").distinct()
    # One pass over the events tells the missing files and the dates that each step touches.
    file_dates = checkpointed(_dates_of_files(events))
    missing = file_dates.select("source_file").distinct().join(known, "source_file", "left_anti").orderBy("source_file")
    archive_files(spark, events, root, [row["source_file"] for row in missing.collect()], files_per_step, file_dates)


def event_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events by event date and landing file, counted in an archive of all landed web events."""
    root, events = f"{run_folder(spark, 'event_archive')}/archive", tables.web_events(spark, tables_dir)
    archive_new_files(spark, events, root)
    archived = read_archive(spark, root, events.schema)
    return archived.groupBy("event_date", "source_file").agg(F.count(F.lit(1)).alias("events"))
