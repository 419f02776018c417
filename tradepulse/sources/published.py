"""Published tables: headerless CSV folders and the ds-partitioned snapshot table.

CSV is written and read with the same options, so values survive a round trip: nulls are
written as NULL, outer white space is kept, values with commas, quotes or line breaks are
quoted. The one loss is the text 'NULL' itself, which reads back as null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_TEXT = "NULL"
CSV_OPTIONS = {
    "header": "false",
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
}


class TableLocationError(RuntimeError):
    """A table already exists under the name but points at another folder."""


def write_csv(df: DataFrame, path: str, single_file: bool = False, sort_by: list[str] | None = None) -> None:
    """Replace the folder's contents with the rows as headerless CSV.

    `single_file` gathers the rows into one task and one file, sorted by `sort_by` within
    it; use it only for aggregates, whose size is bounded by their groups, never for
    event-level tables.
    """
    out = df.repartition(1) if single_file else df
    if single_file and sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV folder written by `write_csv`, with its declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def _table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Location and Type of a table, empty when there is none."""
    if not spark.catalog.tableExists(name):
        return {}
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name IN ('Location', 'Type')").collect()
    return {r["col_name"]: r["data_type"] for r in rows}


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")
    return norm(a) == norm(b)


def check_table(spark: SparkSession, name: str, path: str, relocate: bool = False) -> bool:
    """True when table `name` exists at `path`, False when it has to be created there.

    A table at another location is an error. With `relocate` an external one may be defined
    anew, since that leaves its files alone; a managed one never, as its files would go too.
    """
    found = _table_details(spark, name)
    if not found:
        return False
    if _same_location(found.get("Location", ""), path):
        return True
    if not relocate:
        raise TableLocationError(f"table {name} is at {found.get('Location')}, not at {path}")
    if found.get("Type") != "EXTERNAL":
        raise TableLocationError(f"table {name} owns its files at {found.get('Location')} and is not relocated")
    return False


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    fmt: str = "csv",
    partition_by: list[str] | None = None,
    relocate: bool = False,
) -> None:
    """Make `name` a table over the folder, creating it when absent (a new partitioned
    table registers the partition folders already present).

    An existing table with another location is an error, unless `relocate` is set and the
    table is external: then its definition (never its files) is dropped and made anew at `path`.
    """
    present = check_table(spark, name, path, relocate)
    if not present:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if not present and partition_by:
        _create_partitioned(spark, name, path, schema, fmt, partition_by)
        spark.catalog.recoverPartitions(name)
    elif not present:
        options = CSV_OPTIONS if fmt == "csv" else {}
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    spark.catalog.refreshTable(name)


def _create_partitioned(
    spark: SparkSession, name: str, path: str, schema: T.StructType, fmt: str, partition_by: list[str]
) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt} PARTITIONED BY ({parts}) LOCATION '{path}'")


def add_partition(spark: SparkSession, name: str, column: str, value: str) -> None:
    """Register one partition folder of a partitioned table and refresh its file listing."""
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({column} = '{value}')")
    spark.catalog.refreshTable(name)


def overwrite_partition(df: DataFrame, root: str, column: str, value: str) -> str:
    """Replace exactly one partition folder, root/column=value, leaving the others alone.

    Written by path rather than with a dynamic-overwrite insert, so the query may read other
    partitions of the same table, and an empty result still clears the partition.
    """
    path = f"{root.rstrip('/')}/{column}={value}"
    df.drop(column).write.mode("overwrite").parquet(path)
    return path


def read_partition(spark: SparkSession, root: str, column: str, value: str, schema: T.StructType) -> DataFrame:
    """One partition folder's rows (without the partition column); empty when it is absent."""
    path = f"{root.rstrip('/')}/{column}={value}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
