"""Running totals of a stream, stored by micro-batch and merged in steps.

Each micro-batch writes its totals to a folder of its own, so a batch that is delivered again
writes the same folder again. Every ten batches their folders are merged into one, every ten of
those into the next, and so on. After a million batches a reader still opens at most some sixty folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradepulse.workspace import is_complete

FAN = 10


def _folder(path: str, level: int, start: int) -> str:
    return f"{path}/{level}/{start:012d}"


def totals_sink(path: str, total: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores `total` of each micro-batch. `merge` adds up rows of several.

    Only batches before the present one are merged: these are done and are never delivered again.
    They are merged before the present one is stored, so a stored batch has all merges below it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        level, size = 1, FAN
        while batch_id and batch_id % size == 0:
            parts = [_folder(path, level - 1, start) for start in range(batch_id - size, batch_id, size // FAN)]
            merge(batch.sparkSession.read.parquet(*parts)).write.mode("overwrite").parquet(_folder(path, level, batch_id - size))
            level, size = level + 1, size * FAN
        total(batch).write.mode("overwrite").parquet(_folder(path, 0, batch_id))

    return write


def last_batch(spark: SparkSession, path: str) -> int:
    """The newest batch that is stored in full; -1 when there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/0")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last = max((int(status.getPath().getName()) for status in files.listStatus(folder)), default=-1) if files.exists(folder) else -1
    return last if last < 0 or is_complete(spark, _folder(path, 0, last)) else last - 1


def covering_folders(path: str, last: int) -> list[str]:
    """The fewest folders that hold batches 0 to `last` once each."""
    folders, start, size, level = [], 0, 1, 0
    while size * FAN <= last:
        size, level = size * FAN, level + 1
    while start <= last:
        while level and start + size > last:
            size, level = size // FAN, level - 1
        folders.append(_folder(path, level, start))
        start += size
    return folders


def read_totals(
    spark: SparkSession, path: str, schema: T.StructType | str, merge: Callable[[DataFrame], DataFrame], before: int | None = None
) -> DataFrame:
    """The totals over all batches stored under `path`, or over those before batch `before`."""
    folders = covering_folders(path, last_batch(spark, path) if before is None else before - 1)
    return merge(spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema))
