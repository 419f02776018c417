"""Reading corpus tables, counting words, and storing intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.sources.tables import read_table
from tradepulse.workspace import run_folder

# A word is a maximal run of characters outside space and the control characters 0x09-0x0D.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once even where lambdas in `body` read it often.
    (The optimizer may copy the expression behind a column into every lambda that names it.)"""
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` computed once, written as Parquet under the session's shared folder and read back.

    Later steps start from those files, so a lost executor costs only the tasks it ran.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
