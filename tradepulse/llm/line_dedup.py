"""Passages that repeat across documents, found as content-defined chunks of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.llm.corpus import documents, let, stored, word_count

# Half of the shortest passage worth removing (50 words), so that a passage of two lines, whose
# borders depend on the lines around it, has a line that is found by itself.
LONG_WORDS = 25
DIVISOR = 2


def line_chunks(text: Column, long_words: int = LONG_WORDS, divisor: int = DIVISOR) -> Column:
    """A text cut into chunks of whole lines: an array of (text, countable), in order.

    A rolling hash over a line's hash and that of the line before it opens a chunk at one line
    in `divisor`. It sees only these two lines, so a passage is cut alike wherever it stands.
    A line of `long_words` words or more is a chunk of its own. Blank lines belong to the line
    before them, and those at the start of a text to its first line. A chunk is countable, that
    is, may be removed as a repeat by itself, when it is a long line or has two or more lines.
    """

    def starts(lines: Column) -> Column:
        def opens(i: Column) -> Column:
            before, here = F.element_at(lines, F.greatest(i - 1, F.lit(1))), F.element_at(lines, i)
            rolling = F.shiftrightunsigned(before["hash"], 1).bitwiseXOR(here["hash"])
            return (i == 1) | (before["filled"] & ((F.pmod(rolling, F.lit(divisor)) == 0) | here["long"] | before["long"]))

        return F.filter(F.sequence(F.lit(1), F.size(lines)), opens)

    def described(line: Column) -> Column:
        bare = F.trim(line, F.lit(" \n"))
        return F.struct(
            line.alias("text"), F.xxhash64(bare).alias("hash"), (bare != "").alias("filled"), (word_count(line) >= long_words).alias("long")
        )

    def cut(lines: Column, opening: Column) -> Column:
        def chunk(start: Column, k: Column) -> Column:
            after = F.coalesce(F.get(opening, k + 1), F.size(lines) + 1)

            def joined(part: Column) -> Column:
                several = F.size(F.filter(part, lambda x: x["filled"])) >= 2
                countable = several | F.exists(part, lambda x: x["long"])
                return F.struct(F.array_join(F.transform(part, lambda x: x["text"]), "\n").alias("text"), countable.alias("countable"))

            return let(F.slice(lines, start, after - start), joined)

        return F.transform(opening, chunk)

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\n(?= *[^ \n])"), described)
    return let(lines, lambda x: let(starts(x), lambda s: cut(x, s)))


def _passages(chunks: Column) -> Column:
    """What is looked for elsewhere to remove a chunk: an array of (place, start, digest).

    A countable chunk is looked for by itself. Any other is a single short line, which may recur
    by chance, so it is looked for together with the chunk before it and with the one after it.
    `place` is the chunk to remove, `start` the first chunk of the text looked for.
    """

    def spans(chunk: Column, i: Column) -> Column:
        def span(start: Column, text: Column) -> Column:
            digest = F.unhex(F.sha2(F.trim(text, F.lit("\n")).cast("binary"), 256))
            return F.struct(i.alias("place"), start.alias("start"), digest.alias("digest"))

        before = F.concat(F.get(chunks, i - 1)["text"], F.lit("\n"), chunk["text"])
        after = F.concat(chunk["text"], F.lit("\n"), F.get(chunks, i + 1)["text"])
        return F.when(chunk["countable"], F.array(span(i, chunk["text"]))).otherwise(F.array(span(i - 1, before), span(i, after)))

    return F.filter(F.flatten(F.transform(chunks, spans)), lambda x: x["digest"].isNotNull())


def drop_repeated_passages(docs: DataFrame, long_words: int = LONG_WORDS, divisor: int = DIVISOR) -> DataFrame:
    """`docs` without the multi-line chunks, and the single lines of `long_words` words or more,
    that an earlier document, or an earlier place in the same one, already holds. A shorter
    single line goes when it repeats together with the chunk before or after it, so nothing is
    left of a document that repeats in full, unless it is one short line.

    Hashes are counted first. Only passages whose hash repeats are then grouped by the SHA-256
    of their bytes, blank lines around them aside, and of each group the occurrence with the
    smallest doc_id and place stays. Counts and choices are pre-aggregated by each task, so a
    chunk in a third of all documents does not gather in one place.

    Adds `removed_chunks`; n_chars, when present, follows the new text. Null text stays null and
    empty text empty. Rows repeated in full count as one document and are treated alike.
    All other columns are passed through.
    """
    key = F.xxhash64("doc_id", "text")
    passages = let(line_chunks(F.col("text"), long_words, divisor), _passages)
    placed = docs.select(key.alias("key"), "doc_id", F.inline(passages))
    hashed = placed.withColumn("hash", F.xxhash64("digest"))
    repeated = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    suspects = stored(hashed.join(repeated, "hash", "left_semi").drop("hash"), "line-dedup")
    here = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", F.col("start").alias("place"))
    first = suspects.groupBy("digest").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = suspects.join(first, "digest").where(here != F.col("first"))
    drops = later.groupBy("key").agg(F.collect_set("place").alias("places"))

    rows = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key")).join(drops, "key", "left")
    kept = F.filter(line_chunks(F.col("doc.text"), long_words, divisor), lambda _, i: ~F.array_contains("places", i))
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda x: x["text"]), "\n"))
    out = rows.select("doc", "places", text.alias("text"))
    length = F.when(F.col("places").isNull(), F.col("doc.n_chars") if "n_chars" in docs.columns else None)
    new = {"text": F.col("text"), "n_chars": length.otherwise(F.char_length("text").cast("long"))}
    same = [new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns if c != "removed_chunks"]
    return out.select(*same, F.coalesce(F.array_size("places"), F.lit(0)).alias("removed_chunks"))


def drop_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages: doc_id, text, n_chars, removed_chunks."""
    return drop_repeated_passages(documents(spark, tables_dir).select("doc_id", "text", "n_chars"))
