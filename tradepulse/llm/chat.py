"""Chat transcripts as training windows of bounded length, with a loss mask on new assistant text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepulse.sources.tables import read_table

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
CHARS_PER_TOKEN = 4

# A turn is written as "### <role>\n<text>\n</turn>\n". A control string inside a text gets one
# more backslash than it had; a marker never follows a backslash, as a line break precedes it.
_CONTROL = r"(\\*(?:###|</turn>))"
_ESCAPED = r"\\(\\*(?:###|</turn>))"
_TURN_END = "\n</turn>\n"


def conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat turns: conv_id, turn, role, text."""
    return read_table(spark, tables_dir, "conversations")


def escape(text: Column) -> Column:
    """`text` with its control strings marked as plain text."""
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1")


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order; `upto` is the running token count."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.concat(F.lit("### "), F.url_encode(role), F.lit("\n")).alias("header"),
        escape(text).alias("body"),
    )
    chars = F.char_length("header") + F.char_length("body") + len(_TURN_END)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    counted = written.withColumn("tokens", F.ceil(chars / CHARS_PER_TOKEN)).withColumn("upto", F.sum("tokens").over(order))
    return counted.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("upto", "tokens", "role", "header", "body"))).alias("turns")
    )


def format_chats(
    turns: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    target_role: str = "assistant",
) -> DataFrame:
    """Training windows of every conversation; each turn is new in exactly one window.

    Running token counts cut a conversation at turn borders, so that a system turn at its
    start, repeated in every window, up to `history_tokens` of earlier turns, and the new turns
    fit `window_tokens`. A turn is never cut: one that is longer makes a longer window. The
    loss mask covers the text of new `target_role` turns only, so a repeated target is read
    but not learnt again. Tokens are estimated as four characters each.

    Null text or role counts as empty, turns with one number are ordered by role and text, and
    a null conv_id is a conversation like others. Other columns are ignored. A conversation
    must fit one row, as its turns are formatted together.

    Returns conv_id, window (from 0), formatted, new_from (code points before the first new
    turn) and loss_spans, an array of (start, length) in code points of `formatted`.
    """
    head = F.element_at("turns", 1)
    led = _numbered_turns(turns).withColumn("system_tokens", F.when(head["role"] == "system", head["tokens"]).otherwise(0))
    room = F.greatest(F.lit(window_tokens - history_tokens) - F.col("system_tokens"), F.lit(1))

    def begun(i: Column) -> Column:
        return F.element_at("turns", i)["upto"] - F.element_at("turns", i)["tokens"]

    def cut(starts: Column, i: Column) -> Column:
        full = F.element_at("turns", i)["upto"] - begun(F.element_at(starts, -1)) > room
        return F.when(full & (i > F.element_at(starts, -1)), F.concat(starts, F.array(i))).otherwise(starts)

    spans = led.withColumn("starts", F.aggregate(F.sequence(F.lit(1), F.size("turns")), F.array(F.lit(1)), cut))
    each = spans.select("conv_id", "turns", "starts", "system_tokens", F.posexplode("starts").alias("window", "start")).withColumn(
        "size", F.coalesce(F.get("starts", F.col("window") + 1), F.size("turns") + 1) - F.col("start")
    )
    sums = each.withColumn("before", begun(F.col("start")))
    earlier = F.filter(
        F.slice("turns", F.lit(1), F.col("start") - 1),
        lambda t: ((t["upto"] == t["tokens"]) & (F.col("system_tokens") > 0))
        | (F.col("before") - t["upto"] + t["tokens"] <= history_tokens),
    )
    parts = sums.select("conv_id", "window", earlier.alias("earlier"), F.slice("turns", F.col("start"), F.col("size")).alias("new"))

    def written(part: str) -> Column:
        return F.array_join(F.transform(part, lambda t: F.concat(t["header"], t["body"], F.lit(_TURN_END))), "")

    texts = parts.select("conv_id", "window", "new", written("earlier").alias("context"), written("new").alias("fresh"))
    sized = texts.withColumn("new_from", F.char_length("context"))

    def mask(state: Column, t: Column) -> Column:
        start = state["at"] + F.char_length(t["header"])
        length = F.char_length(t["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(_TURN_END)).alias("at"),
            F.when(t["role"] == target_role, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    none = F.array().cast("array<struct<start:int,length:int>>")
    masked = F.aggregate("new", F.struct(F.col("new_from").alias("at"), none.alias("spans")), mask, lambda s: s["spans"])
    return sized.select("conv_id", "window", F.concat("context", "fresh").alias("formatted"), "new_from", masked.alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, parsed from their text and loss masks alone.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (all text under the mask), formatted_chars.
    """
    fresh = F.substring("formatted", F.col("new_from") + 1, F.char_length("formatted"))
    pieces = F.split(fresh, _TURN_END)
    parsed = windows.select("*", F.slice(pieces, F.lit(1), F.size(pieces) - 1).alias("pieces"))

    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        role = F.url_decode(F.substring(line, F.lit(5), F.char_length(line)))
        text = F.substring(piece, F.char_length(line) + 2, F.char_length(piece))
        return F.concat(role, F.lit("\n"), unescape(text), F.lit("\n"))

    learnt = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    found = parsed.select(
        "conv_id",
        "window",
        F.size("pieces").alias("turns"),
        F.array_join(F.transform("pieces", turn), "").alias("said"),
        F.array_join(learnt, "").alias("learnt"),
        F.char_length("formatted").alias("chars"),
    )
    whole = found.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window", "said", "learnt"))).alias("windows"),
        F.sum("chars").alias("formatted_chars"),
    )
    joined = whole.select(
        "*",
        F.array_join(F.transform("windows", lambda w: w["said"]), "").alias("said"),
        F.array_join(F.transform("windows", lambda w: w["learnt"]), "").alias("learnt"),
    )
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
