"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepulse.llm.corpus import documents, stored, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
SALTS = 32
STEPS = 60
TILT_LIMIT = 1e6


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MAX_COPIES) -> DataFrame:
    """Words each source should give, from one row per source: source, source_size.

    Sources in code-point order, null last, take `weights` in turn and share `share` times all
    words by them. No source gives more than `most` times its size; what that leaves is shared
    among the others by weight. In order of size over weight, the level at which the rest of
    the words meets the rest of the weights is highest where the last full source stands.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "limit", F.col("source_size") * F.lit(float(most))
    )
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", rest / F.sum("weight").over(onward))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _rate(tilt: Column, size: Column, mean: Column, most: int) -> Column:
    """Copies of a document: exponential in its size, saturating at `most`; 1 at tilt 0."""
    power = F.greatest(F.least(-tilt * size / mean, F.lit(600.0)), F.lit(-600.0))
    return most / (1.0 + (most - 1) * F.exp(power))


def _newton_step(cells: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """`sources` with each tilt that doesn't meet its target yet moved by one step of Newton's method
    on the convex dual, kept inside a shrinking bracket.

    The sums over documents are decimal, so they don't depend on the order in which tasks finish.
    """
    rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most)
    words = F.col("size") * F.col("n") * rate
    slope = words * (1 - rate / most) * F.col("size") / F.col("mean")
    sums = (
        cells.where("size > 0").alias("c").join(sources.where("NOT met").alias("s"), F.expr("c.source <=> s.source"))
        .groupBy("s.source").agg(F.sum(words.cast("decimal(28,6)")).alias("words"), F.sum(slope.cast("decimal(28,6)")).alias("slope"))
    )
    excess = F.col("words").cast("double") - F.col("target")
    low = F.when(excess > 0, F.col("low")).otherwise(F.col("tilt"))
    high = F.when(excess > 0, F.col("tilt")).otherwise(F.col("high"))
    newton = F.col("tilt") - excess / F.greatest(F.col("slope").cast("double"), F.lit(1e-9))
    near = F.abs(excess) <= F.greatest(F.lit(0.5), F.col("target") * 1e-9)
    moved = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
    stays = F.col("met") | near
    return sources.alias("s").join(sums.alias("w"), F.expr("s.source <=> w.source"), "left").select(
        "s.source", "source_size", "target", "mean", F.when(stays, F.col("tilt")).otherwise(moved).alias("tilt"),
        F.when(stays, F.col("low")).otherwise(low).alias("low"), F.when(stays, F.col("high")).otherwise(high).alias("high"), stays.alias("met"),
    )


def _solve_tilts(cells: DataFrame, sources: DataFrame, most: int, steps: int) -> DataFrame:
    """`sources` (source, source_size, target, mean) with the tilt at which the expected words meet the
    target. All sources take a step together; of each step, only whether any is left is read back."""
    full = F.col("target") >= F.col("source_size") * float(most)
    tilts = sources.select(
        "*", F.when(full, TILT_LIMIT).otherwise(0.0).alias("tilt"), F.lit(-TILT_LIMIT).alias("low"), F.lit(TILT_LIMIT).alias("high"), full.alias("met")
    )
    for _ in range(steps):
        tilts = stored(_newton_step(cells, tilts, most), "mixing")
        if tilts.where("NOT met").isEmpty():
            break
    return tilts


def _whole_copies(cells: DataFrame, tilts: DataFrame, most: int) -> DataFrame:
    """Whole copies for all documents of each source and size together: source, size, n, copies.

    Expected copies are added up from the longest size on, and each size gets what the rounded sum
    grows by. That leaves a source at most half of its longest document off its target; its shortest
    documents make up for it, to about half of the size at which they suffice.
    """
    longest = Window.partitionBy("source").orderBy(F.desc("size"))
    shortest = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    due = F.sum(F.col("n") * _rate(F.col("tilt"), F.col("size"), F.col("mean"), most)).over(longest)
    rated = cells.where("size > 0").alias("c").join(tilts.alias("t"), F.expr("c.source <=> t.source")).select(
        "c.source", "size", "n", "target", "tilt", "mean"
    )
    rounded = rated.withColumn("upto", F.round(due).cast("long")).withColumn(
        "copies", F.col("upto") - F.lag("upto", 1, 0).over(longest)
    )
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("source"))
    room = F.when(F.col("missing") > 0, F.col("n") * most - F.col("copies")).otherwise(F.col("copies")) * F.col("size")
    spare = rounded.withColumn("missing", missing).withColumn("room", room)
    left = F.abs("missing") - F.coalesce(F.sum("room").over(shortest), F.lit(0))
    change = F.round(F.greatest(F.least(left, F.col("room")), F.lit(0)) / F.col("size")).cast("long") * F.signum("missing").cast("long")
    return spare.select("source", "size", "n", (F.col("copies") + change).alias("copies"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MAX_COPIES, steps: int = STEPS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How often each document enters a mix in which every source gives its target of words.

    Of all rates that meet a source's target, the mix takes those closest to one copy each in
    relative entropy: rates exponential in a document's size, held under `most`. As a rate
    depends on source and size only, Newton's method runs on the count of documents by source
    and size. Each step is one grouped sum over these counts, for all sources at once.
    Rates become whole copies; documents of one source and size share them as evenly as
    possible, in the order of a hash of doc_id, so a rerun takes the same ones.

    Null text has size 0 and is never taken; a null source is a source of its own. Repeated
    rows are separate documents. Other columns are ignored, but for those in `keep`.

    Returns doc_id, source, size, source_size, target, taken (words, copies counted), copies, and
    the columns in `keep`.
    """
    spread = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(SALTS)).alias("salt"), *keep
    )
    sized = stored(spread, "mixing")
    shares = sized.groupBy("source", "size", "salt").agg(F.count(F.lit(1)).alias("members"))
    cells = stored(shares.groupBy("source", "size").agg(F.sum("members").alias("n")), "mixing")
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    mean = F.greatest(F.col("s.source_size") / F.col("documents"), F.lit(1.0))
    wanted = sources.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        "s.source", "s.source_size", "target", mean.alias("mean")
    )
    tilts = _solve_tilts(cells, stored(wanted, "mixing"), most, steps)
    copies = stored(_whole_copies(cells, tilts, most), "mixing")

    upto = Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, 0)
    split = shares.withColumn("upto", F.sum("members").over(upto)).alias("s").join(
        copies.alias("c"), F.expr("s.source <=> c.source AND s.size = c.size")
    )
    part = F.expr("(c.copies * s.upto) div c.n - (c.copies * (s.upto - s.members)) div c.n")
    dealt = split.select("s.source", "s.size", "s.salt", "s.members", part.alias("part"))
    place = Window.partitionBy("source", "size", "salt").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = sized.withColumn("place", F.row_number().over(place)).alias("d")
    chosen = ranked.join(dealt.alias("p"), F.expr("d.source <=> p.source AND d.size = p.size AND d.salt = p.salt"), "left")
    number = F.coalesce(F.expr("p.part div p.members + if(d.place <= p.part % p.members, 1, 0)"), F.lit(0).cast("long"))
    return (
        chosen.select("d.doc_id", "d.source", "d.size", number.alias("copies"), *(F.col(f"d.{c}") for c in keep))
        .alias("x")
        .join(tilts.alias("t"), F.expr("x.source <=> t.source"))
        .select(
            "x.doc_id", "x.source", "x.size", "t.source_size", "t.target", (F.col("size") * F.col("copies")).alias("taken"), "copies",
            *(F.col(f"x.{c}") for c in keep),
        )
    )


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with the default weights takes from each document."""
    return mix_sources(documents(spark, tables_dir))
