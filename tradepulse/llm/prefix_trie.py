"""The trie of conversations that begin alike, with what caching shared beginnings would save.

Conversations may branch off others: such a one starts with the first turns of another. Its
beginnings are never written out. A sequence of turns has a fingerprint that joins like the
sequence does, so those of a branch follow from the fingerprints of the two originals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepulse.llm.corpus import stored
from tradepulse.llm.ordering import placed_in_order, running_totals

# A sequence t0, t1, ... has the fingerprint t0 + t1*b + t2*b**2 + ... modulo a prime, in four
# lanes with a base b each: 124 bits.
PRIME = 2**31 - 1
BASES = (1_103_515_245, 69_069_069, 742_938_285, 950_706_376)
LANES = range(len(BASES))
_NOTHING = hashlib.sha256().hexdigest()


def _power(base: int, exponent: Column) -> Column:
    """base ** exponent modulo the prime, for exponents from 0 to 2**40."""
    factors = F.array(*(F.struct(F.lit(2**k).alias("bit"), F.lit(pow(base, 2**k, PRIME)).cast("long").alias("factor")) for k in range(40)))
    return F.aggregate(
        factors, F.lit(1).cast("long"), lambda x, f: F.when(exponent.bitwiseAND(f["bit"]) != 0, x * f["factor"] % PRIME).otherwise(x)
    )


def _same_text(turns: DataFrame) -> None:
    """Fails when two different turns have one hash (expected once in 10**18 corpora of 10**9 turns)."""
    found = turns.groupBy("turn").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("role", "text") for f in (F.min, F.max)))
    if not found.where("min_role != max_role OR min_text != max_text").isEmpty():
        raise ValueError("two different turns have the same hash")


def _originals(turns: DataFrame) -> DataFrame:
    """Each turn with its place, size of its conversation, length, and the fingerprints of the
    turns before it (`before`) and up to it (`upto`)."""
    said = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    hashed = said.withColumn("number", F.col("turn")).withColumn(
        "turn", F.array(*(F.pmod(F.xxhash64(F.lit(k), "role", "text"), F.lit(PRIME)) for k in LANES))
    )
    _same_text(hashed)
    short = hashed.select("conv_id", "number", "role", F.substring("text", 1, 64).alias("head"), "turn", F.char_length("text").alias("chars"))
    placed = placed_in_order(short, "conv_id", ["number", "role", "head", "turn"], "prefix-trie")
    terms = placed.withColumns({f"t{k}": F.col("turn")[k] * _power(BASES[k], F.col("place")) % PRIME for k in LANES})
    kept = terms.withColumn("term", F.array(*(f"t{k}" for k in LANES)))
    before = F.array(*(F.col(f"t{k}") % PRIME for k in LANES))
    upto = F.array(*((F.col(f"t{k}") + F.col("term")[k]) % PRIME for k in LANES))
    summed = running_totals(kept, "conv_id", [f"t{k}" for k in LANES])
    return stored(summed.select("conv_id", "place", "size", "turn", "chars", before.alias("before"), upto.alias("upto")), "prefix-trie")


def _beginnings(originals: DataFrame, branches: DataFrame) -> DataFrame:
    """All beginnings of all branches: conv_id, depth, node and parent (fingerprints), turn, chars,
    and whether it is the whole branch."""
    nothing = F.array(*(F.lit(0).cast("long") for _ in LANES))
    base = originals.withColumnRenamed("conv_id", "base_id")
    heads = branches.join(base, "base_id").where("place < head")
    taken = heads.groupBy("conv_id").agg(F.count(F.lit(1)).alias("taken"), F.max_by("upto", "place").alias("start"))
    own = originals.join(branches, "conv_id")
    skipped = own.where("place = head - 1").select("conv_id", F.col("upto").alias("skipped"))
    sizes = originals.where("place = 0").select("conv_id", "size")
    joints = stored(
        branches.join(taken, "conv_id", "left").join(skipped, "conv_id", "left").join(sizes, "conv_id", "left").select(
            "conv_id", "head", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("start", nothing).alias("start"),
            F.coalesce("skipped", nothing).alias("skipped"), F.greatest(F.coalesce("size", F.lit(0)) - F.col("head"), F.lit(0)).alias("added"),
        ), "prefix-trie",
    )

    def moved(upto: str) -> Column:
        """The fingerprint of a branch up to a turn of its own."""
        back = F.col("head") - F.col("taken")
        parts = []
        for k in LANES:
            own_part = F.pmod(F.col(upto)[k] - F.col("skipped")[k], F.lit(PRIME))
            parts.append((F.col("start")[k] + own_part * _power(pow(BASES[k], -1, PRIME), back)) % PRIME)
        return F.array(*parts)

    roots = joints.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), nothing.alias("node"), F.lit(None).cast("array<long>").alias("parent"),
        F.lit(None).cast("array<long>").alias("turn"), F.lit(0).alias("chars"), (F.col("taken") + F.col("added") == 0).alias("whole"),
    )
    first = heads.join(joints.select("conv_id", "taken", "added"), "conv_id").select(
        "conv_id", F.col("place") + 1, "upto", "before", "turn", "chars", (F.col("added") == 0) & (F.col("place") == F.col("taken") - 1)
    )
    rest = originals.join(joints, "conv_id").where("place >= head").select(
        "conv_id", F.col("place") - F.col("head") + F.col("taken") + 1, moved("upto"), moved("before"), "turn", "chars",
        F.col("place") == F.col("size") - 1,
    )
    return stored(roots.union(first).union(rest), "prefix-trie")


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, joined by commas; rows come sorted by node and id."""
    at, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"depth": pa.array([at[0]], pa.int64()), "node": pa.array([at[1]], pa.list_(pa.int64())),
                                           "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for depth, node, conv_id in zip(*(batch.column(c).to_pylist() for c in ("depth", "node", "conv_id"))):
            if (depth, node) == at:
                digest.update(f",{conv_id}".encode())
                continue
            if at:
                yield row()
            at, digest = (depth, node), hashlib.sha256(str(conv_id).encode())
    if at:
        yield row()


def prefix_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the branches, the empty one included.

    `turns` has conv_id, turn, role and text; turns are ordered by `turn`, null first, then role
    and text. `branches` names each conversation to look at once: conv_id, base_id and head. It
    stands for the first `head` turns of base_id (all if there are fewer, none if there is no
    such conversation), followed by the turns of conv_id after its own first `head`.

    Null role or text counts as empty. Turns without conv_id are left out, repeated turns count
    each time, and other columns are ignored. Beginnings with one fingerprint are checked to have
    the same last turn and the same beginning before it, so they are equal turn by turn. Values
    over a subtree are summed over the conversations that pass a node: each node is counted by
    the smallest of its conversations, so a long conversation costs no more than its turns.

    Returns conv_id (the smallest that begins so), depth, parent_conv_id, n_convs, n_children,
    n_leaves (beginnings in the subtree that nothing continues), saved_tokens (characters of last
    turns that conversations after the first share, over the subtree) and ends_sha256 (digest of
    the ids of conversations that end here).
    """
    rows = _beginnings(_originals(turns), branches.select("conv_id", "base_id", "head"))
    checks = [f(c).alias(f"{f.__name__}_{c}") for c in ("parent", "turn") for f in (F.min, F.max)]
    nodes = stored(
        rows.groupBy("depth", "node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), *checks)
        .withColumnRenamed("min_parent", "parent"), "prefix-trie",
    )
    if not nodes.where("parent != max_parent OR min_turn != max_turn").isEmpty():
        raise ValueError("two different beginnings have the same fingerprint")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, ["depth", "node"], "left").select(
        "conv_id", "depth", "node", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    sums = ["leaves", "saved"]
    owned = stored(running_totals(placed_in_order(counted, "conv_id", ["depth"], "prefix-trie"), "conv_id", sums), "prefix-trie")
    totals = owned.where("place = 0").select("conv_id", *(f"{c}_total" for c in sums))
    passing = rows.join(totals, "conv_id").groupBy("depth", "node").agg(*(F.sum(f"{c}_total").alias(f"{c}_passing") for c in sums))

    ends = rows.where("whole").select("depth", "node", "conv_id").repartition("depth", "node").sortWithinPartitions("depth", "node", "conv_id")
    digests = ends.mapInArrow(_digest_ids, "depth long, node array<long>, ends_sha256 string")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A node's own conversation counts what it owns from here on, each other one all that it owns.
    under = {c: F.coalesce(F.col(f"{c}_passing"), F.lit(0)) - F.col(c) for c in sums}
    return (
        owned.join(passing, ["depth", "node"], "left").join(digests, ["depth", "node"], "left").join(above, ["depth", "parent"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", under["leaves"].alias("n_leaves"), under["saved"].alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
        )
    )
