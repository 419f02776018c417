"""Merkle manifest of a corpus: one digest for all documents, and a proof for each of them.

Documents of one language form a tree, and the roots of these trees form the top tree. A parent
is the digest of up to eight nodes next to each other, written one after the other as hex text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.llm.corpus import documents, let, stored
from tradepulse.llm.ordering import placed_in_order

FAN = 8
BLOCK = FAN**3
HEX = 64

SIBLINGS = "array<struct<left:string,right:string>>"


def leaf_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """Digest of one document. Each value is written with its length, so that no two documents
    are written alike; null is written as "-"."""

    def written(value: Column) -> Column:
        plain = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(plain).cast("string"), F.lit(":"), plain), F.lit("-"))

    return F.sha2(F.concat(*map(written, (doc_id, source, lang, n_chars, text))), 256)


def _parents(level: Column) -> Column:
    """The level above one block's level, both as one string of digests."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (FAN * HEX)) - 1)
    digests = F.transform(runs, lambda i: F.sha2(F.substring(level, (i * FAN * HEX + 1).cast("int"), F.lit(FAN * HEX)), 256))
    return F.array_join(digests, "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of up to 512 neighbouring nodes: tree, block, blocks (of the tree), members
    and levels, each level one string.

    `nodes` has tree, place, size (nodes of the tree), node and item. A block rises as many levels
    as its tree has left, three at most, so its last level is one digest.
    """
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size").agg(
        F.sort_array(F.collect_list(F.struct("place", "node", "item"))).alias("members")
    )
    lowest = F.array_join(F.transform("members", lambda x: x["node"]), "").cast("binary")

    def above(level: Column, nodes_left: int, rest) -> Column:
        return F.when(F.col("size") > nodes_left, let(_parents(level), rest))

    three = let(lowest, lambda a: F.coalesce(
        above(a, 1, lambda b: F.coalesce(
            above(b, FAN, lambda c: F.coalesce(
                above(c, FAN * FAN, lambda d: F.array(a, b, c, d)), F.array(a, b, c))),
            F.array(a, b))),
        F.array(a)))
    return stored(grouped.select("tree", "block", F.ceil(F.col("size") / BLOCK).alias("blocks"), "members", three.alias("levels")), "merkle")


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node in its run, for each level of its block."""

    def flanks(level: Column, k: Column) -> Column:
        at = F.floor(F.pmod(place, F.lit(BLOCK)) / F.pow(F.lit(FAN), k)).cast("int")
        in_run = F.pmod(at, F.lit(FAN))
        left = F.substring(level, (at - in_run) * HEX + 1, in_run * HEX)
        right = F.substring(level, (at + 1) * HEX + 1, (FAN - 1 - in_run) * HEX)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _opened(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Each member of each block with its siblings up to the top of its tree."""
    members = blocks.join(above, ["tree", "block"]).select("*", F.inline("members"))
    siblings = F.concat(_siblings(F.col("levels"), F.col("place")), "siblings")
    return members.select("tree", "item", "node", siblings.alias("siblings"), "top")


def _above(blocks: DataFrame) -> DataFrame:
    """What lies above each block in its tree: tree, block, siblings, top."""
    roots = blocks.select("tree", F.col("block").alias("place"), F.col("blocks").alias("size"),
                          F.element_at("levels", -1).cast("string").alias("node"), F.col("block").alias("item"))
    if blocks.where("blocks > 1").isEmpty():
        return roots.select("tree", F.col("item").alias("block"), F.array().cast(SIBLINGS).alias("siblings"), F.col("node").alias("top"))
    higher = _blocks(roots)
    return _opened(higher, _above(higher)).select("tree", F.col("item").alias("block"), "siblings", "top")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest of all siblings, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document's leaf digest, the root of its language's tree, the root of all, and the
    siblings that prove the document to belong to that root (see `fold`).

    Leaves of a language ascend by doc_id, null first. Nodes are handled in aligned blocks of 512
    that keep each level as one string; the blocks' roots are the nodes of the next round, so no
    task holds more than a block, however large a language is. A tree of one leaf is that leaf.

    Null and empty values have different digests. Rows repeated in full are leaves of their own,
    as are rows with one doc_id, ordered by their digests. An empty table gives no rows. `docs`
    needs doc_id, source, lang, n_chars and text; columns named in `keep` are passed through, all
    others are ignored.

    Returns doc_id, leaf, subroot, root, siblings and the columns of `keep`.
    """
    leaf = leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    tree = F.struct(F.col("lang").isNotNull().alias("named"), F.coalesce("lang", F.lit("")).alias("lang"))
    kept = F.struct("doc_id", *keep)
    leaves = stored(docs.select(tree.alias("tree"), leaf.alias("node"), kept.alias("item"), "doc_id"), "merkle")
    placed = placed_in_order(leaves, "tree", ["doc_id", "node"], "merkle")
    blocks = _blocks(placed)
    above = stored(_above(blocks), "merkle")

    subroots = above.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("item"), F.col("top").alias("node"))
    top_blocks = _blocks(placed_in_order(subroots, "tree", ["item"], "merkle"))
    roots = _opened(top_blocks, _above(top_blocks)).select(
        F.col("item").alias("tree"), F.col("siblings").alias("last"), F.col("top").alias("root")
    )
    ways = above.join(roots, "tree").select("tree", "block", F.concat("siblings", "last").alias("siblings"), F.struct("top", "root").alias("top"))
    return _opened(blocks, ways).select(
        "item.doc_id", F.col("node").alias("leaf"), F.col("top.top").alias("subroot"), "top.root", "siblings", *(f"item.{c}" for c in keep)
    )


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents."""
    return manifest(documents(spark, tables_dir))
