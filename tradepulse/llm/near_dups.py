"""Near-duplicate documents: an exact Jaccard join on word shingles by token-group matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.llm.components import connected_components
from tradepulse.llm.corpus import documents, stored
from tradepulse.llm.shingles import mix, shingle_set, text_bytes

WIDTH = 5
PERCENT = 80
BANDS = 54
BAND_ROWS = 4
PIECE = 256
GROUP = 16

_FACTORS = np.random.default_rng(3).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """Keys that similar sets are likely to share: hashes of `BAND_ROWS` minima each.

    Sets with a Jaccard similarity of 0.8 share none of the 54 keys with a chance of
    (1 - 0.8**4)**54, less than one in a million millions.
    """
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(tokens), 2000):
        np.minimum(least, (tokens[None, start:start + 2000] * _FACTORS[:, None]).min(axis=1), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * np.uint64(31) + row)
    return keys


def set_id(tokens: np.ndarray) -> np.int64:
    """One number for a whole set."""
    places = np.arange(1, len(tokens) + 1, dtype=np.uint64)
    return mix(np.array([np.sum(mix(tokens + places))], np.uint64)).view(np.int64)[0]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, keys = [], [], []
        for data in text_bytes(batch.column("text")):
            tokens = shingle_set(data, WIDTH)
            sizes.append(len(tokens))
            ids.append(set_id(tokens) if len(tokens) else None)
            keys.append(band_keys(tokens).view(np.int64) if len(tokens) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "row_key", "n_shingles", "set_id", "keys"],
        )


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, data in enumerate(text_bytes(batch.column("text"))):
            tokens = shingle_set(data, WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id").slice(i, 1), pa.array([tokens.tobytes()], pa.binary())], ["set_id", "tokens"]
            )


class _Matrix:
    """Which tokens occur in which of a few sets or groups of sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.tokens = np.unique(np.concatenate(sets))
        self.has = np.zeros((len(sets), len(self.tokens) + 1), bool)
        for row, tokens in zip(self.has, sets):
            row[np.searchsorted(self.tokens, tokens)] = True

    def overlap(self, query: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.tokens, query)
        found = at[self.tokens[np.minimum(at, len(self.tokens) - 1)] == query]
        return np.count_nonzero(self.has[:, found], axis=1)


def linked_sets(ids: list[int], sets: list[np.ndarray], queries: list[bool], members: list[bool]) -> list[tuple[int, int]]:
    """Links that join up all similar sets, between queries and members, of one piece.

    Members are put into groups of similar sets, and a matrix stores which tokens each group's
    union holds. A query can only be similar to a member of a group whose union holds 80% of
    the query's tokens; only such groups are opened. Links within a part that is joined up
    already are left out.
    """
    order = sorted((i for i in range(len(ids)) if members[i]), key=lambda i: (sets[i][0], len(sets[i])))
    groups = [order[k:k + GROUP] for k in range(0, len(order), GROUP)]
    if not groups:
        return []
    unions = _Matrix([np.unique(np.concatenate([sets[i] for i in group])) for group in groups])
    opened: dict[int, _Matrix] = {}
    sizes = np.array([len(s) for s in sets])
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for q in (i for i in range(len(ids)) if queries[i]):
        for g in np.flatnonzero(100 * unions.overlap(sets[q]) >= PERCENT * sizes[q]):
            group = groups[g]
            if all(root(i) == root(q) for i in group):
                continue
            if g not in opened:
                opened[g] = _Matrix([sets[i] for i in group])
            common = opened[g].overlap(sets[q])
            for k in np.flatnonzero(100 * common >= PERCENT * (sizes[q] + sizes[group] - common)):
                a, b = root(q), root(group[k])
                if a != b:
                    parent[a] = b
                    links.append((ids[q], ids[group[k]]))
    return links


def _link_piece(table: pa.Table) -> pa.Table:
    first = {}
    for i, value in enumerate(table.column("set_id").to_pylist()):
        first.setdefault(value, i)
    rows = table.take(list(first.values()))
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows.column("tokens")]
    ids, query, member = (rows.column(c).to_pylist() for c in ("set_id", "query", "member"))
    links = linked_sets(ids, sets, query, member)
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _distinct_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each token of a batch of sets once, with one of the sets and in how many it is."""
    for batch in batches:
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column("tokens")]
        if sets:
            tokens, first, n = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
            owner = np.repeat(batch.column("set_id").to_numpy(), [len(x) for x in sets])[first]
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(owner), pa.array(n)], ["token", "set_id", "n"])


def _reach(sets: DataFrame) -> DataFrame:
    """How large a set can be that is similar to each of `sets`: set_id, size, reach.

    Tokens that no other set has can't be shared. Sets of sizes n and m with a similarity of 80%
    share at least 80/180 of n + m, so with c tokens to share, m is at most 2.25 c - n.
    """
    owned = sets.mapInArrow(_distinct_tokens, "token long, set_id long, n long")
    single = owned.groupBy("token").agg(F.sum("n").alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
    alone = single.groupBy("set_id").agg(F.count(F.lit(1)).alias("alone"))
    size = F.octet_length("tokens") / 8
    shared = size - F.coalesce("alone", F.lit(0))
    return sets.join(alone, "set_id", "left").select("set_id", size.alias("size"), (shared * (100 + PERCENT) / PERCENT - size).alias("reach"))


def _similar_sets(described: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between different sets that join up all similar ones: a, b."""
    one = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    keys = described.where("n_shingles > 0").select("set_id", F.explode("keys").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader < last")
    near = stored(keys.join(leaders, "key").select("leader", "set_id").distinct(), "near-dups")

    wanted = near.select("set_id").distinct().join(one, "set_id")
    texts = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key")).join(wanted, "row_key").select("set_id", "text")
    tokens = stored(texts.mapInArrow(_tokens, "set_id long, tokens binary"), "near-dups")

    counts = near.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("pieces"))
    # Pieces are dealt anew for each leader, so that sets which meet in one join up those of another.
    placed = near.join(counts, "leader").withColumn("piece", F.pmod(F.xxhash64("set_id", "leader"), F.col("pieces")))
    links = "a long, b long"

    # First every piece of a neighbourhood, with the leader among them.
    lead = placed.where("set_id = leader").select("leader", "set_id", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    inner = placed.select("leader", "set_id", "piece").union(lead).distinct().withColumns({"query": F.lit(True), "member": F.lit(True)})
    within = stored(inner.join(tokens, "set_id").groupBy("leader", "piece").applyInArrow(_link_piece, links), "near-dups")

    # Then, across pieces, the sets outside the largest component of their neighbourhood, unless
    # they hold too much of their own to be similar to any set there.
    wide = placed.where("pieces > 1")
    measured = _reach(wide.select("set_id").distinct().join(tokens, "set_id"))
    roots = connected_components(within).toDF("set_id", "root")
    own = stored(wide.join(measured, "set_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "near-dups")
    parts = own.groupBy("leader", "root").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("smallest"))
    largest = parts.groupBy("leader").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.min("smallest").alias("smallest"))
    can_link = F.col("reach") >= F.greatest("smallest", F.col("size") * PERCENT / 100)
    loose = stored(own.join(largest, "leader").where((F.col("root") != F.col("largest")) & can_link).select("leader", "set_id", "pieces"), "near-dups")
    blocks = loose.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("blocks"))
    asked = loose.join(blocks, "leader").select(
        "leader", F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), "set_id",
        F.lit(True).alias("query"), F.lit(False).alias("member"),
    )
    others = wide.join(blocks, "leader").select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "piece", "set_id", F.lit(False).alias("query"), F.lit(True).alias("member")
    )
    sides = asked.union(others).groupBy("leader", "block", "piece", "set_id").agg(F.max("query").alias("query"), F.max("member").alias("member"))
    across = sides.join(tokens, "set_id").groupBy("leader", "block", "piece").applyInArrow(_link_piece, links)
    return within.union(across)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents joined by links of Jaccard similarity 0.8 or more on 5-word shingles.

    Documents with equal sets are one node. Nodes that share a min-hash key with a leader form
    its neighbourhood, which is cut into pieces of about 256 sets. In each piece a
    token-group matrix bounds how much of a set each group of similar sets can hold, and only
    groups within the bound are opened and compared exactly. In neighbourhoods of many pieces
    only sets that aren't joined to their leader are compared with the other pieces, so a huge
    family of near copies costs one comparison for each copy.

    Texts without words are linked with nothing. Null text counts as empty; repeated rows are
    equal documents; a null doc_id never names a component unless all its members lack one.
    Other columns are ignored.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable by links).
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, n_shingles long, set_id long, keys array<long>"
    described = stored(rows.mapInArrow(_describe, schema), "near-dups")
    roots = connected_components(_similar_sets(described, docs)).toDF("set_id", "root")
    named = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    rooted = named.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(components, "root").select("set_id", "component_id")
    return described.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate component."""
    return near_duplicates(documents(spark, tables_dir))
