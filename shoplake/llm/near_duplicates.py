"""Near-duplicate texts by a set-similarity join along chosen paths.

A text is the set of its five-word shingles.  Texts are linked when their
sets overlap enough, and linked texts form groups.

Texts of equal sets are joined first and go on as one.  The others branch
down several independent trees: a node selects two of the minwise tokens
that are kept of each text, and texts with the same tokens go to the same
child.  Similar texts share most tokens and tend to stay together.  Small
nodes are compared exhaustively on full sets, so every link is exact; large
nodes branch on, each text into two children, so that deep paths lose few
pairs.  The trees together find a pair of similarity 0.85 with a
probability above 0.99; groups of many copies are linked many times over.

Where texts are so alike that their tokens don't tell them apart, a node
stays large.  It is first cut into blocks that share one text, which ties
most near copies together at little cost.  Then every two of its texts that
are not in one group yet meet in a node of pairs of blocks, so no link
between groups is missed.  That work grows with the square of the texts
outside the node's main group.

Texts without words are linked with nothing.  Ids that are NULL take part
as copies of others only.  Repeated rows are reported each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected
from shoplake.llm.shingles import scramble, shingle_sets
from shoplake.llm.tables import BATCH_ROWS, prepare_text, written

# Texts are linked when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 85
TREES = 8
# Minwise tokens kept of each text, and those that a step of a tree selects.
TOKENS, FIRST = 64, 2
# Largest node that is compared exhaustively, children that a text of a larger
# node goes to, and steps.  Two children by two tokens each about double a text's
# places and halve their size, so that a step doesn't add to the work.
NODE_TEXTS = 1000
BRANCHES = 2
STEPS = 6

_FACTORS = scramble(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each of TOKENS hash functions."""
    lowest = np.full(TOKENS, 2 ** 64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        block = shingles[at:at + 4096, None] * _FACTORS
        lowest = np.minimum(lowest, block.min(axis=0))
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and minwise tokens of each text's shingle set."""
    for batch in batches:
        sizes, keys, tokens = [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            keys.append(np.array([s.sum(), scramble(s).sum()]).tobytes() if len(s) else None)
            tokens.append(minwise(s))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(tokens)), TOKENS)
             .cast(pa.list_(pa.int32()))], names=["id", "n_shingles", "set_key", "tokens"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: int = SIMILARITY) -> DataFrame:
    """One row per input row: id, n_shingles, component_id (smallest id linked) and kept."""
    prepare_text(docs.sparkSession)
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    sets = written(rows.mapInArrow(
        _describe, "id long, n_shingles long, set_key binary, tokens array<int>"), "shingle-sets")
    alike = (sets.where("set_key is not null").groupBy("set_key", "n_shingles")
             .agg(F.min("id").alias("first"), F.first("tokens").alias("tokens")))
    alike = written(alike, "distinct-sets")
    leaves, large = small_nodes(alike.where("first is not null").select(F.col("first").alias("id"), "tokens"))
    if large is None:
        groups = connected(compare(rows, leaves, similarity))
    else:
        links = written(compare(rows, leaves.unionByName(tied_blocks(large)), similarity), "near-links")
        apart = written(block_pairs(large, connected(links)), "block-pairs")
        groups = connected(links.unionByName(compare(rows, apart, similarity)))
    return (sets.select("id", "n_shingles", "set_key")
            .join(alike.select("set_key", "n_shingles", "first"), ["set_key", "n_shingles"], "left")
            .join(groups.withColumnRenamed("id", "first"), "first", "left")
            .select("id", "n_shingles", F.coalesce("root", "first", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def small_nodes(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Nodes to compare (``node``, ``id``) of at most NODE_TEXTS ids, and those that stay larger."""
    first = F.array(*[F.xxhash64(F.lit(t), *[F.col("tokens")[t * FIRST + i] for i in range(FIRST)])
                      for t in range(TREES)])
    level = texts.select("id", F.explode(first).alias("node"))
    leaves = None
    for step in range(STEPS + 1):
        nodes = level.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("pivot"))
        level = written(level.join(nodes.where("n > 1"), "node"), "tree-level")
        small = level.where(F.col("n") <= NODE_TEXTS).select("node", "id")
        leaves = small if leaves is None else leaves.unionByName(small)
        large = level.where(F.col("n") > NODE_TEXTS)
        if large.isEmpty():
            return leaves, None
        if step < STEPS:
            children = F.array(*[F.xxhash64("node", F.lit(b), *[F.get("tokens", F.pmod(
                F.xxhash64("node", F.lit(b), F.lit(i)), F.lit(TOKENS)).cast("int"))
                for i in range(FIRST)]) for b in range(BRANCHES)])
            level = (large.select("node", "id").join(texts, "id")
                     .select("id", F.explode(children).alias("node")).distinct())
    return leaves, large


def tied_blocks(large: DataFrame) -> DataFrame:
    """Large nodes cut into blocks of about NODE_TEXTS ids, with the smallest id in each."""
    blocks = F.ceil(F.col("n") / NODE_TEXTS)
    own = F.array(F.pmod(F.xxhash64("node", "id"), blocks))
    every = F.sequence(F.lit(0).cast("long"), blocks - 1)
    return large.select(
        "node", "id", F.explode(F.when(F.col("id") == F.col("pivot"), every).otherwise(own)).alias("b")
    ).select(F.xxhash64("node", "b").alias("node"), "id")


def block_pairs(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes of about NODE_TEXTS ids where all texts of a large node meet that ``groups`` leaves apart.

    The texts outside a node's largest group meet each other and that group;
    the texts within it are linked already.
    """
    member = large.select("node", "id").join(groups, "id", "left").select(
        "node", "id", F.coalesce("root", "id").alias("root"))
    nodes = (member.groupBy("node", "root").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("node").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main"))
             .where("n > main.n"))
    half = max(1, NODE_TEXTS // 2)
    outer = F.ceil((F.col("n") - F.col("main.n")) / half)
    inner = F.ceil(F.col("main.n") / half)
    spot, within = F.xxhash64("node", "id"), F.col("root") == F.col("main.root")
    return (member.join(nodes, "node")
            .select("node", "id", F.when(within, outer + F.pmod(spot, inner)).otherwise(F.pmod(spot, outer))
                    .alias("own"), F.when(within, outer).otherwise(outer + inner).alias("met"))
            .select("node", "id", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("met") - 1)).alias("b"))
            .where("b != own")
            .select(F.xxhash64("node", F.least("own", "b"), F.greatest("own", "b")).alias("node"), "id"))


def compare(rows: DataFrame, leaves: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that hold each node's linked texts together, from full shingle sets."""
    wanted = leaves.groupBy("id").agg(F.collect_set("node").alias("nodes"))
    texts = rows.join(wanted, "id").dropDuplicates(["id"]).select("id", "text", "nodes")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1))]
            nodes = batch.column(2)
            at = np.repeat(np.arange(len(found)), nodes.value_lengths().to_numpy())
            nodes = nodes.flatten()
            # A text can have very many places, so its copies leave in small batches.
            for first in range(0, len(at), BATCH_ROWS):
                part = at[first:first + BATCH_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [nodes.slice(first, len(part)), batch.column(0).take(pa.array(part)),
                     pa.array([found[i] for i in part], pa.binary())], names=["node", "id", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, sets = None, [], []
        for batch in batches:
            pairs = []
            for at, i, s in zip(*map(pa.Array.to_pylist, batch.columns)):
                if at != node:
                    pairs += forest(ids, sets, similarity)
                    node, ids, sets = at, [], []
                ids.append(i)
                sets.append(np.frombuffer(s, np.uint64))
            yield _pairs(pairs)
        yield _pairs(forest(ids, sets, similarity))

    return (texts.mapInArrow(spread, "node long, id long, shingles binary")
            .repartition("node").sortWithinPartitions("node", "id").mapInArrow(link, "a long, b long"))


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)],
                                      names=["a", "b"])


def forest(ids: list[int], sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Compare all texts of a node; of their links, as many as connect the same texts."""
    if len(ids) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(ids)), sizes)
    shingle = np.concatenate(sets)
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
    count = np.diff(np.append(start, len(shingle)))
    shared = np.zeros((len(ids), len(ids)), np.float32)
    start, count = start[count > 1], count[count > 1]
    width = max(1, 4_000_000 // len(ids))
    for at in range(0, len(start), width):
        s, c = start[at:at + width], count[at:at + width]
        holds = np.zeros((len(ids), len(s)), np.float32)
        column = np.repeat(np.arange(len(s)), c)
        row = owner[np.arange(c.sum()) + np.repeat(s - np.cumsum(c) + c, c)]
        holds[row, column] = 1
        shared += holds @ holds.T
    shared = np.rint(shared).astype(np.int64)
    union = sizes[:, None] + sizes - shared
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    pairs = []
    for i, j in zip(*np.nonzero(np.triu(100 * shared >= similarity * union, 1))):
        a, b = root(i), root(j)
        if a != b:
            parent[b] = a
            pairs.append((ids[i], ids[j]))
    return pairs
