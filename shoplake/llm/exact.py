"""Exact duplicates by deterministic naming of text blocks.

Texts are cut into blocks of fixed size.  The distinct blocks are sorted
within hash partitions and numbered, so equal blocks, and only those, share
an integer name.  Neighbouring names are then paired and the distinct
pairs named in turn, until one name stands for a whole text.  Two texts of
the same number of blocks are equal exactly when their last names are:
nothing rests on a hash being free of collisions.

No block is gathered in one task, however many texts share it.  The
commonest blocks are named first and their names sent to every task; rows
with these blocks are dealt by row number, without the block.  Names of
pairs and groups are written before they are joined, so that adaptive
execution can split a common one.  The number of naming rounds is the
logarithm of the longest text's blocks.

Texts are compared after lower-casing A-Z.  NULL equals the empty text.
Of equal texts the row with the largest id stays; among repeated rows of
that id, one stays; a NULL id is smaller than any other.  Other columns of
the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import lower_ascii, numbered, written

BLOCK_BYTES = 4096
# Blocks named first.  A block of over a thousandth of all rows is always among
# them; together they take COMMON_BLOCKS * BLOCK_BYTES, about 4 MB.
COMMON_BLOCKS = 1000


def _numbered_keys(parts: DataFrame, *key: str) -> DataFrame:
    """The distinct values of ``key``, each with an integer ``name`` from 0."""
    return (parts.select(*key).distinct().sortWithinPartitions(*key)
            .withColumn("name", F.monotonically_increasing_id()))


def _with_block_names(parts: DataFrame) -> DataFrame:
    """``parts`` with ``name``, an integer for each distinct ``block``, in place of the block."""
    mark = F.xxhash64("block")
    marks = (parts.groupBy(mark.alias("mark")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), "mark").limit(COMMON_BLOCKS))
    marks = [r["mark"] for r in marks.collect()]
    # Blocks whose hash equals that of a common one are named here too, each by itself.
    common = written(_numbered_keys(parts.where(mark.isin(marks)), "block")
                     .select("block", (-1 - F.col("name")).alias("early")), "common-blocks")
    others = _numbered_keys(parts.join(F.broadcast(common), "block", "left_anti"), "block")
    # Named rows go by their number instead of the block; should it equal some block, the early name counts.
    key = F.when(F.col("early").isNull(), F.col("block")).otherwise(F.col("row").cast("string").cast("binary"))
    return (parts.join(F.broadcast(common), "block", "left").withColumn("block", key)
            .join(others, "block", "left")
            .withColumn("name", F.coalesce("early", "name")).drop("block", "early"))


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES, row_col: str | None = None) -> DataFrame:
    """One row per input row: row, id, keep_id, group_size, kept and text_sha256.

    ``row`` is the number in ``row_col``, which differs for all rows, or a new
    number that tells the rows of this result apart.
    """
    text = lower_ascii(F.coalesce(docs[text_col].cast("string"), F.lit("")))
    columns = [docs[id_col].alias("id"), text.cast("binary").alias("bytes")]
    rows = docs.select(docs[row_col].alias("row"), *columns) if row_col else numbered(
        docs.select(*columns), "row")
    last = F.greatest(F.floor((F.octet_length("bytes") - 1) / block_bytes), F.lit(0)).cast("int")
    blocks = rows.select(
        "row", "id", (last + 1).alias("n_blocks"), F.sha2("bytes", 256).alias("sha"),
        F.posexplode(F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(
            F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)))).alias("at", "block"))
    # Texts are cut anew for the names and for the join: storing all blocks would take a copy of the corpus.
    # Row numbers come from one of these passes only.
    blocks = blocks.withColumn("sha", F.when(F.col("at") == 0, F.col("sha")))

    parts = written(_with_block_names(blocks).select("row", "id", "n_blocks", "sha", "at", "name"),
                    "block-names")
    whole = parts.where("n_blocks = 1")
    longest = parts.agg(F.max("n_blocks")).first()[0] or 1
    parts, covered = parts.where("n_blocks > 1"), 1
    while covered < longest:
        covered *= 2
        pairs = parts.groupBy("row", (F.floor(F.col("at") / 2)).cast("int").alias("at")).agg(
            F.max("id").alias("id"), F.max("n_blocks").alias("n_blocks"), F.max("sha").alias("sha"),
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        names = written(_numbered_keys(pairs, "left", "right"), "names")
        parts = written(pairs.join(names, ["left", "right"]).select(*whole.columns), "pair-names")
        whole = whole.unionByName(parts.where(F.col("n_blocks") <= covered))
        parts = parts.where(F.col("n_blocks") > covered)

    groups = written(whole.groupBy("n_blocks", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("keep")), "equal-groups")
    return whole.join(groups, ["n_blocks", "name"]).select(
        "row", "id", F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256"))
