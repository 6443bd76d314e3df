"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 and 1
and normalised: 1 keeps the natural shares, 0 gives all sources the same
weight.  The exponent is found by narrowing an interval until the most
repeated source is repeated ``max_repeats`` times, relative to the least
repeated one, which is used once.  So every document appears at least once.
A target entropy asks for less: the exponent then stays as near to 1 as the
evenness of the weights allows, within the same limit of repeats.

Weights become whole documents by permutations.  A source that is due 2.3
times its tokens is used in two full permutations and in the first part of
a third one.  The cut is exact to one document: documents are dealt to
blocks by the order key of the permutation, block sums find the block that
the budget ends in, and the rows of that block alone are added up one by
one.  No source is ever gathered in one task.

Every use has a place between 0 and 1.  The permutations of a source follow
each other at even steps, so that sorting by place gives a training order
in which any stretch holds all sources at about their weights.

Tokens are read from a column of counts, or taken as the UTF-8 bytes of the
text; a NULL count is 0.  A NULL source is a source
of its own.  NULL and empty texts weigh nothing: they stay once for each
full permutation.  Repeated rows with equal id and text share their place
in the order and are taken or left together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import written

# Largest number of times that the tokens of a source are used.
MAX_REPEATS = 2.0
# Blocks a permutation is cut into.
BLOCKS = 1024
# Exponents tried per pass, and passes; each pass narrows the interval so many times.
GRID, PASSES = 32, 5


def exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, evenness: float | None = None) -> float:
    """Exponent for the ``tokens`` of each source.

    It is the smallest at which no source exceeds ``max_repeats``: a source is
    repeated in proportion to tokens ** (exponent - 1).  With ``evenness``, the
    entropy of the weights as a share of the largest possible, it is larger
    where that suffices.
    """
    power, sources = F.col("power"), sources.where("tokens > 0")
    repeats = F.pow("tokens", power - 1)
    limit = _smallest(sources, F.max(repeats) / F.min(repeats), max_repeats)
    if evenness is None:
        return limit
    weight = F.pow("tokens", power)
    entropy = F.log(F.sum(weight)) - F.sum(weight * power * F.log("tokens")) / F.sum(weight)
    most = F.log(F.count(F.lit(1)).cast("double"))
    return max(limit, _smallest(sources, F.when(most > 0, entropy / most).otherwise(0.0), evenness))


def _smallest(sources: DataFrame, measure: Column, most: float) -> float:
    """Smallest exponent from 0 to 1 at which ``measure``, which falls with it, is ``most`` or less; else 1.

    Each pass tries a grid of exponents in one aggregation.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / GRID
        grid = F.array(*[F.lit(low + i * step) for i in range(GRID + 1)])
        tried = (sources.select("tokens", F.explode(grid).alias("power"))
                 .groupBy("power").agg(measure.alias("measure")).collect())
        within = [r["power"] for r in tried if r["measure"] <= most]
        high = min(within, default=high)
        low = max(low, high - step)
    return high


def mix(docs: DataFrame, max_repeats: float = MAX_REPEATS, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", seed: int = 17,
        evenness: float | None = None, tokens_col: str | None = None) -> DataFrame:
    """All rows of ``docs`` with ``uses``, how often each appears in the mixture, and ``places``, where.

    Columns ``uses`` and ``places`` of the input are replaced; all others stay.
    """
    tokens = docs[tokens_col] if tokens_col else F.octet_length(docs[text_col].cast("string"))
    tokens = F.coalesce(tokens.cast("long"), F.lit(0))
    order = F.xxhash64(F.lit(seed), docs[id_col].cast("string"), docs[text_col])
    rows = docs.select(docs[source_col].alias("source"), tokens.alias("tokens"), order.alias("key"))
    blocks = written(rows.groupBy("source", _block("key")).agg(F.sum("tokens").alias("tokens")),
                     "source-blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    power = exponent(sources, max_repeats, evenness)

    # The least repeated source, the one with most tokens, is used once.
    most = sources.agg(F.max("tokens")).first()[0] or 1
    repeats = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / most, power - 1)).otherwise(1.0)
    budget = sources.select(
        F.col("source").alias("of"), F.floor(repeats + 1e-9).alias("full"), repeats.alias("repeats"),
        ((repeats - F.floor(repeats + 1e-9)) * F.col("tokens")).alias("budget"))

    # Where the budget left after full permutations ends: a block, then a key.
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (blocks.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .join(budget, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") <= F.col("budget"))
                   & (F.col("budget") < F.col("before") + F.col("tokens")))
            .select("of", "full", F.col("block").alias("last"), (F.col("budget") - F.col("before"))
                    .alias("left")))
    inside = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (rows.withColumn("at", _block("key"))
            .join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("at") == F.col("last")))
            .withColumn("sum", F.sum("tokens").over(inside)).where(F.col("sum") <= F.col("left"))
            .groupBy("of").agg(F.max("key").alias("cut")))
    # One row for each source and block: the last key that is used once more.
    plan = (blocks.select("source", F.col("block").alias("at"))
            .join(budget.select("of", "full", "repeats"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .join(ends.select("of", "last"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of"), "at", "full", "repeats",
                    F.when(F.col("at") < F.col("last"), F.lit(2 ** 63 - 1))
                    .when(F.col("at") == F.col("last"), F.col("cut")).alias("upto")))
    uses = F.col("full") + F.coalesce(F.col("key") <= F.col("upto"), F.lit(False)).cast("long")
    # The order key as a share of all keys: how far into its permutation a document stands.
    within = F.col("key") / F.lit(2.0 ** 64) + 0.5
    places = F.transform(F.sequence(F.lit(1).cast("long"), uses), lambda use: F.least(
        (use - 1 + within) / F.col("repeats"), F.lit(1.0)))
    kept = [c for c in docs.columns if c not in ("uses", "places")]
    # The documents of a large source meet the plan in many tasks, one block at a time.
    return (docs.select(F.struct(*[docs[c] for c in kept]).alias("doc"),
                        docs[source_col].alias("source"), order.alias("key"))
            .withColumn("block", _block("key"))
            .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
            .select("doc.*", uses.alias("uses"), places.alias("places")))


def _block(key: str) -> Column:
    """Block of an order key; blocks follow the order of the keys."""
    return (F.shiftright(F.col(key), 54) + BLOCKS // 2).cast("int").alias("block")
