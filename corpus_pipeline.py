"""From raw documents to encoded training text, in stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that is
written before the next stage reads it.  ``root`` is the folder of tables
that ``docs`` comes from; toxicity labels are read there.  All stages but
the last keep the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bpe, exact, mixing, near_duplicates, toxicity
from shoplake.llm.queries import tokenizer_file, toxicity_model
from shoplake.llm.tables import numbered, read, written

# Documents that score this much or more are rejected.
TOXIC = 0.5
# Documents are near duplicates when they share this percentage of their shingles or more.
SIMILAR = 80
# Column that numbers documents while copies are looked for.
ROW = "document_row"
# Columns that stages add for a while; the documents' own columns of these names are left alone.
ADDED = ("toxicity", ROW, "uses", "use", "places")
# Up to this many dropped rows are sent to every task (about 30 MB); more are joined by a shuffle.
SENT_ROWS = 1_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_own_names(stage: Stage) -> Stage:
    """``stage`` with the documents' columns named like its own ones set aside."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        aside = {c: f"documents_own_{c}" for c in ADDED if c in docs.columns}
        done = stage(spark, docs.withColumnsRenamed(aside), root)
        return done.withColumnsRenamed({v: k for k, v in aside.items()})
    return run_stage


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose number is in ``dropped``."""
    dropped = written(dropped, "dropped-rows")
    few = dropped.count() <= SENT_ROWS
    return rows.join(F.broadcast(dropped) if few else dropped, ROW, "left_anti").drop(ROW)


@_with_own_names
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that a model learned from the labels holds for toxic."""
    scored = toxicity.add_toxicity(docs, toxicity_model(docs, read(spark, root, "labels")))
    return scored.where(F.col("toxicity") < TOXIC).select(*docs.columns)


@_with_own_names
def drop_equal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = written(numbered(docs, ROW), "numbered-documents")
    return _without(rows, exact.equal_texts(rows, row_col=ROW).where("not kept").select(F.col("row").alias(ROW)))


@_with_own_names
def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near duplicates."""
    rows = written(numbered(docs, ROW), "numbered-documents")
    groups = written(near_duplicates.near_duplicates(rows, id_col=ROW, similarity=SIMILAR).select(
        F.col("id").alias(ROW), "component_id", "kept"), "similar-documents")
    shared = groups.where("not kept").select("component_id").distinct()
    members = written(groups.join(shared, "component_id", "left_semi").join(rows.select(ROW, "doc_id"), ROW),
                      "similar-groups")
    kept = (members.groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
            .select(f"first.{ROW}"))
    return _without(rows, members.select(ROW).join(kept, ROW, "left_anti"))


@_with_own_names
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources, so that these count for more."""
    mixed = mixing.mix(docs)
    return mixed.withColumn("use", F.explode(F.sequence(F.lit(1).cast("long"), "uses"))).select(
        *docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_equal),
    ("near duplicates", drop_similar),
    ("source mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
