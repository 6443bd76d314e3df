"""The corpus pipeline, stage by stage and as a whole, on made-up documents."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import bpe

# Columns named like those that stages add for a while.
SCHEMA = ("doc_id long, text string, source string, toxicity string, document_row int, uses string, use long, "
          "component_id long")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Documents with copies, near copies and toxic texts, and labels for most of them."""
    rng = random.Random(9)
    calm, own = [f"calm{i}" for i in range(300)], (None, 5, "u", 7, 8)
    texts = [" ".join(rng.choices(calm, k=60)) for _ in range(300)]
    toxic = set(range(0, 300, 4))
    texts = [t + " grobnik fulzark" * 3 if i in toxic else t for i, t in enumerate(texts)]
    texts += [texts[1].upper(), texts[1], texts[2] + " end", None, "", " "]
    rows = [(i, t, "small" if i % 10 == 1 else "large", "mine", *own[1:]) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in range(300) if i % 7]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_decides_on_what_came_before(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, stages = docs.columns, dict(corpus_pipeline.STAGES)
    left = {"documents": docs}
    for name in list(stages)[:-1]:
        docs = left[name] = corpus_pipeline.written(stages[name](spark, docs, root), "stage")
        assert docs.columns == columns
        assert {tuple(r)[3:] for r in docs.collect()} == {("mine", 5, "u", 7, 8)}
    ids = {name: Counter(r["doc_id"] for r in rows.collect()) for name, rows in left.items()}
    toxic = set(range(0, 300, 4))
    assert set(ids["toxicity"]) == set(range(306)) - toxic
    # Of equal texts the largest id stays, of similar ones the smallest; NULL equals the empty text.
    assert set(ids["exact duplicates"]) == set(ids["toxicity"]) - {1, 300, 303}
    assert set(ids["near duplicates"]) == set(ids["exact duplicates"]) - {302}
    assert set(ids["source mixture"]) == set(ids["near duplicates"])
    assert max(ids["source mixture"].values()) == 2 and ids["source mixture"][3] == 1


def test_the_whole_pipeline_gives_tokens(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, root).collect()
    assert len(rows) > 220
    for r in rows[:40]:
        assert bytes(r["token_ids"]) == bytes(bpe.pack(library.encode(
            texts[r["doc_id"]], add_special_tokens=False).ids))


def test_dropped_rows_are_joined_either_way(spark, root, monkeypatch):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sent = corpus_pipeline.drop_equal(spark, docs, root).collect()
    monkeypatch.setattr(corpus_pipeline, "SENT_ROWS", 0)
    assert Counter(sent) == Counter(corpus_pipeline.drop_equal(spark, docs, root).collect())


def test_stages_take_empty_tables(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).isEmpty()
