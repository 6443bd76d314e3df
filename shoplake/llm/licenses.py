"""Licence statements in texts, found through a positional index of rare words.

The index maps each licence word to the templates that hold it and its
place in them.  Rarity is measured over all texts.  A text that holds the
rarest word of some template has all its licence words looked up; each
posting proposes a place where the template would start, and words that
agree on a place add up.  A template counts where its mandatory phrase
stands word for word and enough of its weight agrees.

Texts are lower-cased (A-Z) and cut into words of letters, digits and
non-ASCII characters.  NULL and empty texts have no words, no labels and
score 0.  Repeated rows are scanned each; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import lower_ascii, numbered, written

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose every place is counted: (label, phrase).
NAMED = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Further templates: (label, text, mandatory phrase within the text).
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software", "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted", "redistribution and use in source and binary forms"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("cc-by", "creative commons attribution", "creative commons attribution"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
]
# Share of a template's weight that must agree on one place.
AGREEMENT = 0.8


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts all places of the NAMED phrases, ``first_word`` and
    ``last_word`` are their smallest and largest start (words from 0).
    ``score`` is the largest share of a template's weight found in place.
    """
    spark = docs.sparkSession
    templates = ([(label, phrase.split(), phrase.split(), True) for label, phrase in NAMED]
                 + [(label, text.split(), key.split(), False) for label, text, key in TEMPLATES])
    vocabulary = sorted({w for _, words, _, _ in templates for w in words})
    number = F.create_map(*[F.lit(x) for i, w in enumerate(vocabulary) for x in (w, i)])

    words = F.split(lower_ascii(F.coalesce(docs[text_col].cast("string"), F.lit(""))), SEPARATORS)
    rows = numbered(docs.select(docs[id_col].alias("id"), words.alias("words")), "row")
    lead = (F.element_at("words", 1) == "").cast("int")
    tail = ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    known = F.filter(F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(
        w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
    found = written(rows.select(
        "row", "id", (F.size("words") - lead - tail).cast("long").alias("n_words"),
        F.transform(known, lambda h: F.struct(number[h["word"]].alias("word"),
                                              (h["at"] - lead).alias("at"))).alias("hits")),
        "licence-words")

    texts_with = {r["word"]: r["n"] for r in found.select(
        F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    n_texts = max(found.count(), 1)
    weight = [math.log((1 + n_texts) / (1 + texts_with.get(i, 0))) + 1e-6
              for i in range(len(vocabulary))]

    postings, rarest = [], set()
    for t, (_, text, key, _) in enumerate(templates):
        start = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
        ids = [vocabulary.index(w) for w in text]
        rarest.add(max(ids, key=weight.__getitem__))
        total = sum(weight[i] for i in ids)
        postings += [(t, i, at, weight[i] / total, start <= at < start + len(key), len(key))
                     for at, i in enumerate(ids)]
    index = spark.createDataFrame(
        postings, "template int, word int, place int, share double, key boolean, n_key int")
    labels = spark.createDataFrame([(t, label, base) for t, (label, _, _, base) in
                                    enumerate(templates)], "template int, label string, base boolean")

    # The index and the labels have a fixed number of rows, whatever the input.
    places = (found.where(F.exists("hits", lambda h: h["word"].isin(sorted(rarest))))
              .select("row", F.explode("hits").alias("hit"))
              .select("row", "hit.word", "hit.at").join(F.broadcast(index), "word")
              .groupBy("row", "template", (F.col("at") - F.col("place")).alias("start"))
              .agg(F.sum("share").alias("share"), F.count_if("key").alias("n_found"),
                   F.max("n_key").alias("n_key")))
    stands = (F.col("n_found") == F.col("n_key")) & (F.col("share") >= AGREEMENT)
    base = stands & F.col("base")
    results = places.join(F.broadcast(labels), "template").groupBy("row").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"),
        F.collect_set(F.when(stands, F.col("label"))).alias("labels"),
        F.max("share").alias("score"))
    joined = F.concat_ws(",", F.array_sort("base_labels")), F.concat_ws(",", F.array_sort("labels"))
    return found.select("row", "id", "n_words").join(results, "row", "left").select(
        "id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        joined[0].alias("base_labels"), joined[1].alias("labels"),
        F.least(F.coalesce("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
