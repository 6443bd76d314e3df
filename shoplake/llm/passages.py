"""Removal of passages that occur earlier, by relative Lempel-Ziv parsing.

The corpus is its own reference.  Texts are cut into blocks by their
content: all windows of a given number of words that hold the same anchor,
the run of words with the smallest hash in the window, make up one block.
So equal passages are cut alike wherever they occur.  Blocks whose anchor
occurs once are dropped at once; the first place of every other distinct
block is indexed as reference.

A text is then a sequence of factors.  A factor goes on for as long as whole
blocks are found at an earlier place.  At its ends, where a passage breaks
off inside a block, the reference holds the anchor but not the block, and
single windows are looked up instead.  Factors that overlap or touch become
one span of words to remove.

No step gathers the texts of a common passage.  Blocks are sorted by range
with ties split by place, equal blocks and windows shrink to their first
place in each task, and the tables that are joined are written first, so
that adaptive execution can split a common key.

Earlier means a smaller id (NULL first), or the same text and an earlier
word.  Rows that repeat an id and its text count as one text and get the
same result; different texts of one id are ordered by a hash.  NULL is a
text without words.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.shingles import BLOCK_BYTES, Powers, scramble, word_hashes
from shoplake.llm.tables import prepare_text, utf8, written

WORDS = 20
# Words of an anchor: many enough to be rare unless a passage repeats.
ANCHOR = 5

PLACE = ["id", "version", "start"]
SPANS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


class Runs:
    """Hashes of any runs of words in a list of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, powers: Powers):
        words, self.counts = word_hashes(data, offsets, powers, lower=False)
        up, self.down = powers.upto(len(words) + 1)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((words | np.uint64(1)) * up[:-1])])
        self.first = np.cumsum(self.counts) - self.counts

    def hash(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return scramble((self.total[start + length] - self.total[start]) * self.down[start])


def cut(runs: Runs, words: int) -> tuple[np.ndarray, ...]:
    """Text, start, windows, anchor and content of every block."""
    n = len(runs.total) - 1
    text = np.repeat(np.arange(len(runs.counts)), runs.counts)
    window = np.flatnonzero(np.arange(n) + words <= (runs.first + runs.counts)[text])
    if not len(window):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchors = runs.hash(np.arange(n - ANCHOR + 1), ANCHOR)
    inside = np.lib.stride_tricks.sliding_window_view(anchors, words - ANCHOR + 1)
    at = window + inside.argmin(axis=1)[window]
    block = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    start, count = window[block], np.diff(np.append(block, len(window)))
    return (text[start], start - runs.first[text[start]], count, anchors[at[block]].view(np.int64),
            runs.hash(start, count + words - 1).view(np.int64))


def _parse(words: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
                own = offsets[first:last + 1]
                text, start, count, anchor, block = cut(
                    Runs(data[own[0]:own[-1]], own - own[0], powers), words)
                ids, versions = (batch.column(i).take(pa.array(first + text)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(block), ids, versions, pa.array(start.astype(np.int32)),
                     pa.array(count.astype(np.int32))], names=["anchor", "block", *PLACE, "windows"])
                first = last
    return parse


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose first column occurs more than once, in sorted rows.

    The first and the last row of a task stay too: their like may be in the next task.
    """
    last, single = None, None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.concatenate([[last is None or keys[0] == last], same]) | np.append(same, False)
        if single is not None and keys[0] == last:
            yield single
        last, single = keys[-1], None if keep[-1] else batch.slice(len(batch) - 1)
        yield batch.filter(pa.array(keep))
    if single is not None:
        yield single


def _windows(words: int):
    """Hash and place of every window in the blocks listed for each text."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for i in range(len(batch)):
                ids, versions, texts, blocks = batch.slice(i, 1).columns
                runs = Runs(*utf8(texts), powers)
                anchor, start, count = (x.to_numpy() for x in blocks.flatten().flatten())
                block = np.repeat(np.arange(len(start)), count)
                at = start[block] + np.arange(len(block)) - (np.cumsum(count) - count)[block]
                same = pa.array(np.zeros(len(block), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[block]), pa.array(runs.hash(at, words).view(np.int64)), ids.take(same),
                     versions.take(same), pa.array(at.astype(np.int32))], names=["anchor", "window", *PLACE])
    return windows


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the factors of each text to spans and take these out."""
    for batch in batches:
        counts, found, left, digests = [], [], [], []
        for text, factors in zip(*(batch.column(i).to_pylist() for i in (1, 2))):
            words, spans = text.split(), []
            for start, end in sorted((f["from"], f["to"]) for f in factors or []):
                if spans and start <= spans[-1]["to"]:
                    spans[-1]["to"] = max(spans[-1]["to"], end)
                else:
                    spans.append({"from": start, "to": end})
            edges = [0, *(e for s in spans for e in (s["from"], s["to"])), len(words)]
            kept = b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b])
            counts.append(len(words))
            found.append(spans)
            left.append(kept if spans else None)
            digests.append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, SPANS),
             pa.array(left, pa.binary()), pa.array(digests, pa.string())],
            names=["id", "n_words", "spans", "kept", "kept_sha256"])


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = WORDS) -> DataFrame:
    """One row per input row: id, n_words, spans, kept and kept_sha256.

    ``spans`` are the ranges of words covered by windows of ``words`` words
    that also start earlier.  ``kept`` holds the other words, one space
    between them, and is NULL where no word goes.
    """
    prepare_text(docs.sparkSession)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    place, first = F.struct(*PLACE), F.min(F.struct(*PLACE)).alias("first")

    order = ["anchor", "block", *PLACE]
    blocks = written(
        rows.mapInArrow(_parse(words), f"anchor long, block long, id {kind}, version long, start int, windows int")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_repeated, f"anchor long, block long, id {kind}, version long, start int, windows int"),
        "repeated-anchors")
    reference = written(blocks.groupBy("anchor", "block").agg(
        first, F.max("windows").alias("windows"), F.count(F.lit(1)).alias("n")), "reference-blocks")
    known = (blocks.join(reference.where("n > 1").select("anchor", "block", "first"), ["anchor", "block"])
             .where(place != F.col("first"))
             .select("id", "version", "start", (F.col("start") + F.col("windows") + words - 1).alias("end")))

    # Anchors with several blocks: a passage may begin or end inside them.
    open_ = written(reference.groupBy("anchor").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1")
                    .select("anchor"), "open-anchors")
    ends = reference.join(open_, "anchor").groupBy("first.id", "first.version").agg(
        F.collect_list(F.struct("anchor", "first.start", "windows")).alias("blocks"))
    same = ["id", "version"]
    windows = written(_joined(rows.dropDuplicates(same), ends, "inner").select(*same, "text", "blocks").mapInArrow(
        _windows(words), f"anchor long, window long, id {kind}, version long, start int"), "windows")
    earliest = written(windows.groupBy("anchor", "window").agg(first, F.count(F.lit(1)).alias("n"))
                       .where("n > 1").drop("n"), "first-windows")
    single = (windows.join(earliest, ["anchor", "window"]).where(place != F.col("first"))
              .select("id", "version", "start", (F.col("start") + words).alias("end")))

    factors = written(known.unionByName(single).groupBy(*same).agg(F.collect_list(F.struct(
        F.col("start").cast("long").alias("from"), F.col("end").cast("long").alias("to"))).alias("factors")), "factors")
    return _joined(rows, factors, "left").select("id", F.col("text").cast("binary"), "factors").mapInArrow(
        _removed, f"id {kind}, n_words long, spans array<struct<from:long,to:long>>, kept binary, kept_sha256 string")


def _joined(rows: DataFrame, more: DataFrame, how: str) -> DataFrame:
    """``rows`` with what ``more`` says about their text; a NULL id is an id like any other."""
    more = more.withColumnsRenamed({"id": "of", "version": "of_version"})
    return rows.join(more, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")),
                     how).drop("of", "of_version")
