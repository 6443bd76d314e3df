"""Passages that occur more than once in a corpus, found through a parse into phrases.

A rolling hash over the text triggers phrases: all strings of LENGTH bytes
that share their smallest gram hash and start side by side form one phrase.
What triggers lies inside the string, so two equal strings always fall into
phrases of the same key, wherever they stand.  The corpus is thus reduced
to a dictionary of distinct phrases and a parse that lists where they occur.

A phrase that occurs twice repeats as a whole.  Different phrases of one
key may still share strings.  Equal strings lie alike around their trigger,
so each phrase is cut into cells: up to STEP strings that start side by
side, seen from the trigger.  All strings of a cell have a core in common
and differ only in the few bytes around it, which fit into one number.
Where all cells of one core are equal they repeat as a whole; only where a
core has several surroundings are single strings counted.  At every level Spark counts equal
values, so no group of phrases ever meets in one task, however many texts
share a passage.  Text that occurs once is not looked at byte by byte.

Texts are UTF-8 bytes and NULL is empty.  Strings never cross texts; they
may overlap within one.  Texts shorter than LENGTH repeat nothing, an empty
table gives an empty result, and very long texts are cut into phrases like
all others.  Every repeated row repeats the other.  Other columns of the
input are ignored, whatever their names.  Phrases and cells are told apart
by two 64-bit hashes each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.shingles import BLOCK_BYTES, Powers, scramble
from shoplake.llm.tables import numbered, prepare_text, utf8, written

# Length of the strings that must not repeat, and of the grams that trigger phrases.
LENGTH = 200
GRAM = 64
# Strings of one cell, and the bytes that they have in common.
STEP = 8
CORE = LENGTH - STEP + 1
CELL = ("core long, top int, bottom int, left long, right long, row long, `from` long, whole boolean")


def totals(data: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which :func:`string_hashes` takes the hash of any part of ``data``."""
    up, down = powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return total, down


def string_hashes(total: np.ndarray, down: np.ndarray, length: int) -> np.ndarray:
    """Hash of every string of ``length`` bytes."""
    return (total[length:] - total[:-length]) * down[:len(total) - length]


def phrases(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, ...]:
    """The phrases of a block of texts.

    Gives text number, start, number of strings, key, content hash, and
    whether the phrase may hold one string twice.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none, none.astype(bool)
    total, down = totals(data, powers)
    grams = scramble(string_hashes(total, down, GRAM))
    low = _slide(grams, np.minimum)
    text = np.searchsorted(offsets, np.arange(len(low)), "right") - 1
    inside = np.arange(len(low)) + LENGTH <= offsets[text + 1]
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    count = np.add.reduceat(inside, start).astype(np.int64) if len(start) else none
    content = scramble((total[start + count + LENGTH - 1] - total[start]) * down[start]
                       + count.astype(np.uint64))
    # A gram triggers if it is the smallest of some string around it.  Where one
    # triggers again close by, a phrase may hold the same string twice.
    edge = np.zeros(LENGTH - GRAM, np.uint64)
    triggers = np.flatnonzero(_slide(np.concatenate([edge, low, edge]), np.maximum) == grams)
    close = np.flatnonzero((grams[triggers[1:]] == grams[triggers[:-1]]) & (np.diff(triggers) < LENGTH))
    marks = np.zeros(len(data) + 1, np.int64)
    np.add.at(marks, np.maximum(triggers[close] - LENGTH, 0), 1)
    np.add.at(marks, triggers[close + 1] + 1, -1)
    marked = np.concatenate([[0], np.cumsum(np.cumsum(marks) > 0)])
    again = marked[start + count] > marked[start]
    return (text[start], start - offsets[text[start]], count, low[start].view(np.int64),
            content.view(np.int64), again)


def _slide(values: np.ndarray, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest value over the grams of every string of LENGTH bytes."""
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        rows, first = batch.column(0).to_numpy(), 0
        while first < len(rows):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
            cut = offsets[first:last + 1]
            text, start, count, key, content, again = phrases(data[cut[0]:cut[-1]], cut - cut[0], powers)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[first:last][text]), pa.array(key), pa.array(content),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(again)],
                names=["row", "key", "phrase", "start", "n_strings", "again"])
            first = last


def cells(data: np.ndarray, offsets: np.ndarray, key: np.ndarray, powers: Powers
          ) -> tuple[np.ndarray, ...]:
    """The cells of phrases that lie one after the other in ``data``.

    Gives phrase number, place of the first string, core hash, the bytes that
    the first and the last string reach before the core (``top`` and
    ``bottom``), and the bytes before and after the core as numbers whose
    lowest byte lies next to the core.
    """
    total, down = totals(data, powers)
    grams = scramble(string_hashes(total, down, GRAM))
    phrase = np.repeat(np.arange(len(key)), np.diff(offsets))
    triggers = np.flatnonzero(grams == key[phrase[:len(grams)]])
    string = np.flatnonzero(np.arange(len(data)) + LENGTH <= offsets[phrase + 1])
    trigger = triggers[np.searchsorted(triggers, string)]
    core = trigger - (trigger - string) // STEP * STEP
    new = np.ones(len(string), bool)
    new[1:] = (core[1:] != core[:-1]) | (phrase[string[1:]] != phrase[string[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(string)) - 1
    core = core[first]
    top, bottom = core - string[first], core - string[last]
    left, right = np.zeros((2, len(core)), np.int64)
    for k in range(STEP - 1):
        before, after = k < top, k < STEP - 1 - bottom
        left[before] |= data[core[before] - 1 - k].astype(np.int64) << 8 * k
        right[after] |= data[core[after] + CORE + k].astype(np.int64) << 8 * k
    hashes = scramble((total[core + CORE] - total[core]) * down[core])
    return phrase[string[first]], string[first], hashes.view(np.int64), top, bottom, left, right


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of the phrases listed for each text."""
    powers = Powers()

    def cut(listed: list[tuple]) -> pa.RecordBatch:
        key, row, start, whole, parts = zip(*listed)
        offsets = np.cumsum([0, *map(len, parts)])
        key, row, start, whole = map(np.array, (key, row, start, whole))
        phrase, at, core, top, bottom, left, right = cells(
            np.frombuffer(b"".join(parts), np.uint8), offsets, key.view(np.uint64), powers)
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (
                core, top.astype(np.int32), bottom.astype(np.int32), left, right, row[phrase],
                start[phrase] + at - offsets[phrase], whole[phrase])],
            names=["core", "top", "bottom", "left", "right", "row", "from", "whole"])

    for batch in batches:
        listed, size = [], 0
        for row, text, wanted in zip(*map(pa.Array.to_pylist, batch.columns)):
            for p in wanted:
                part = text[p["start"]:p["start"] + p["n_strings"] + LENGTH - 1]
                listed.append((p["key"], row, p["start"], p["whole"], part))
                size += len(part)
                if size >= BLOCK_BYTES:
                    yield cut(listed)
                    listed, size = [], 0
        if listed:
            yield cut(listed)


def _shared(found: DataFrame) -> DataFrame:
    """Byte ranges of cells, or of single strings in them, that occur more than once."""
    content = F.xxhash64("top", "bottom", "left", "right")
    cores = (found.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min(content).alias("low"),
                                       F.max(content).alias("high"))
             .where("n > 1").select("core", (F.col("low") != F.col("high")).alias("several")))
    found = written(found.join(cores, "core"), "shared-cells")
    copies = found.where("not several and not whole").select(
        "row", "from", (F.col("from") + F.col("top") - F.col("bottom") + LENGTH).alias("to"))

    # A string is its core with STEP - 1 bytes around it, some before and the others after.
    string = F.expr(f"""shiftleft(cast(before AS long), 56)
        | shiftleft(`right` & (shiftleft(1L, 8 * ({STEP - 1} - before)) - 1), 8 * before)
        | (`left` & (shiftleft(1L, 8 * before) - 1))""")
    strings = (found.where("several").select("*", F.explode(F.sequence("bottom", "top")).alias("before"))
               .select("core", string.alias("string"), "row", "whole",
                       (F.col("from") + F.col("top") - F.col("before")).alias("from")))
    again = (strings.groupBy("core", "string").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("core", "string"))
    return copies.unionByName(
        strings.where("not whole").join(again, ["core", "string"], "left_semi")
        .select("row", "from", (F.col("from") + LENGTH).alias("to")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the ranges of each text and remove them."""
    for batch in batches:
        merged, kept = [], []
        for text, ranges in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
            spans: list[list[int]] = []
            for r in sorted((r["from"], r["to"]) for r in ranges or []):
                if spans and r[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], r[1])
                else:
                    spans.append(list(r))
            merged.append([{"from": a, "to": b} for a, b in spans])
            edges = [0, *(e for s in spans for e in s), None]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else None)
        digests = [hashlib.sha256(k).hexdigest() if k is not None else d
                   for k, d in zip(kept, batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(merged, SPANS), pa.array(kept, pa.binary()),
             pa.array(digests, pa.string())], names=["id", "n_bytes", "spans", "kept", "kept_sha256"])


SPANS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes, spans, kept and kept_sha256.

    ``spans`` are the maximal byte ranges covered by strings of LENGTH bytes
    that also start elsewhere.  ``kept`` holds the bytes outside them, and
    is NULL where the text stays as it is.
    """
    prepare_text(docs.sparkSession)
    rows = written(numbered(docs.select(docs[id_col].alias("id"), F.coalesce(
        docs[text_col].cast("string"), F.lit("")).alias("text")), "row"), "numbered-texts")
    parse = written(rows.select("row", "text").mapInArrow(
        _parse, "row long, key long, phrase long, start int, n_strings int, again boolean"),
        "parse")
    keys = (parse.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again"))
            .where("n > 1 or again").select("key"))
    parse = written(parse.join(keys, "key"), "shared-parse")

    dictionary = parse.groupBy("key", "phrase").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start")).alias("seen"),
        F.max("n_strings").alias("n_strings"), F.max("again").alias("again"))
    several = (dictionary.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again"))
               .where("n > 1 or again").select("key"))
    wanted = dictionary.join(several, "key").groupBy(F.col("seen.row").alias("row")).agg(
        F.collect_list(F.struct("key", "seen.start", "n_strings", (F.col("n") > 1).alias("whole")))
        .alias("wanted"))
    whole = (parse.join(dictionary.where("n > 1").select("key", "phrase"), ["key", "phrase"])
             .select("row", F.col("start").cast("long").alias("from"),
                     (F.col("start") + F.col("n_strings") + LENGTH - 1).cast("long").alias("to")))
    found = written(rows.select("row", F.col("text").cast("binary")).join(wanted, "row")
                    .mapInArrow(_cells, CELL), "phrase-cells")
    ranges = whole.unionByName(_shared(found)).groupBy("row").agg(
        F.collect_list(F.struct("from", "to")).alias("ranges"))

    # Texts without repeats need not leave Spark.
    as_is = F.col("ranges").isNull()
    return rows.join(ranges, "row", "left").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(as_is, F.sha2("text", 256)).alias("sha"), F.when(~as_is, F.col("text").cast("binary")).alias("text"),
        "ranges").mapInArrow(
        _cut, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, "
              "spans array<struct<from:long,to:long>>, kept binary, kept_sha256 string")
