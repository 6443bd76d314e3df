"""Vectors compressed to a few bytes: one codebook entry for each part.

Every part of a vector is replaced by the nearest entry of its codebook.  A
coarse grid cuts the space of a part into cells.  The first part that falls
into a cell finds which entries can be nearest anywhere in it: those that no
other entry beats across the whole cell.  A worker remembers these entries,
and parts of the same cell are compared with them only, exactly.

Components become whole numbers first, so sums, distances and ties don't
depend on how rows are dealt to tasks.  Only codebooks and one sum per entry
reach the driver.

Rows without id, and vectors that are NULL, have another number of
components, or hold NULL or non-finite ones take no part.  With fewer
vectors than entries, codebooks are smaller.  Repeated rows count each
time; columns besides id, vector and label are ignored.  An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import prepare, written
from shoplake.llm.vectors import complete, matrix, totals, whole

# Cells that a worker remembers for a codebook before it starts afresh.
REMEMBERED = 50_000
# Parts compared at once.
TOGETHER = 1024


class Codebook:
    """Entries for one part of the vectors, and those of interest in each grid cell."""

    def __init__(self, entries: np.ndarray, width: int):
        self.entries, self.width = entries, width
        self.lengths = (entries ** 2).sum(axis=1)
        self.apart = np.array([np.abs(entries - e).sum(axis=1) for e in entries])
        self.known: dict[bytes, np.ndarray] = {}

    def _learn(self, cells: np.ndarray) -> None:
        """Remember which entries can be nearest to some point of each cell."""
        middle = cells * self.width + (self.width - 1) / 2
        far = self.lengths - 2 * middle @ self.entries.T
        best = far.argmin(axis=1)
        lead = far - far[np.arange(len(cells)), best][:, None]
        # Across the cell, the difference of two distances changes by this much at most.
        able = lead <= (self.width - 1) * self.apart[best]
        self.known.update((c.tobytes(), np.flatnonzero(a)) for c, a in zip(cells, able))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (ties: the lower) and squared distance of each part."""
        found = [self._some(parts[at:at + TOGETHER]) for at in range(0, len(parts), TOGETHER)]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _some(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cells = parts // self.width
        keys = [c.tobytes() for c in cells]
        new = {k: i for i, k in enumerate(keys) if k not in self.known}
        if new:
            self._learn(cells[list(new.values())])
        able = [self.known[k] for k in keys]
        count = np.array([len(a) for a in able])
        entry, part = np.concatenate(able), np.repeat(np.arange(len(parts)), count)
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        # The least of distance and number together is the nearest with the lowest number.
        least = np.minimum.reduceat(distance * len(self.entries) + entry, np.cumsum(count) - count)
        return least % len(self.entries), least // len(self.entries)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, dims: int = 64,
             scale: int = 1024, width: int = 128, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> DataFrame:
    """The code of each vector: id, label, code, error, label_error and codebooks_sha256.

    Codebooks start as the parts of the ``entries`` smallest ids.  Each round
    assigns all parts to the nearest entry and moves every entry to the mean
    of its parts, rounded down; an unused entry stays.  ``code`` holds two hex
    digits for each part, so there are at most 256 entries.  ``error`` is the
    squared distance, and ``label_error`` its sum over the vectors of a label.
    """
    prepare(vectors.sparkSession)
    size = dims // parts
    if size * parts != dims or not 0 < entries <= 256:
        raise ValueError("parts must divide the components, and codebooks have 1 to 256 entries")
    rows = complete(vectors, dims, id_col, vector_col, label_col)
    first = rows.orderBy("id", "vector").limit(entries).collect()
    books = whole(np.array([r["vector"] for r in first]).reshape(-1, parts, size), scale).swapaxes(0, 1).copy()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each batch with its parts, their entries and distances."""
        known = [Codebook(book, width) for book in books]
        for batch in batches:
            if len(batch):
                cut = whole(matrix(batch.column(1), dims), scale).reshape(len(batch), parts, size)
                found = [book.nearest(cut[:, p]) for p, book in enumerate(known)]
                yield batch, cut, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, cut, entry, _ in coded(batches):
            for p in range(parts):
                n[p] += np.bincount(entry[p], minlength=n.shape[1])
                np.add.at(total[p], entry[p], cut[:, p])
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(n[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"])

    def written_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, entry, distance in coded(batches):
            codes = [c.tobytes().hex() for c in entry.T.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(codes), pa.array(distance.sum(axis=0))],
                names=["id", "label", "code", "error"])

    for _ in range(rounds):
        groups = rows.mapInArrow(summed, "part long, entry long, n long, total array<long>")
        for part, entry, n, *total in totals(groups, ["part", "entry"], size):
            books[part, entry] = [t // n for t in total]
    label = rows.schema[label_col].dataType.simpleString()
    codes = written(rows.mapInArrow(written_out, f"id long, label {label}, code string, error long"), "codes")
    errors = written(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")),
                     "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
