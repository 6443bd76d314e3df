"""Token counts of whole texts by a two-tier lookup on the map side.

Texts are cut into pieces at spaces.  The words that a vocabulary holds
whole are the commonest of the text it was learned from.  Their token
counts form a compact table that every worker gets; its size is that of
the vocabulary, whatever the corpus.  A piece that is not in the table is
encoded once per worker and kept in the worker's cache.  So texts are read
once, and no piece ever leaves its task.  The table affects the speed
alone: a count is the same whether its pieces come from the table or not.

NULL and empty texts have no tokens and no bytes.  Each repeated row is
counted; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm import vocabulary
from shoplake.llm.tables import prepare_text, texts


def whole_words(vocab: vocabulary.Vocabulary) -> dict[str, int]:
    """Pieces of text that the vocabulary holds as tokens, with the token count of each."""
    known = {}
    for symbols in vocab.tokens:
        word = bytes(ord(c) & 255 for c in symbols).decode("utf-8", "ignore")
        # A token that ends a word stands for the word with and without a space before it.
        for piece in ({word, " " + word} if vocab.suffix else {word}):
            if piece and vocab.pieces(piece)[-1] == piece and "\0" not in piece:
                known[piece] = len(vocab.encode_piece(piece))
    # The table has a byte for each count.
    return {piece: n for piece, n in known.items() if n < 256}


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    Special strings inside a text count as their special tokens; none are
    added around it.
    """
    spark = docs.sparkSession
    prepare_text(spark)
    rows = docs.select(docs[id_col], docs[text_col].cast("string"))
    common = whole_words(vocabulary.load(tokenizer))
    table = spark.sparkContext.broadcast(("\0".join(common), bytes(common.values())))
    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary.load(tokenizer)
        names, counts = table.value
        first = dict(zip(names.split("\0"), counts))
        counted = TwoTiers(first, lambda piece: len(vocab.encode_piece(piece)))
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in texts(batch.column(1)):
                n = 0
                for part, special in vocab.parts(text):
                    n += 1 if special is not None else sum(
                        map(counted.__getitem__, vocab.pieces(part)))
                n_tokens.append(n)
                n_bytes.append(len(text.encode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=[id_col, "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, schema)


class TwoTiers(vocabulary.WordCache):
    """Counts from the common table, and from a cache for all other pieces."""

    def __init__(self, common: dict[str, int], make):
        super().__init__(make)
        self.common = common
        self.update(common)

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.common)
        value = self[piece] = self.make(piece)
        return value
