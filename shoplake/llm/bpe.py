"""Byte-pair encoding of whole texts, and decoding.

Token ids travel as one binary value per text: little-endian unsigned
32-bit integers, four bytes a token, the layout of training shards.
Encoding cuts texts into words and backtracks within each word (see
:mod:`shoplake.llm.vocabulary`).  Decoding looks up each id in a table of
offsets into one block that holds the text of all tokens, and copies all
tokens of a batch at once.

NULL and empty texts give no tokens.  Texts of any length are encoded
whole, one at a time.  Repeated rows are encoded each.  Other columns of
the input are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm import vocabulary
from shoplake.llm.tables import prepare_text, texts


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` of every text, as the tokenizer file defines them.

    Special strings inside a text become their special tokens; none are
    added around it.
    """
    prepare_text(docs.sparkSession)
    rows = docs.select(docs[id_col], docs[text_col].cast("string"))
    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, token_ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary.load(tokenizer)
        ids = vocabulary.WordCache(lambda piece: pack(vocab.encode_piece(piece)))
        for batch in batches:
            packed = []
            for text in texts(batch.column(1)):
                found = []
                for part, special in vocab.parts(text):
                    if special is None:
                        found += map(ids.__getitem__, vocab.pieces(part))
                    else:
                        found.append(pack([special]))
                packed.append(b"".join(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary())], names=[id_col, "token_ids"])

    return rows.mapInArrow(run, schema)


def pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class TokenTexts:
    """The text of every token in one block, found by offset."""

    def __init__(self, path: str):
        vocab = vocabulary.load(path)
        with open(path, encoding="utf-8") as file:
            decoder = json.load(file)["decoder"]
        # Without a decoder, token names are joined by spaces.
        self.gap = b"" if decoder else b" "
        letters = vocabulary.printable_bytes()
        parts = [b""] * (max(vocab.names) + 1)
        for i, name in vocab.names.items():
            plain = decoder is None or name in vocab.specials
            raw = name.encode() if plain else bytes(letters[c] for c in name)
            parts[i] = raw + self.gap
        self.block = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, token_ids: bytes) -> str:
        ids = np.frombuffer(token_ids, "<u4")
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ids) else 0
        at = np.arange(total) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.block[at][:max(0, total - len(self.gap))].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def token_texts(path: str) -> TokenTexts:
    """The table of the vocabulary at ``path``, built once per worker process."""
    return TokenTexts(path)


def decode(tokens: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``token_ids`` and the decoded ``text``, special tokens included.

    NULL ``token_ids`` decode to the empty text.
    """
    prepare_text(tokens.sparkSession)
    rows = tokens.select(tokens[id_col], tokens["token_ids"])
    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, token_ids binary, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_texts(tokenizer)
        for batch in batches:
            decoded = [table.decode(b or b"") for b in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(decoded, pa.string())],
                names=[id_col, "token_ids", "text"])

    return rows.mapInArrow(run, schema)
