"""Token-id tables in ORC: documents encoded once, written in id order, read by stripe.

ORC stores the ids with integer run-length encoding, keeps the smallest and largest doc_id of
every stripe and row group, and a Bloom filter on doc_id. A reader therefore splits a file by
stripes and skips those that cannot hold the documents it asks for.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwise.llm.order import with_start
from kerbwise.llm.words import strings
from kerbwise.session import fresh_dir
from kerbwise.sources.tables import Tables

END_ID = 0
CACHED_PIECES = 1 << 18  # in each of two halves; about 100 MB of Python memory
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}
_LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_SIGNS = "\u00A1-\u00A9\u00AB-\u00B1\u00B4\u00B6-\u00B8\u00BB\u00BF\u00D7\u00F7\u2010-\u2027\u2030-\u205E"
_SPACES = "\t-\r "
# The pieces that a byte-level pre-tokeniser makes of texts in these letters, signs and ASCII.
_PIECE = re.compile(
    rf" ?[{_LETTERS}]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^{_LETTERS}0-9{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_FOREIGN = re.compile(rf"[^\x00-\x7F{_LETTERS}{_SIGNS}]")
# Byte-level vocabularies write printable Latin-1 bytes as they are and the others from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_NAMES = {b: 0x100 + n for n, b in enumerate(sorted({*range(0x100)} - {*_PRINTED}))}


class PieceEncoder(dict):
    """Token ids, as little-endian bytes, of the pieces of texts, each encoded once while in use.

    No token reaches from one piece into the next. When `CACHED_PIECES` are held they become the
    older half, from which pieces still in use are taken over; the half before it is forgotten.
    Texts with letters beyond Latin or with the tokenizer's own strings are encoded as a whole, and
    so is every text when the tokenizer is not a plain byte-level one.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        parts = json.loads(tokenizer_json)
        cut = parts["pre_tokenizer"] or {}
        self.plain = (
            parts["model"].get("type", "BPE") == "BPE" and parts["normalizer"] is None
            and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
        )
        self.own = [t["content"] for t in parts["added_tokens"]]

    def whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(_BYTE_NAMES))
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        if len(self) >= CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.plain or _FOREIGN.search(text) or any(own in text for own in self.own):
            return self.whole(text)
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


def token_ids(text: Column | str, tokenizer_file: str) -> Column:
    """Token ids of a text with the end id after them; a null text is empty. The tokenizer's
    definition travels with the job, so executors need no copy of the file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        end = np.asarray([END_ID], "<u4").tobytes()
        rows = [encoder.encode(t) + end for t in strings(texts)]
        offsets = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4"), pa.int32())
        )

    return F.arrow_udf(encode, "array<int>")(text)


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write (doc_id, ids) of every document as ORC files in ascending doc_id order (nulls first).
    Other columns are ignored; repeated rows are written as often as they occur."""
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .select("doc_id", token_ids("text", tokenizer_file).alias("ids"))
        .sortWithinPartitions("doc_id", F.size("ids"))
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The (doc_id, ids) rows of a token table; filters on doc_id skip stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def _crc32(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
    bounds = np.cumsum([0, *ids.value_lengths().to_pylist()])
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())


def document_spans(tokens: DataFrame) -> DataFrame:
    """Where each document lies in the token sequence: doc_id, start (ids before it), n_tokens
    (end id included) and the CRC-32 of its ids as little-endian 32-bit integers."""
    checked = tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_crc32, "long")("ids").alias("ids_crc32"),
    )
    return with_start(checked, "doc_id", "n_tokens", ["n_tokens", "ids_crc32"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def token_spans(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode documents into a new token table in the shared folder; its spans, read back."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "token-table")
    write_token_table(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return document_spans(read_token_table(spark, path))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as a token table: position, length and checksum of each."""
    return token_spans(Tables(spark, root).table("documents"))
