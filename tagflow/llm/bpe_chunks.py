"""Encode and decode texts with a BPE vocabulary, once for each chunk that documents share.

A rolling hash of the text cuts it into chunks, so equal passages give equal chunks wherever they
stand. Documents that share a line are brought to one task, which encodes each distinct chunk once.
A cut can fall inside a word. So the text from the last space before a cut to the first one after
it is encoded again as a whole: a space always ends a word of this vocabulary, which makes the
joined result agree exactly with that of the whole text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tagflow.llm import arrays

#: Bytes that the rolling hash sees, and one cut in so many bytes.
WINDOW, SPACING = 16, 1024
#: Bytes of text that are cut into chunks at once.
SLICE_BYTES = 512 << 10
#: Words that a worker keeps encoded: when half as many are new, those not used since the last time go.
KEPT_WORDS = 250_000
#: Bytes of chunks that a worker keeps encoded before it starts afresh.
KEPT_BYTES = 16 << 20
#: Bytes of the longest word that is kept: without spaces, a whole text is one word.
LONGEST_KEPT = 100

#: Token ids (little-endian, 4 bytes each) and the text that they decode to.
Encoded = tuple[bytes, str]


class ChunkEncoder:
    """Encodes texts under one vocabulary file whose words end at spaces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if self._tokenizer.encode("a b", add_special_tokens=False).ids != [
            i for w in "ab" for i in self._tokenizer.encode(w, add_special_tokens=False).ids
        ]:
            raise ValueError(f"{path}: words of this vocabulary do not end at spaces")
        self._words: dict[bytes, Encoded] = {}
        self._older: dict[bytes, Encoded] = {}
        self._chunks: dict[bytes, tuple[bytes, Encoded | None, bytes]] = {}
        self._bytes = 0

    def _word(self, word: bytes) -> Encoded:
        found = self._older.get(word)
        if found is None:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}i", *ids), self._tokenizer.decode(ids, skip_special_tokens=False)
        if len(word) <= LONGEST_KEPT:
            if len(self._words) >= KEPT_WORDS // 2:
                self._older, self._words = self._words, {}
            self._words[word] = found
        return found

    def _join(self, parts: list[Encoded]) -> Encoded:
        return b"".join([ids for ids, _ in parts]), " ".join([text for ids, text in parts if ids])

    def _encode(self, text: bytes) -> Encoded:
        known, word = self._words, self._word
        return self._join([known.get(w) or word(w) for w in text.split(b" ") if w])

    def _chunk(self, chunk: bytes) -> tuple[bytes, Encoded | None, bytes]:
        """A chunk's part before its first space, what lies between, and its part after the last."""
        found = self._chunks.get(chunk)
        if found is None:
            a, b = chunk.find(b" "), chunk.rfind(b" ")
            found = (chunk, None, b"") if a < 0 else (chunk[:a], self._encode(chunk[a:b]), chunk[b + 1 :])
            self._bytes += 6 * len(chunk)
            if self._bytes > KEPT_BYTES:
                self._chunks.clear()
                self._bytes = 0
            self._chunks[chunk] = found
        return found

    def encode(self, text: bytes, cuts: list[int]) -> Encoded:
        """The whole text's ids and their decoded text; `cuts` are where its chunks end."""
        parts, open_ = [], b""
        for a, b in zip([0, *cuts], [*cuts, len(text)]):
            start, inner, end = self._chunk(text[a:b])
            open_ += start
            if inner is not None:
                parts += [self._encode(open_), inner]
                open_ = end
        return self._join([*parts, self._encode(open_)])


@cache
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def content_cuts(data: np.ndarray) -> np.ndarray:
    """Where the hash of the bytes before it makes a cut, never inside a character."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    hashes = arrays.Hashes(arrays.byte_values(data)).of(slice(0, len(data) - WINDOW), slice(WINDOW, len(data)))
    cuts = np.flatnonzero(hashes % np.uint64(SPACING) == 0) + WINDOW
    return cuts[data[cuts] & 0xC0 != 0x80]


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """The columns of `docs` with `ids` (array of int) and `decoded` in place of `text`.

    `vocabulary` is a word-wise BPE file of the tokenizers library that every executor can read.
    No tokens are added around a text, and none is cut. A null text is empty: no ids, no text.
    Columns of `docs` must not be named `ids` or `decoded`.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    string = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Copies share most lines and so, mostly, the line with the least hash. Adaptive execution
    # splits what is too large for a task, as any place will do.
    line = F.array_min(F.transform(F.split(string, "\n"), lambda x: F.xxhash64(x)))
    found = docs.select(row.alias("row"), string.alias("text"), line.alias("line")).hint("rebalance", "line").drop("line")
    schema = StructType([found.schema["row"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary).encode
        for batch in arrays.slices(batches, "text", SLICE_BYTES):
            data, at = arrays.utf8(batch["text"])
            cuts, raw = content_cuts(data), data.tobytes()
            of = np.searchsorted(cuts, at, "right").tolist()
            cuts, at = cuts.tolist(), at.tolist()
            found = [
                encode(raw[a:b], [c - a for c in cuts[i:j] if c < b]) for a, b, i, j in zip(at, at[1:], of, of[1:])
            ]
            ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in found)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join([ids for ids, _ in found]), "<i4"))
            columns = [batch["row"], pa.ListArray.from_arrays(pa.array(ends), ids), pa.array([t for _, t in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return found.mapInArrow(run, schema).select("row.*", "ids", "decoded")


def encoded_digest(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, and hashes of the decimal ids and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_documents(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded_digest(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
