"""Count the tokens that a byte-level BPE vocabulary gives a text, without making the tokens.

The vocabulary is compiled into a deterministic transducer over bytes. Reading one more byte moves
it to another state and changes the number of tokens of what was read by the count on that
transition. States are built when a text first reaches them and are kept by the Python worker.

Long texts are cut into chunks. A chunk's map from the state before it to the state after it and
the count is constant but for its two edges, which stay text until the maps are composed; as
composition is associative, chunks can be counted apart and folded in any grouping.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagflow.llm import arrays

_SPACE = r"\t-\r \x85\xa0  -     　"
#: How the vocabulary splits a text into pieces that are encoded apart.
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Characters of a long text that are counted at a time.
CHUNK = 1 << 16
#: Counts of words, transitions and pairs that a worker keeps before it starts afresh.
KEPT = 400_000
#: Characters of the longest word whose count is kept: without spaces, a whole text is one word.
LONGEST_KEPT = 100


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Token counts of pieces of text under one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self._ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in file["added_tokens"]) or r"(?!)")
        # The vocabulary as a tree of bytes: children of each node, and the token that ends there.
        self._children: list[dict[int, int]] = [{}]
        self._token: list[bytes | None] = [None]
        known = {t["content"] for t in file["added_tokens"]}
        for token in map(raw, (t for t in file["model"]["vocab"] if t not in known)):
            node = 0
            for b in token:
                if b not in self._children[node]:
                    self._children[node][b] = len(self._children)
                    self._children.append({})
                    self._token.append(None)
                node = self._children[node][b]
            self._token[node] = token
        self._words: dict[str, int] = {}
        self._fit: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        self._states: list[tuple] = [((0, None, 0),)]
        self._ids: dict[tuple, int] = {self._states[0]: 0}
        self._moves: dict[int, tuple[int, int]] = {}

    def _encode(self, piece: bytes) -> list[bytes]:
        """Merge neighbours, lowest rank first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self._ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, last: bytes | None, token: bytes) -> bool:
        """Whether an encoding can have `token` right after `last`."""
        pair = (last or b"", token)
        if pair not in self._fit:
            self._fit[pair] = self._encode(pair[0] + token) == [x for x in pair if x]
        return self._fit[pair]

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and by how many tokens the encoding grows.

        A state lists each place at which a token that is still being read may have begun: its node
        in the tree, the token before it, and the tokens up to there less those up to here.
        """
        begun, grows, last = [], 0, None
        for node, before, count in self._states[state]:
            child = self._children[node].get(byte)
            if child is None:
                continue
            if last is None and (token := self._token[child]) and self._follows(before, token):
                last, grows = token, count + 1
            if self._children[child]:
                begun.append((child, before, count))
        found = (*((node, before, count - grows) for node, before, count in begun), (0, last, 0))
        if found not in self._ids:
            self._ids[found] = len(self._states)
            self._states.append(found)
        move = self._moves[state << 8 | byte] = (self._ids[found], grows)
        return move

    def _piece(self, piece: str) -> int:
        state = count = 0
        for byte in piece.encode():
            state, grows = self._moves.get(state << 8 | byte) or self._move(state, byte)
            count += grows
        return count

    def _word(self, word: str) -> int:
        n = sum(map(self._piece, _PIECES.findall(word)))
        if len(word) <= LONGEST_KEPT:
            self._words[word] = n
        return n

    def _plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        if len(self._words) > KEPT:
            self._words.clear()
        if len(self._moves) > KEPT:
            self._restart()
        if len(self._fit) > KEPT:
            self._fit.clear()
        # Pieces never reach over a single space from the left, so words can be counted apart.
        words = text.split(" ")
        first, rest = words[0], words[1:]
        if "" in rest:
            return sum(self._words[p] if p in self._words else self._word(p) for p in _PIECES.findall(text))
        known = self._words
        return (self._piece_sum(first) if first else 0) + sum(known[w] if w in known else self._word(w) for w in map(" ".__add__, rest))

    def _piece_sum(self, text: str) -> int:
        return self._words[text] if text in self._words else self._word(text)

    def _map(self, chunk: str) -> tuple[str, int | None, str]:
        """A chunk's open start, the tokens after it, and its open end; None if it is open throughout."""
        cuts = regex.search(rf"(?<=[^{_SPACE}]) ", chunk), regex.search(rf"(?r)(?<=[^{_SPACE}]) ", chunk)
        if not cuts[0]:
            return chunk, None, ""
        a, b = cuts[0].start(), cuts[1].start()
        return chunk[:a], self._plain(chunk[a:b]), chunk[b:]

    def _compose(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self._plain(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str) -> int:
        """Tokens of a whole text; each string of a special token in it counts as one."""
        parts = self.special.split(text) if "<" in text else [text]
        total = len(parts) - 1
        for part in filter(None, parts):
            if len(part) <= CHUNK:
                total += self._plain(part)
                continue
            start, inner, end = reduce(self._compose, (self._map(part[i : i + CHUNK]) for i in range(0, len(part), CHUNK)))
            total += self._plain(start) + (inner or 0) + (self._plain(end) if end else 0)
        return total


@cache
def compiled(path: str) -> Transducer:
    return Transducer(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """The rows of `docs` with `n_tokens` (long) in place of `text`; a null text has none.

    `vocabulary` is the path of a byte-level BPE file of the tokenizers library that every
    executor can read. No begin or end tokens are counted, and texts are never cut.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    found = docs.select(row.alias("row"), F.col(text).cast("string").alias("text"))
    schema = StructType([found.schema["row"], StructField("n_tokens", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = compiled(vocabulary).count
        for batch in arrays.slices(batches, "text"):
            counts = pa.array([count(t) if t else 0 for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["row"], counts], names=schema.names)

    return found.mapInArrow(run, schema).select("row.*", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of `limit` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(docs.select("doc_id", size.alias("n_bytes"), "text"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
