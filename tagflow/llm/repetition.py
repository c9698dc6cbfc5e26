"""Quality rules on repetition: how much of a text repeats itself, by its suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tagflow.llm import arrays

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def longest_repeats(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run of words from there that its document has again.

    Builds the suffix arrays of all documents at once by prefix doubling: suffixes are ranked by
    their first 1, 2, 4, ... words, and only those that still tie are ranked further. The ranks
    kept from each step give the common prefix of neighbours in the array.
    """
    n = len(values)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = first[1:][rows]

    def ranked(order: np.ndarray, new: np.ndarray, start: np.ndarray) -> np.ndarray:
        """A suffix's rank is the place of the first one that ties with it."""
        return np.maximum.accumulate(np.where(new, start, 0))

    own = arrays.mix(values ^ arrays.mix(rows.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    new = np.ones(n, bool)
    new[1:] = own[order[1:]] != own[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = ranked(order, new, np.arange(n))
    levels, size = [rank], 1
    while True:
        tied = np.bincount(rank, minlength=n)[rank] > 1
        tied = np.flatnonzero(tied)
        if not len(tied):
            break
        after = np.where(tied + size < ends[tied], rank[np.minimum(tied + size, n - 1)], -1)
        by = np.lexsort((after, rank[tied]))
        a, r, x = tied[by], rank[tied][by], after[by]
        head = np.ones(len(a), bool)
        head[1:] = r[1:] != r[:-1]
        places = r + np.arange(len(a)) - np.maximum.accumulate(np.where(head, np.arange(len(a)), 0))
        head[1:] |= x[1:] != x[:-1]
        rank = rank.copy()
        rank[a] = ranked(a, head, places)
        levels.append(rank)
        size *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(max(n - 1, 0), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        # A rank of 2**k words also ties suffixes that end sooner, but never two of one document.
        common += same * (1 << k)
        a, b = a + same * (1 << k), b + same * (1 << k)
    longest = np.zeros(n, np.int64)
    longest[suffixes[:-1]] = common
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    return longest


def _sums(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(mask)))[at])


def _again(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them had occurred before."""
    _, group, counts = np.unique(key, return_inverse=True, return_counts=True)
    later = np.ones(len(key), bool)
    later[np.unique(key, return_index=True)[1]] = False
    return counts[group] > 1 if len(key) else later, later


def measure_repetition(docs: DataFrame, text: str = "text", least_words: int = 6, most_covered: float = 0.3,
                       most_longest: float = 0.25) -> DataFrame:
    """The columns of `docs` other than `text` with word and repetition counts, `base_failed` and `kept`.

    Words are runs of characters other than ASCII white space. `n_covered` counts the words in
    repeats of `least_words` words or more, `n_longest` those of the longest repeat. A text is kept
    if it has 50 words, at most half of them in repeated runs of three, at most `most_covered` in
    repeats, and no repeat longer than `most_longest` of it. A null text has no words and fails.
    Columns of `docs` must not have the new names.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "n_longest"]
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    found = docs.select(row.alias("row"), F.col(text).cast("string").alias("text"))
    flags = [StructField(x, BooleanType()) for x in ("base_failed", "kept")]
    schema = StructType([found.schema["row"], *(StructField(x, LongType()) for x in names), *flags])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            data, at = arrays.utf8(batch["text"])
            starts, ends, first = arrays.words(data, at)
            values, count = arrays.word_values(data, starts, ends), len(batch)
            rows, n = np.repeat(np.arange(count), np.diff(first)), np.diff(first)
            heads = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
            chars = np.bincount(rows, heads[ends] - heads[starts], minlength=count).astype(np.int64)
            # Lines: from a document's start or a newline up to the next one.
            breaks = np.flatnonzero(data == 0x0A)
            filled = np.flatnonzero(np.diff(at) > 0)
            begin = np.union1d(at[filled], breaks + 1)
            begin = begin[begin < len(data)]
            line_row = np.searchsorted(at, begin, "right") - 1
            end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begin)], at[line_row + 1])
            worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
            begin, end, line_row = begin[worded], end[worded], line_row[worded]
            line = arrays.word_values(data, begin, end) ^ arrays.mix(line_row.astype(np.uint64))
            lines = np.bincount(line_row[_again(line)[1]], minlength=count)
            # Runs of three words.
            h = arrays.Hashes(values)
            three = np.flatnonzero(rows[2:] == rows[:-2]) if len(values) > 2 else np.zeros(0, np.int64)
            twice = three[_again(h.of(three, three + 3) ^ arrays.mix(rows[three].astype(np.uint64)))[0]]
            repeated = _sums(arrays.covered(len(values), twice, twice + 3), first)
            length = longest_repeats(values, first)
            long = np.flatnonzero(length >= least_words)
            inside = _sums(arrays.covered(len(values), long, long + length[long]), first)
            longest = np.zeros(count, np.int64)
            np.maximum.at(longest, rows, length)
            failed = (n < 50) | (100 * repeated > 50 * n)
            kept = ~failed & (inside <= most_covered * n) & (longest <= most_longest * n)
            counts = (n, chars, _sums(_SYMBOLS[data], at), lines, repeated, inside, longest)
            columns = [batch["row"], *(pa.array(x.astype(np.int64)) for x in counts), pa.array(failed), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return found.mapInArrow(run, schema).select("row.*", *schema.names[1:])


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and the verdict for each document."""
    return measure_repetition(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
