"""Find every window of fixed length that occurred earlier in a corpus, exactly, without sending the text around.

Shared by the byte-wise and the word-wise removal of repeated passages. A window is `length`
consecutive symbols (bytes or words) of one document. The search narrows down in four steps:

1. **Sample.** Of the short seeds in each window the one with the least hash is sampled. Equal
   windows sample equal seeds, so a window whose sampled seed has no equal is unique.
2. **Context.** Each sampled seed also has the hash of all windows around it. Where the whole
   context occurred earlier, so did each of these windows.
3. **Groups.** Of the windows that are left, at the edges of repeated passages, some
   neighbours are compared at once: by what they have in common, then by their whole context.
4. **Rest.** Windows that no rule has decided are compared by their own hash.

Only positions and 64-bit hashes are shuffled. Rows that repeat within a task's slice of documents
are settled there and then dealt out at random, so a passage in a third of all documents does not
meet in one task. Two different windows are taken for equal with a chance of 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.llm import arrays

_SEEN = "key long, doc long, place long, state int"
_SEEN_AROUND = _SEEN + ", context long"
_OPEN, _EARLIER = 1, 2
_LOW = np.int64(0xFFFFFFFF)
#: Bytes of text at a time: windows take many times the memory of their text.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Windows:
    """What counts as a repeated window.

    words: symbols are words instead of bytes. length: symbols in a window. seed: symbols in a
    seed, below length. within: an earlier start in the same document counts as well.
    """

    words: bool
    length: int
    seed: int
    within: bool

    @property
    def step(self) -> int:
        """Neighbouring windows that are compared at once."""
        return -(-self.length // 8)

    def symbols(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A value for each symbol of a slice of documents, and where each document starts."""
        if not self.words:
            return arrays.byte_values(data), at
        starts, ends, first = arrays.words(data, at)
        return arrays.word_values(data, starts, ends), first

    def valid(self, at: np.ndarray) -> np.ndarray:
        """Which symbols start a window that ends in the same document."""
        ends = at[1:]
        return ~arrays.covered(int(at[-1]), np.maximum(at[:-1], ends - self.length + 1), ends)

    def around(self, place: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last window that hold the seed at `place`, in a document from `start` to `end`."""
        return np.maximum(start, place + self.seed - self.length), np.minimum(place, end - self.length)


def _sampled(w: Windows, h: arrays.Hashes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a slice by their first symbol, and for each the place of its sampled seed.

    That is the seed with the least hash, the first of them if several have it.
    """
    n = int(at[-1])
    if n < w.length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    seeds = h.of(slice(0, n - w.seed + 1), slice(w.seed, n + 1)) & ~np.uint64(_LOW)
    seeds |= np.arange(len(seeds), dtype=np.uint64)
    windows = np.flatnonzero(w.valid(at))
    return windows, (arrays.sliding(seeds, w.length - w.seed + 1)[windows] & np.uint64(_LOW)).astype(np.int64)


def _earlier_here(w: Windows, context: np.ndarray, doc: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which entries, given in order of document and place, repeat an earlier one of this slice."""
    order = np.argsort(context, kind="stable")
    c, d, r = context[order], doc[order], row[order]
    first = np.ones(len(c), bool)
    first[1:] = c[1:] != c[:-1]
    found = d[np.flatnonzero(first)][np.cumsum(first) - 1] < d if len(c) else first
    if w.within:
        found[1:] |= ~first[1:] & (r[1:] == r[:-1])
    out = np.zeros(len(c), bool)
    out[order] = found
    return out


def _rows(key, doc, tag, place, state, context=None) -> pa.RecordBatch:
    """Settled rows get a random key, as they wait for nothing."""
    spread = arrays.mix(doc.astype(np.uint64) ^ (place.astype(np.uint64) << np.uint64(20)))
    key = np.where(state == _EARLIER, spread, key)
    columns = {"key": key.view(np.int64), "doc": doc, "place": (tag << 32) | place, "state": state.astype(np.int32)}
    if context is not None:
        columns["context"] = context.view(np.int64)
    return pa.RecordBatch.from_pydict(columns)


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(pa.array(np.argsort(batch["doc"].to_numpy(), kind="stable")))


def _grouped(w: Windows, key, context, batch: pa.RecordBatch, row, place) -> pa.RecordBatch:
    """Rows of one slice for `_first_seen`, with what the slice can decide on its own.

    One row a slice stands for a key and says whether the slice has others that are undecided;
    those look for their context alone.
    """
    doc, tag = batch["doc"].to_numpy()[row], batch["tag"].to_numpy()[row]
    state = np.where(_earlier_here(w, context, doc, row), _EARLIER, 0)
    order = np.argsort(key, kind="stable")
    first = np.ones(len(key), bool)
    first[1:] = key[order[1:]] != key[order[:-1]]
    undecided, group = state[order] == 0, np.cumsum(first) - 1
    pending = np.bincount(group, undecided & ~first, minlength=1) > 0
    state[order[undecided & pending[group]]] = _OPEN
    stands = np.zeros(len(key), bool)
    stands[order[first]] = True
    return _rows(np.where(stands, key, context), doc, tag, place, state, context)


def _seeds(w: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sampled seeds, with all windows around each as its context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_in_order, arrays.slices(batches, "text", SLICE_BYTES)):
            values, at = w.symbols(*arrays.utf8(batch["text"]))
            h = arrays.Hashes(values)
            place = np.unique(_sampled(w, h, at)[1])
            row = np.searchsorted(at, place, "right") - 1
            low, high = w.around(place, at[row], at[row + 1])
            shape = (place - low).astype(np.uint64) << np.uint64(32) | (high - low).astype(np.uint64)
            context = arrays.mix(h.of(low, high + w.length) ^ arrays.mix(shape))
            yield _grouped(w, h.of(place, place + w.seed), context, batch, row, place - at[row])

    return run


def _first_seen(w: Windows, rows: DataFrame) -> DataFrame:
    """Rows that are repeated: state 2 where the context occurred earlier, 1 where only the key did."""
    by_context = Window.partitionBy(*(c for c in ("key", "context") if c in rows.columns)).orderBy("doc", "place")
    earlier = F.first("doc").over(by_context.rowsBetween(Window.unboundedPreceding, 0)) < F.col("doc")
    if w.within:
        before = F.lag("place").over(by_context)
        earlier |= (
            (F.lag("doc").over(by_context) == F.col("doc"))
            & (F.shiftright(before, 32) == F.shiftright("place", 32))
            & (before < F.col("place"))
        )
    full = (F.col("state") == _EARLIER) | F.coalesce(earlier, F.lit(False))
    # The first place of a key repeats nothing. It is needed only to decide others.
    by_key, place = Window.partitionBy("key"), F.struct("doc", "place")
    rows = rows.select("*", full.alias("full"), (F.min(place).over(by_key) < place).alias("later"))
    # An open row counts even if it is full itself: it may speak for others of its slice.
    wanted = F.max((F.col("state") == _OPEN) | (~F.col("full") & F.col("later"))).over(by_key)
    state = F.when(F.col("full"), _EARLIER).when(wanted, _OPEN)
    return rows.select("doc", "place", state.alias("state")).where("state > 0")


def _by_document(rows: DataFrame, name: str) -> DataFrame:
    """One row per document: the places, each with its state in the lowest bit."""
    tag, place = F.shiftright("place", 32), F.col("place").bitwiseAND(int(_LOW))
    marks = F.collect_list((place * 2 + F.col("state") - 1).cast("long"))
    return rows.groupBy("doc", tag.cast("long").alias("tag")).agg(marks.alias(name))


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of each entry of a column of lists."""
    sizes = np.diff(column.offsets.to_numpy())
    if column.null_count:
        sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _undecided(w: Windows, h: arrays.Hashes, at: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Windows that their seeds leave open, and for each the last window of its group.

    Groups are laid out from the seed, so that equal windows are in equal places of equal groups.
    """
    windows, seed = _sampled(w, h, at)
    row, mark = _lists(batch["marks"])
    place, full = at[row] + (mark >> 1), mark & 1 == 1
    low, high = w.around(place[full], at[row[full]], at[row[full] + 1])
    open_ = np.zeros(int(at[-1]) + 1, bool)
    open_[place[~full]] = True
    left = open_[seed] & ~arrays.covered(int(at[-1]), low, high + 1)[windows]
    windows, seed = windows[left], seed[left]
    return windows, seed - (seed - windows) // w.step * w.step


def _groups(w: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Groups of open windows: what all of them share is the key, what they cover is the context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_in_order, arrays.slices(batches, "text", SLICE_BYTES)):
            values, at = w.symbols(*arrays.utf8(batch["text"]))
            h, n = arrays.Hashes(values), int(at[-1])
            last = np.unique(_undecided(w, h, at, batch)[1])
            row = np.searchsorted(at, last, "right") - 1
            key = h.of(last, last + w.length - w.step + 1)
            whole = (last - w.step + 1 >= at[row]) & (last + w.length <= at[row + 1])
            context = h.of(np.maximum(last - w.step + 1, 0), np.minimum(last + w.length, n))
            # Groups that reach over an end of their document have a context that nothing equals.
            own = arrays.mix(batch["doc"].to_numpy()[row].astype(np.uint64) ^ arrays.mix(last.astype(np.uint64)))
            yield _grouped(w, key, np.where(whole, context, own), batch, row, last - at[row])

    return run


def _rest(w: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of groups that are still open, by their own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_in_order, arrays.slices(batches, "text", SLICE_BYTES)):
            values, at = w.symbols(*arrays.utf8(batch["text"]))
            h = arrays.Hashes(values)
            start, last = _undecided(w, h, at, batch)
            row, mark = _lists(batch["groups"])
            open_ = np.zeros(int(at[-1]) + 1, bool)
            open_[(at[row] + (mark >> 1))[mark & 1 == 0]] = True
            start = start[open_[last]]
            row = np.searchsorted(at, start, "right") - 1
            key = h.of(start, start + w.length)
            doc, tag = batch["doc"].to_numpy()[row], batch["tag"].to_numpy()[row]
            state = np.where(_earlier_here(w, key, doc, row), _EARLIER, 0)
            yield _rows(key, doc, tag, start - at[row], state)

    return run


def _keys(id_column: str, text: str) -> tuple[Column, Column]:
    """A document's id, null last, and a tag that tells apart different texts under one id."""
    return (
        F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)),
        F.xxhash64(text).bitwiseAND((1 << 31) - 1),
    )


def repeated_windows(docs: DataFrame, w: Windows, id_column: str, text: str) -> DataFrame:
    """Each document as `row` (a struct of its other columns), `text`, and `marks`, `groups` and `hits` for `repeated_symbols`."""
    doc, tag = _keys(id_column, text)
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text))
    # The same columns go into both joins, so that Spark shuffles the texts once and reads them twice.
    whole = docs.select(doc.alias("doc"), tag.alias("tag"), F.col(text).cast("string").alias("text"), others.alias("row"))
    by = ["doc", "tag"]
    seeds = whole.select("doc", "tag", "text").mapInArrow(_seeds(w), _SEEN_AROUND)
    marks = _by_document(_first_seen(w, seeds), "marks")
    groups = _by_document(_first_seen(w, whole.join(marks, by).mapInArrow(_groups(w), _SEEN_AROUND)), "groups")
    rest = whole.join(marks, by).join(groups, by).mapInArrow(_rest(w), _SEEN)
    hits = _by_document(_first_seen(w, rest).where(F.col("state") == _EARLIER), "hits")
    return whole.join(marks, by, "left").join(groups, by, "left").join(hits, by, "left").drop(*by)


def repeated_symbols(w: Windows, batch: pa.RecordBatch, at: np.ndarray) -> np.ndarray:
    """Which symbols a repeated window covers, for a slice whose documents start at the symbols `at`."""
    row, mark = _lists(batch["marks"])
    row, mark = row[mark & 1 == 1], mark[mark & 1 == 1]
    low, high = w.around(at[row] + (mark >> 1), at[row], at[row + 1])
    row, mark = _lists(batch["groups"])
    last = (at[row] + (mark >> 1))[mark & 1 == 1]
    row, hit = _lists(batch["hits"])
    hit = at[row] + (hit >> 1)
    starts, ends = np.concatenate((low, last - w.step + 1, hit)), np.concatenate((high, last, hit))
    return arrays.covered(int(at[-1]), starts, ends + w.length)
