"""Remove every stretch of bytes that already occurred earlier in the corpus.

The method is that of difference-cover suffix sorting, cut down to the one question it is asked
here: which suffixes share their first `length` bytes with an earlier one? Sampled tuples get
names (hashes); contexts of names are compared next, which settles whole runs of suffixes at once;
the suffixes that are left are merged in by their own prefix, and each is compared with those
before it in order. The cover is chosen by content instead of by position modulo a constant, so
equal texts sample equal places and a thirtieth of all suffixes is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tagflow.llm import arrays
from tagflow.llm.repeats import SLICE_BYTES, Windows, repeated_symbols, repeated_windows


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns of `docs` other than `text`, with `n_bytes`, `n_removed`, `n_spans` and `kept` (binary).

    A byte goes if a string of `length` bytes that covers it also starts earlier: in a document
    with a smaller id, or before it in the same document. Strings never cross documents and are
    judged on the texts as given. A null text is empty; null ids come last; rows with one id never
    count as earlier than one another. Columns of `docs` must not have the four new names.
    """
    w = Windows(words=False, length=length, seed=max(1, length // 4), within=True)
    found = repeated_windows(docs, w, id_column, text)
    counts = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = StructType([found.schema["row"], *counts, StructField("kept", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text", SLICE_BYTES):
            data, at = arrays.utf8(batch["text"])
            gone = repeated_symbols(w, batch, at)
            total = np.concatenate(([0], np.cumsum(gone)))
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            first[at[:-1][np.diff(at) > 0]] = gone[at[:-1][np.diff(at) > 0]]
            spans = np.concatenate(([0], np.cumsum(first)))
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(at - total[at]), pa.py_buffer(data[~gone])]
            )
            counts = [pa.array(x) for x in (np.diff(at), np.diff(total[at]), np.diff(spans[at]))]
            columns = [batch["row"], *counts, kept.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return found.mapInArrow(run, schema).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")


def repeated_bytes_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removal leaves of each document: sizes, number of removed runs and a hash of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
