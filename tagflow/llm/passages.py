"""Remove passages of words that an earlier document already has.

Seed and extend: documents meet on winnowed anchors (short runs of words with the least hash in
their window), a match is extended both ways from its anchor, and repeats that reach the length
threshold are kept as matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tagflow.llm import arrays
from tagflow.llm.repeats import Windows, repeated_symbols, repeated_windows


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """One string for each of `n` rows: its words, joined by one space."""
    sizes = ends - starts + 1
    stops = np.concatenate(([0], np.cumsum(sizes)))
    source = np.repeat(starts - stops[:-1], sizes) + np.arange(stops[-1])
    out = np.append(data, np.uint8(0x20))[source]
    out[stops[1:] - 1] = 0x20
    # The space after a row's last word goes.
    edge = np.searchsorted(rows, np.arange(n + 1))
    last = stops[edge[1:][np.diff(edge) > 0]] - 1
    at = stops[edge] - np.concatenate(([0], np.cumsum(np.diff(edge) > 0)))
    out = np.delete(out, last)
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(out))


def remove_repeated_passages(docs: DataFrame, length: int = 13, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns of `docs` other than `text`, with `n_words`, `n_removed` and `kept` (words joined by one space).

    Words are runs of characters other than ASCII white space. A word goes if a run of `length`
    words that covers it also stands in a document with a smaller id. Runs never cross documents
    and are judged on the texts as given. A null text has no words; null ids come last; rows with
    one id take nothing from one another. Columns of `docs` must not have the three new names.
    """
    w = Windows(words=True, length=length, seed=max(1, length * 5 // 13), within=False)
    found = repeated_windows(docs, w, id_column, text)
    counts = [StructField(name, LongType()) for name in ("n_words", "n_removed")]
    schema = StructType([found.schema["row"], *counts, StructField("kept", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            data, at = arrays.utf8(batch["text"])
            starts, ends, first = arrays.words(data, at)
            gone = repeated_symbols(w, batch, first)
            total = np.concatenate(([0], np.cumsum(gone)))
            rows = np.repeat(np.arange(len(batch)), np.diff(first))
            kept = _joined(data, starts[~gone], ends[~gone], rows[~gone], len(batch))
            columns = [batch["row"], pa.array(np.diff(first)), pa.array(np.diff(total[first])), kept.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return found.mapInArrow(run, schema).select("row.*", "n_words", "n_removed", "kept")


def repeated_passages_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removal leaves of each document: word counts and a hash of the remaining words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
