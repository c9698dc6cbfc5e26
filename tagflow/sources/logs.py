"""Typed log scans and SQL registration.

Logs are read with their declared schema (never inferred), from the start, in batch or as
a stream. Parquet scans push the validity filters and the selected columns down to the
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.functions.records import estab_valid, tag_valid
from tagflow.schemas import ESTAB_COLS, ESTAB_LOG, JSON_LINES, REGISTRY, TAG_COLS, TAG_LOG, WIRE_RECORDS

ESTAB_LOG_TABLE = "estab_log"
TAG_LOG_TABLE = "tag_log"


def table_path(data_dir: str, table: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, path: str, schema, streaming: bool = False,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log from its start with a declared schema, in batch or continuously."""
    if streaming:
        reader = spark.readStream.schema(schema)
        path = stream_path(path)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    File streams watch a folder. A table given as a single file is turned into a glob that
    matches only that file (its last character in brackets), so its folder is watched.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def estab_log(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """The establishment log as landed, with ``seq`` and ``ts``."""
    return read_log(spark, table_path(data_dir, ESTAB_LOG_TABLE), ESTAB_LOG, streaming)


def tag_log(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """The tag log as landed, with ``seq`` and ``ts``."""
    return read_log(spark, table_path(data_dir, TAG_LOG_TABLE), TAG_LOG, streaming)


def valid_estabs(log: DataFrame) -> DataFrame:
    """Valid establishment records: ``seq`` and the record fields, invalid ones dropped."""
    return log.where(estab_valid()).select("seq", *ESTAB_COLS)


def valid_tags(log: DataFrame) -> DataFrame:
    """Valid tag records: ``seq`` and the record fields, invalid ones dropped."""
    return log.where(tag_valid()).select("seq", *TAG_COLS)


def json_lines(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Producer input lines."""
    return read_log(spark, table_path(data_dir, "json_lines"), JSON_LINES, streaming)


def wire_records(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Raw topic records as a topic connector delivers them."""
    return read_log(spark, table_path(data_dir, "wire_records"), WIRE_RECORDS, streaming)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema registry table."""
    return spark.read.schema(REGISTRY).parquet(table_path(data_dir, "registry_schemas"))


def register_log(log: DataFrame, name: str) -> DataFrame:
    """Expose a log to SQL under ``name``; columns and types are those it was read with."""
    log.createOrReplaceTempView(name)
    return log
