"""Starting streaming queries and running them until the available input is processed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagflow.session import new_run_dir


@dataclass(frozen=True)
class RunDirs:
    """Where a streaming job keeps its checkpoint and its output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def out(self) -> str:
        return f"{self.root}/out"

    def sub(self, name: str) -> str:
        return f"{self.root}/{name}"


def run_dirs(spark: SparkSession, name: str, root: str | None = None) -> RunDirs:
    """The folders of a run: ``root`` when resuming, else a fresh one under the work root."""
    return RunDirs(root or new_run_dir(spark, name))


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True,
          path: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``once`` processes what is available and stops."""
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start(path) if path else w.start()


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, so that a stream can watch it before its writer's first batch."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
