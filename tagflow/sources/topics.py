"""Topics through Spark's Kafka connector, in the shape the wire-format jobs take.

Where the connector is installed, ``read_topics`` gives the raw topic records (topic,
partition, offset, ts, key, value) that :mod:`tagflow.sources.wire` decodes, from the
earliest offset, in batch or as a stream; ``write_topic`` publishes key/value records, and
``start_topic_sink`` does so continuously with a checkpoint. Without the connector these
functions raise Spark's own error naming the missing source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics(spark: SparkSession, bootstrap: str, topics: list[str], streaming: bool = True,
                starting: str = "earliest", options: dict | None = None) -> DataFrame:
    """Raw records of ``topics`` from ``starting`` offsets, as wire records."""
    reader = spark.readStream if streaming else spark.read
    r = (reader.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap)
         .option("subscribe", ",".join(topics))
         .option("startingOffsets", starting))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    records = r.load()
    return records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                          "key", "value")


def write_topic(records: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish ``key``/``value`` records to ``topic`` (batch)."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save())


def start_topic_sink(records: DataFrame, bootstrap: str, topic: str, checkpoint: str):
    """Publish a stream of ``key``/``value`` records to ``topic`` with a checkpoint."""
    return (records.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
