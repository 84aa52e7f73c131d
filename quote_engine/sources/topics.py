"""Topics: Kafka when the connector is installed, or a file-backed topic with Kafka's columns.

A file-backed topic is a folder of Parquet files holding ``key, value, topic,
partition, offset, timestamp``, so the same decoding and board code runs on
both.  Offsets and restarts are tracked by the streaming checkpoint either
way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quote_engine.schemas import MESSAGES


def read_topic_stream(
    spark: SparkSession,
    source: str,
    *,
    topic: str | None = None,
    kafka_servers: str | None = None,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribes to ``topic``.

    With ``kafka_servers`` this is Spark's Kafka source, starting at
    ``starting_offsets`` on a first start.  Otherwise ``source`` is a folder
    (or glob) of a file-backed topic, read from its first file, optionally
    filtered to ``topic``.
    """
    if kafka_servers:
        if not topic:
            raise ValueError("a topic name is required")
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select(*MESSAGES.fieldNames())
        )
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    frame = reader.parquet(source)
    return frame.where(F.col("topic") == topic) if topic else frame


def write_topic(
    messages: DataFrame,
    sink: str,
    *,
    topic: str,
    kafka_servers: str | None = None,
    partitions: int = 1,
    batch: int = 0,
) -> None:
    """Sends ``(key, value)`` messages to ``topic``.

    On Kafka the broker assigns partitions and offsets.  On a file-backed
    topic the partition is the key's hash. Its messages are numbered in key
    order from ``batch`` times 2**32, so offsets are unique and rise from batch
    to batch, with gaps between batches.  Messages with a ``timestamp`` column
    keep their times and are numbered by time first.
    """
    if kafka_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
        return
    part = F.pmod(F.hash("key"), F.lit(partitions)).cast("int")
    timed = "timestamp" in messages.columns
    order = ["timestamp", "key", "value"] if timed else ["key", "value"]
    number = F.row_number().over(Window.partitionBy("partition").orderBy(*order))
    rows = messages.withColumn("partition", part).select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.lit(batch << 32) + number - 1).alias("offset"),
        F.col("timestamp") if timed else F.current_timestamp().alias("timestamp"),
    )
    rows.write.mode("overwrite").parquet(f"{sink}/batch={batch:020d}")
