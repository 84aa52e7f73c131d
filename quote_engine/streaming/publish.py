"""Publishing the change table as JSON messages every few seconds.

Every poll republishes the whole table, changed or not; downstream, the board
gate drops repeats.  The poll is a streaming trigger on Spark's ``rate``
source, so the cadence, restarts and poll numbering come from Structured
Streaming.  A failed read is logged, the poll pauses ``retry_pause_s`` and the
next trigger polls again.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quote_engine.operators.messages import encode_messages
from quote_engine.sources.topics import write_topic

log = logging.getLogger(__name__)


def publish_snapshots(
    spark: SparkSession,
    read_table: Callable[[], DataFrame],
    sink: str,
    checkpoint: str,
    *,
    topic: str,
    every: str = "5 seconds",
    retry_pause_s: float = 10.0,
    kafka_servers: str | None = None,
    partitions: int = 1,
) -> StreamingQuery:
    """Polls ``read_table`` every ``every`` and sends one message per row to ``topic``."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def poll(_tick: DataFrame, batch_id: int) -> None:
        try:
            messages = encode_messages(read_table())
            write_topic(messages, sink, topic=topic, kafka_servers=kafka_servers, partitions=partitions, batch=batch_id)
        except Exception:
            log.exception("snapshot poll %d failed; pausing %.0f s", batch_id, retry_pause_s)
            time.sleep(retry_pause_s)

    return (
        clock.writeStream.trigger(processingTime=every)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(poll)
        .start()
    )
