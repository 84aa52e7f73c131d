"""The live board as streaming queries: a consumer that decodes and quarantines, and the board's gate.

The gate keeps, for each pair, the messages that can still matter: the one shown, the one before it, and all later
ones.  Each micro-batch adds its messages to those of the same pairs and cuts the result again, so the board equals that
of all messages in one batch, however they are split or delayed.  The rows kept for a pair grow while its change text
stays the same, and shrink when it moves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quote_engine.operators.messages import board_tail, classify_messages, current_board, decode_messages
from quote_engine.session import stored
from quote_engine.sources.keyed_table import KeyedTable

BOARD_TABLE = StructType(
    [
        StructField("ccy_couple", StringType()),
        StructField("rate", DoubleType()),
        StructField("change", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)


class LiveBoard:
    """Folders of one live board: the decoded messages, their rejects, the messages that the board rests on, and checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.board = KeyedTable(spark, os.path.join(root, "board"), key="ccy_couple", schema=BOARD_TABLE)
        self.consumer_checkpoint = os.path.join(root, "consumer_checkpoint")
        self.board_checkpoint = os.path.join(root, "board_checkpoint")

    def consume(self, topic: DataFrame, *, available_now: bool = False, every: str | None = None) -> StreamingQuery:
        """Decodes every message once per micro-batch, offsets checkpointed.

        Each batch is written once, partitioned by outcome: decoded records
        under ``decoded/``, undecodable messages (bytes unchanged, with the
        reason) under ``rejects/``.  A retried batch rewrites only its own
        folders.
        """

        def write(batch: DataFrame, batch_id: int) -> None:
            classified = classify_messages(batch).select(
                F.when(F.col("reason").isNull(), "decoded").otherwise("rejects").alias("outcome"),
                "partition",
                "offset",
                "timestamp",
                "ccy_couple",
                "rate",
                "change",
                F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
                "reason",
            )
            classified.write.mode("overwrite").partitionBy("outcome").parquet(
                os.path.join(self.root, "messages", f"batch={batch_id:020d}")
            )

        writer = topic.writeStream.option("checkpointLocation", self.consumer_checkpoint).foreachBatch(write)
        return _start(writer, available_now, every)

    def gate(self, topic: DataFrame, *, available_now: bool = False, every: str | None = None) -> StreamingQuery:
        """Keeps the board's messages up to date after each batch."""

        def write(batch: DataFrame, batch_id: int) -> None:
            new = stored(decode_messages(batch), "live_board")
            kept = self.board.read(before=batch_id + 1).join(new.select("ccy_couple").distinct(), "ccy_couple", "left_semi")
            self.board.upsert(board_tail(stored(new.unionByName(kept), "live_board")), batch_id + 1)

        writer = topic.writeStream.option("checkpointLocation", self.board_checkpoint).foreachBatch(write)
        return _start(writer, available_now, every)

    def read_board(self) -> DataFrame:
        """The board with positions, least recently changed first."""
        return current_board(self.board.read())

    def _messages(self, outcome: str, schema: str) -> DataFrame:
        root = os.path.join(self.root, "messages")
        frame = self.spark.read.schema(schema + ", batch string, outcome string").option("basePath", root)
        return frame.parquet(root).where(F.col("outcome") == outcome).drop("batch", "outcome")

    def read_decoded(self) -> DataFrame:
        """Every decoded record, repeats included."""
        return self._messages(
            "decoded", "partition int, offset bigint, timestamp timestamp, ccy_couple string, rate double, change string"
        )

    def read_rejects(self) -> DataFrame:
        """Every message that could not be decoded, with its bytes and the reason."""
        return self._messages("rejects", "partition int, offset bigint, value binary, reason string")


def _start(writer, available_now: bool, every: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()
