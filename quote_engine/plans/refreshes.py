"""Runs scheduled refreshes over a tick history, each one writing the change table as it would have been written live."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quote_engine.functions.time import NEW_YORK
from quote_engine.operators.change_history import change_table_history, fitting_changes
from quote_engine.operators.history import HOUR_MS, firing_windows, replay_changes
from quote_engine.operators.messages import decode_messages, encode_messages, gate_messages, time_bucket
from quote_engine.operators.sequence import global_position
from quote_engine.schemas import MESSAGES, TABLE_RATE
from quote_engine.session import stored
from quote_engine.sources.keyed_table import KeyedTable
from quote_engine.sources.topics import write_topic

TOPIC = "rate_changes_live"


def refresh_over_history(
    ticks: DataFrame, table: KeyedTable, after: Callable[[int], None] | None = None, *, step: int = HOUR_MS, tz: str = NEW_YORK
) -> None:
    """Upserts each firing's fitting report rows into ``table`` in order, and removes the versions this supersedes.

    All reports come from one replay.  ``after`` is called with each firing's time once its version is committed.
    A firing without fitting rows leaves the table's version as it is.
    """
    fires = firing_windows(ticks, step=step, tz=tz)
    if fires is None:
        return
    rows = stored(fitting_changes(replay_changes(ticks, step=step, tz=tz)).coalesce(1).sortWithinPartitions("fire_time"), "refreshes")
    filled = {row[0] for row in rows.select("fire_time").distinct().collect()}
    for (fire_time,) in fires.select("fire_time").orderBy("fire_time").collect():
        if fire_time in filled:
            table.upsert(rows.where(F.col("fire_time") == fire_time), fire_time // step)
            table.remove_superseded()
        if after:
            after(fire_time)


def publish_refreshes(ticks: DataFrame, table: KeyedTable, topic_folder: str, *, step: int = HOUR_MS) -> DataFrame:
    """Publishes the whole table after every refresh, while the next one is already being written.

    Each snapshot pins its version before the next refresh starts, so it is complete and of one refresh.  Returns the
    messages read back from the topic, with the ``fire_time`` of the refresh that they show.
    """
    spark = ticks.sparkSession
    with ThreadPoolExecutor(1) as publisher, ExitStack() as open_pins:
        sending = []

        def publish(rows: DataFrame, fire_time: int, pin: ExitStack) -> None:
            with pin:
                write_topic(encode_messages(rows), topic_folder, topic=TOPIC, batch=fire_time // step)

        def after(fire_time: int) -> None:
            while sending:
                sending.pop().result()
            pin = open_pins.enter_context(ExitStack())
            rows = pin.enter_context(table.pinned())
            sending.append(publisher.submit(publish, rows, fire_time, pin))

        refresh_over_history(ticks, table, after, step=step)
        while sending:
            sending.pop().result()
    sent = decode_messages(spark.read.schema(MESSAGES).parquet(topic_folder))
    fire_time = F.shiftright("offset", 32) * F.lit(step)
    return sent.select(fire_time.alias("fire_time"), "ccy_couple", "rate", "change")


def board_over_history(ticks: DataFrame, start: DataFrame, topic_folder: str, board_path: str, *, step: int) -> DataFrame:
    """The live board that refreshes every ``step``, a publisher and the board's gate leave behind.

    A publisher repeats every row after every refresh, and the gate drops repeats.  The messages sent here are the rows
    that changed, each at the time of its refresh; the starting rows come one step before the first of them.  Returns the
    board as written to ``board_path``: ``shown_since`` is the refresh that an entry's change text dates from (NULL for
    the start), ``updates`` counts the messages that the gate let through.
    """
    spark = ticks.sparkSession
    history = stored(change_table_history(ticks, start, step=step), "board_history")
    first = history.agg(F.min("valid_from")).first()[0] or 0
    sent = history.withColumn("timestamp", F.timestamp_millis(F.coalesce("valid_from", F.lit(first - step))))
    write_topic(encode_messages(sent, "timestamp"), topic_folder, topic=TOPIC, partitions=spark.sparkContext.defaultParallelism)

    decoded = stored(decode_messages(spark.read.schema(MESSAGES).parquet(topic_folder)), "board_messages")
    accepted = gate_messages(decoded).where("accepted")
    newest = F.max(F.struct("timestamp", "partition", "offset", "rate", "change")).alias("last")
    entries = accepted.groupBy("ccy_couple").agg(newest, F.count("*").alias("updates")).select("ccy_couple", "updates", "last.*")
    placed = global_position(entries, ["timestamp", "ccy_couple"], time_bucket(decoded))
    since = F.unix_millis("timestamp")
    board = placed.select(
        "position",
        "ccy_couple",
        F.col("rate").cast(TABLE_RATE).alias("rate"),
        "change",
        F.when(since >= first, since).alias("shown_since"),
        "updates",
    )
    board.write.parquet(board_path)
    return spark.read.schema(board.schema).parquet(board_path)
