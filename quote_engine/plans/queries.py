"""Ready-to-run jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``quote_ticks``, ``pair_changes``, ``rate_messages``, ``tick_csv_lines``)
and returns the job's result as a DataFrame.  They are thin: the work lives in
the operators, which take DataFrames and can run on any tick source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quote_engine.operators import approx, change_history, history, latency, messages, quality, report, ticks
from quote_engine.plans import refreshes
from quote_engine.schemas import MESSAGES
from quote_engine.session import scratch_path, stored
from quote_engine.sources import tick_table
from quote_engine.sources.firing_rejects import read_firing_rejects, write_firing_rejects
from quote_engine.sources.keyed_table import KeyedTable
from quote_engine.sources.tables import read_changes, read_csv_lines, read_messages, read_ticks
from quote_engine.sources.topics import write_topic


def rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid rate and change since the previous day's 17:00 New York cutoff, per active pair."""
    return report.rate_changes(read_ticks(spark, data_dir))


def rate_changes_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change report keeping active pairs without a cutoff rate, their change ``N/A``."""
    return report.rate_changes(read_ticks(spark, data_dir), how="left")


def active_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid tick of each pair quoting within 30 s of the newest tick."""
    return ticks.active_rates(read_ticks(spark, data_dir))


def anchor_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's "now", its New York wall-clock time and the default cutoff."""
    return ticks.anchor_row(read_ticks(spark, data_dir))


def cutoff_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's last valid quote in the 30 s up to the default cutoff."""
    return ticks.cutoff_rates(read_ticks(spark, data_dir))


def latest_valid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's last valid tick over the whole history."""
    return ticks.latest_valid_rates(read_ticks(spark, data_dir))


def conform_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change report with the change table's fit check and reason."""
    return report.conform_changes(report.rate_changes(read_ticks(spark, data_dir)))


def change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs that moved at least 1% since the cutoff."""
    return report.change_alerts(read_ticks(spark, data_dir))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pairs have a current rate, a cutoff rate, and so a report row."""
    return report.report_coverage(read_ticks(spark, data_dir))


def fallback_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported pairs whose newest tick was not a valid quote."""
    return report.fallback_pairs(read_ticks(spark, data_dir))


def pair_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since each pair's last valid quote, measured from the newest tick."""
    return report.pair_staleness(read_ticks(spark, data_dir))


def change_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an upsert of the current report would do to the stored change table."""
    return report.change_table_diff(report.rate_changes(read_ticks(spark, data_dir)), read_changes(spark, data_dir))


# Feed quality.


def tick_quality_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pair counts of the raw tick defects the report skips or tolerates."""
    return quality.tick_quality_by_pair(read_ticks(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once, re-deliveries told from conflicting copies."""
    return quality.duplicate_event_ids(read_ticks(spark, data_dir))


def pair_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw pair spelling with its canonical code."""
    return quality.pair_code_audit(read_ticks(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that arrived after a newer tick of their pair, and how late."""
    return quality.late_ticks(read_ticks(spark, data_dir))


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than a minute without a valid quote, per pair."""
    return quality.tick_gaps(read_ticks(spark, data_dir))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks that jump tenfold or flip sign against the pair's previous valid tick."""
    return quality.rate_spikes(read_ticks(spark, data_dir))


def zero_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more consecutive zero quotes per pair."""
    return quality.zero_quote_runs(read_ticks(spark, data_dir))


def same_time_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-milliseconds with several distinct valid ticks, and the tie-break winner."""
    return quality.same_time_ticks(read_ticks(spark, data_dir))


def pair_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks and valid ticks per pair per New York date, with each pair's share."""
    return quality.pair_tick_counts(read_ticks(spark, data_dir))


def create_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table made from the raw ticks; the rows kept out are written beside it with their reason."""
    root = scratch_path(spark, "create_tick_table")
    tick_table.write_tick_table(read_ticks(spark, data_dir), f"{root}/table", f"{root}/quarantine")
    return tick_table.read_tick_table(spark, f"{root}/table")


def tick_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows breaking the tick table's rules, with the reason."""
    return quality.tick_constraint_violations(read_ticks(spark, data_dir))


# History.


def daily_cutoff_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's rate at every New York 17:00 cutoff in the history."""
    return history.daily_cutoff_rates(read_ticks(spark, data_dir))


def daily_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change between consecutive daily cutoffs."""
    return history.daily_rate_changes(read_ticks(spark, data_dir))


def asof_rates_at_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's last known valid rate at every hour on the hour."""
    return history.asof_rates_at_instants(read_ticks(spark, data_dir))


def minute_last_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's last valid rate and valid tick count per UTC minute."""
    return history.minute_last_rates(read_ticks(spark, data_dir))


def replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change report each hourly firing would have given."""
    return history.replay_changes(read_ticks(spark, data_dir))


def replay_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change table after hourly upserts over the whole history."""
    return history.replay_change_table(read_ticks(spark, data_dir), read_changes(spark, data_dir))


def change_table_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that the hourly upserts over the whole history refused, read back from the rejects output."""
    path = scratch_path(spark, "change_table_rejects")
    write_firing_rejects(history.refused_changes(read_ticks(spark, data_dir)), path)
    return read_firing_rejects(spark, path)


def backfill_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past hourly report rows that change once the tick files are loaded into the history."""
    return history.backfill_restatements(read_ticks(spark, data_dir), load_tick_files(spark, data_dir))


def cross_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute's quoted cross rates against the product of their two legs."""
    return history.cross_rate_check(read_ticks(spark, data_dir))


def newest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's ten newest valid quotes, newest first."""
    return ticks.newest_quotes(read_ticks(spark, data_dir))


def change_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each pair held in the change table refreshed each minute, with the time it stood."""
    return change_history.change_table_history(read_ticks(spark, data_dir), read_changes(spark, data_dir))


def change_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the hourly refreshes of the whole history, keeps only the newest table versions, and logs each refresh."""
    table = KeyedTable(spark, scratch_path(spark, "change_refresh_log"))
    table.initialize(read_changes(spark, data_dir))
    refreshes.refresh_over_history(read_ticks(spark, data_dir), table)
    return change_history.refresh_log(read_ticks(spark, data_dir), read_changes(spark, data_dir))


def publish_during_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change table as published after every hourly refresh, each snapshot sent during the next refresh."""
    root = scratch_path(spark, "publish_during_refresh")
    table = KeyedTable(spark, f"{root}/table")
    table.initialize(read_changes(spark, data_dir))
    return refreshes.publish_refreshes(read_ticks(spark, data_dir), table, f"{root}/topic")


def board_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live board that the whole chain leaves: minute refreshes, published changes, and the board's gate."""
    root = scratch_path(spark, "board_from_ticks")
    start = read_changes(spark, data_dir)
    return refreshes.board_over_history(
        read_ticks(spark, data_dir), start, f"{root}/topic", f"{root}/board", step=change_history.MINUTE_MS
    )


# Rate messages and the board.


def _decoded(spark: SparkSession, data_dir: str):
    """The topic's decodable messages, parsed once and written, and their time buckets."""
    decoded = stored(messages.decode_messages(read_messages(spark, data_dir)), "decoded_messages")
    return decoded, messages.time_bucket(decoded)


def decode_rate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every decodable message on the topic."""
    return messages.decode_messages(read_messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the reason."""
    return messages.message_rejects(read_messages(spark, data_dir))


def change_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that change what the board shows."""
    decoded, bucket = _decoded(spark, data_dir)
    return messages.change_gate(decoded, bucket)


def current_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live board: each pair's last accepted message, least recently changed first."""
    decoded, bucket = _decoded(spark, data_dir)
    return messages.current_board(decoded, bucket)


def board_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live board as the JSON array an endpoint serves."""
    return messages.board_json(current_board(spark, data_dir))


def board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted board message with the span it stayed on show."""
    decoded, bucket = _decoded(spark, data_dir)
    return messages.board_history(decoded, bucket)


def snapshot_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair on the topic: messages, accepted messages, distinct changes, partitions, first and last seen."""
    decoded, bucket = _decoded(spark, data_dir)
    return messages.snapshot_message_stats(decoded, bucket)


def board_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where the live board and the stored change table disagree."""
    return messages.board_table_drift(current_board(spark, data_dir), read_changes(spark, data_dir))


def publish_change_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that one poll of the change table sends, read back from the topic."""
    topic = scratch_path(spark, "publish_change_snapshots")
    write_topic(messages.encode_messages(read_changes(spark, data_dir)), topic, topic=refreshes.TOPIC)
    return spark.read.schema(MESSAGES).parquet(topic).select("key", "value")


# Approximate views.


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the current percentage change across reported pairs."""
    return approx.change_quantiles(read_ticks(spark, data_dir))


def approx_active_pairs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pairs quoting validly per New York date."""
    return approx.active_pairs_per_day(read_ticks(spark, data_dir))


def approx_tick_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs carrying at least 1% of all ticks."""
    return approx.tick_heavy_pairs(read_ticks(spark, data_dir))


# Tick files.


def load_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table loaded from raw CSV lines; rejected lines and conflicting ids are written beside it."""
    root = scratch_path(spark, "load_tick_files")
    tick_table.load_tick_table(read_csv_lines(spark, data_dir), f"{root}/table", f"{root}/quarantine", f"{root}/conflicts")
    return tick_table.read_tick_table(spark, f"{root}/table")


def build_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history of the tick table and the raw tick files, with misspelled pair codes mended."""
    root = scratch_path(spark, "build_tick_history")
    lines = read_csv_lines(spark, data_dir)
    tick_table.build_tick_history(read_ticks(spark, data_dir), lines, f"{root}/table", f"{root}/quarantine")
    return tick_table.read_tick_table(spark, f"{root}/table", with_mended=True)


def tick_to_board_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from each board change's source tick to the change, against the 65 s target."""
    decoded, bucket = _decoded(spark, data_dir)
    return latency.tick_to_board_latency(read_ticks(spark, data_dir), decoded, bucket=bucket)


def minute_rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute open, high, low and close of valid quotes per pair."""
    return history.minute_rate_bars(read_ticks(spark, data_dir))
