"""Refreshes over a tick history against a plain loop over all firings, and reads while a table is refreshed."""

import random
import threading
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from quote_engine.operators.change_history import change_table_history, refresh_log
from quote_engine.operators.report import rate_changes
from quote_engine.operators.ticks import newest_quotes
from quote_engine.plans.refreshes import board_over_history, publish_refreshes, refresh_over_history
from quote_engine.schemas import CHANGES, TICKS
from quote_engine.sources.keyed_table import KeyedTable
from quote_engine.streaming.changes import ChangeTableStream, read_tick_stream

MINUTE = 60_000
NEW_YORK = ZoneInfo("America/New_York")
CUTOFF = int(datetime(2025, 3, 7, 17, tzinfo=NEW_YORK).timestamp() * 1000)
START = [("AAABBB", Decimal("1.10000"), "0.000%"), ("OLDPAIR", Decimal("7.00000"), "-0.500%")]


def made_up_ticks():
    """Made-up ticks: some before a cutoff, more over the next day with gaps, zeros, an overlong and a huge pair."""
    rng, rows = random.Random(6), []
    pairs = ["AAABBB", "CCCDDD", "EEEFFF", "LONGPAIRXYZ", "HUGEEE"]
    for pair in pairs:
        rows.append((len(rows), CUTOFF - rng.randrange(30_001), pair, Decimal("200000" if pair == "HUGEEE" else "1.1")))
    for start in (CUTOFF + 8 * 3_600_000, CUTOFF + 10 * 3_600_000 - 90_000):
        for _ in range(60):
            pair, rate = rng.choice(pairs), rng.choice(["0", "1.1", "1.1", "1.10001", "1.2", "-1.1"])
            if pair == "HUGEEE":
                rate = "200001"
            rows.append((len(rows), start + rng.randrange(6 * MINUTE), pair, Decimal(rate)))
    rows += [(900, CUTOFF + 10 * 3_600_000, None, Decimal("1")), (901, None, "AAABBB", Decimal("9")), (902, CUTOFF, "AAABBB", None)]
    return rows


def plain_report(rows, fire_time):
    """Rate and change per pair from the ticks up to a firing."""
    known = [row for row in rows if row[1] is not None and row[1] <= fire_time]
    anchor = max(row[1] for row in known)
    day = datetime.fromtimestamp(anchor / 1000, timezone.utc).astimezone(NEW_YORK).date() - timedelta(days=1)
    cutoff = int(datetime(day.year, day.month, day.day, 17, tzinfo=NEW_YORK).timestamp() * 1000)

    def newest(low, high):
        valid = [row for row in known if row[2] is not None and row[3] and low <= row[1] <= high]
        return {row[2]: row[3] for row in sorted(valid, key=lambda row: (row[1], row[0]))}

    current, base = newest(anchor - 30_000, anchor), newest(cutoff - 30_000, cutoff)
    found = {}
    for pair in current.keys() & base.keys():
        percent = (100 * (current[pair] - base[pair]) / base[pair]).quantize(Decimal("0.001"), ROUND_HALF_UP)
        found[pair] = (current[pair].quantize(Decimal("0.00001"), ROUND_HALF_UP), f"{percent + 0:.3f}%".replace("-0.000%", "0.000%"))
    return found


def fits(pair, value):
    return 1 <= len(pair) <= 10 and abs(value[0]) < 100_000 and len(value[1]) <= 10


def firings(rows, step, whole):
    times = [row[1] for row in rows if row[1] is not None]
    last = -(-max(times) // step) if whole else max(times) // step
    return range(-(-min(times) // step) * step, last * step + 1, step)


@pytest.fixture(scope="module")
def history(spark):
    rows = made_up_ticks()
    return rows, spark.createDataFrame(rows, TICKS), spark.createDataFrame(START, CHANGES)


def test_minute_refreshes_and_their_board(history, scratch):
    rows, ticks, start = history
    table = {pair: (rate, change) for pair, rate, change in START}
    spans = {(pair, None): [*value, None] for pair, value in table.items()}
    since = dict.fromkeys(table)
    board = {pair: (value, None, 1) for pair, value in table.items()}
    for fire_time in firings(rows, MINUTE, True):
        for pair, value in plain_report(rows, fire_time).items():
            if fits(pair, value) and table.get(pair) != value:
                if pair in table:
                    spans[pair, since[pair]][2] = fire_time
                table[pair], since[pair] = value, fire_time
                spans[pair, fire_time] = [*value, None]
        for pair, value in table.items():
            if pair not in board or board[pair][0][1] != value[1]:
                board[pair] = (value, fire_time, board[pair][2] + 1 if pair in board else 1)

    found = change_table_history(ticks, start).collect()
    assert {(r["ccy_couple"], r["valid_from"]): [r["rate"], r["change"], r["valid_to"]] for r in found} == spans
    assert len(found) == len(spans) > len(table)

    shown = board_over_history(ticks, start, f"{scratch}/topic", f"{scratch}/board", step=MINUTE).collect()
    order = sorted(board, key=lambda pair: (board[pair][1] or 0, pair))
    wanted = [(n + 1, pair, *board[pair][0], *board[pair][1:]) for n, pair in enumerate(order)]
    assert sorted(map(tuple, shown)) == wanted


def test_hourly_refreshes_are_logged_published_and_cleaned_up(spark, history, scratch):
    rows, ticks, start = history
    table, log, sent = {pair: (rate, change) for pair, rate, change in START}, {}, set()
    for fire_time in firings(rows, 60 * MINUTE, False):
        report = plain_report(rows, fire_time)
        fitting = {pair: value for pair, value in report.items() if fits(pair, value)}
        new, same = fitting.keys() - table.keys(), {pair for pair in fitting if table.get(pair) == fitting[pair]}
        table |= fitting
        changed = len(fitting) - len(new) - len(same)
        log[fire_time] = len(report), len(report) - len(fitting), len(new), changed, len(same), len(table)
        sent |= {(fire_time, pair, float(rate), change) for pair, (rate, change) in table.items()}
    assert {row["fire_time"]: tuple(row)[1:] for row in refresh_log(ticks, start).collect()} == log

    store = KeyedTable(spark, f"{scratch}/table")
    store.initialize(start)
    published = publish_refreshes(ticks, store, f"{scratch}/topic").collect()
    assert len(published) == len(sent) and {tuple(row) for row in published} == sent
    assert {row["ccy_couple"]: (row["rate"], row["change"]) for row in store.read().collect()} == table
    assert len(store.written) <= 3


def test_a_history_without_times_changes_nothing(spark, scratch):
    ticks, start = spark.createDataFrame([(1, None, "AAABBB", None)], TICKS), spark.createDataFrame(START, CHANGES)
    store = KeyedTable(spark, f"{scratch}/table")
    refresh_over_history(ticks, store)
    assert refresh_log(ticks, start).count() == 0 and store.committed_version() is None
    assert {row["valid_from"] for row in change_table_history(ticks, start).collect()} == {None}


def test_reads_succeed_while_the_table_is_refreshed_and_cleaned(spark, scratch):
    store = KeyedTable(spark, f"{scratch}/table")
    value = lambda n: spark.createDataFrame([("AAABBB", Decimal(n), "0.000%"), ("CCCDDD", Decimal(n), "0.000%")], CHANGES)
    store.initialize(value(0))
    done, failures, versions = threading.Event(), [], []

    def read():
        reader = KeyedTable(spark, f"{scratch}/table")
        while not done.is_set():
            try:
                versions.extend(reader.committed_version() for _ in range(100))
                with reader.pinned() as rows:
                    values = {row["rate"] for row in rows.collect()}
                    assert len(values) == 1
            except Exception as problem:
                failures.append(problem)

    readers = [threading.Thread(target=read) for _ in range(3)]
    for reader in readers:
        reader.start()
    for version in range(1, 25):
        store.upsert(value(version), version)
        store.remove_superseded()
    done.set()
    for reader in readers:
        reader.join()
    assert not failures and len(versions) > 1000 and None not in versions
    store.remove_superseded()
    assert len(store.written) == 2 and store.read().count() == 2


def test_an_old_explicit_cutoff_keeps_its_base(spark, history, scratch):
    rows, _, _ = history
    later = [(1000 + n, CUTOFF + 30 * 86_400_000 + n, pair, Decimal("1.3")) for n, pair in enumerate(["AAABBB", "CCCDDD"])]
    job = ChangeTableStream(spark, f"{scratch}/job", cutoff=CUTOFF)
    for part in (rows, later, [(2000, CUTOFF - 1, "CCCDDD", Decimal("1.2"))]):
        spark.createDataFrame(part, TICKS).write.mode("append").parquet(f"{scratch}/ticks")
        job.start(read_tick_stream(spark, f"{scratch}/ticks"), available_now=True).awaitTermination()
    whole = rate_changes(spark.read.schema(TICKS).parquet(f"{scratch}/ticks"), cutoff=CUTOFF)
    assert {tuple(row) for row in job.last_written().collect()} == {tuple(row) for row in whole.collect()}
    assert whole.count() == 2


def test_newest_quotes(spark, history):
    rows, ticks, _ = history
    found = newest_quotes(ticks.unionByName(ticks.where(F.col("event_id") % 2 == 0)), 4)
    wanted = set()
    for pair in {row[2] for row in rows} - {None}:
        valid = sorted({row for row in rows if row[2] == pair and row[3] and row[1] is not None}, key=lambda r: (-r[1], -r[0]))
        wanted |= {(pair, n + 1, row[0], row[1], row[3]) for n, row in enumerate(valid[:4])}
    got = list(map(tuple, found.collect()))
    assert len(got) == len(wanted) and set(got) == wanted
    assert newest_quotes(ticks)._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") == 2
