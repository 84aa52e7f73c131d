"""History queries against answers worked out by hand, and replays against the plain report at each firing."""

from decimal import Decimal

from fixtures import CUTOFF

from quote_engine.operators import history, quality
from quote_engine.operators.report import rate_changes
from quote_engine.schemas import TICKS
from quote_engine.sources.firing_rejects import read_firing_rejects, write_firing_rejects

MINUTE = 60_000
#: Ten hours after the cutoff, on the next day in New York.
DAWN = CUTOFF + 10 * history.HOUR_MS


def ticks(spark, *rows):
    return spark.createDataFrame([(i, t, p, None if r is None else Decimal(r)) for i, t, p, r in rows], TICKS)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_late_ticks_judge_an_id_in_each_of_its_pairs(spark):
    table = ticks(
        spark,
        (1, 1000, "EURUSD", "1.1"),
        (1, 5000, "USDJPY", "150"),
        (2, 400, "EURUSD", "1.2"),
        (2, 300, "EURUSD", None),
        (2, 4000, "USDJPY", "151"),
        (3, 1000, "EURUSD", "1.1"),
        (4, None, "EURUSD", "1.1"),
        (5, 10, None, "1.1"),
    )
    assert rows(quality.late_ticks(table)) == {(2, "EURUSD", 300, 700), (2, "USDJPY", 4000, 1000)}


def test_cross_rates_need_three_currencies_and_one_minute(spark):
    table = ticks(
        spark,
        (1, 0, "EURUSD", "9"),
        (2, 59_999, "EURUSD", "2"),
        (3, 10, "USDJPY", "100"),
        (4, 20, "EURJPY", "250"),
        (5, 30, "EURJPY", "0"),
        (6, 40, "EUREUR", "1"),
        (7, 40, "eurjpy", "1"),
        (8, 40, "EURJPY ", "1"),
        (9, MINUTE, "EURJPY", "260"),
    )
    found = rows(history.cross_rate_check(table))
    assert found == {(0, "EURJPY", "USD", Decimal("250"), Decimal("2"), Decimal("100"), 1.25)}
    assert not rows(history.cross_rate_check(table.limit(0)))


def test_backfill_lists_the_reports_that_late_ticks_change(spark):
    old = ticks(
        spark,
        (1, CUTOFF, "EURUSD", "1"),
        (2, CUTOFF, "USDJPY", "100"),
        (3, DAWN - 5, "EURUSD", "1.1"),
        (4, DAWN - 5, "USDJPY", "101"),
        (5, DAWN - 5, "GBPUSD", "1.3"),
    )
    late = ticks(
        spark,
        (101, CUTOFF - 1, "GBPUSD", "1.0"),
        (102, DAWN, "EURUSD", "1.2"),
        (103, DAWN + 2 * history.HOUR_MS, "EURUSD", "1.2"),
    )
    found = {(r["fire_time"], r["ccy_couple"]): r for r in history.backfill_restatements(old, late).collect()}
    every = old.unionByName(late)
    reports = []
    fires = range(CUTOFF, DAWN + 2 * history.HOUR_MS + 1, history.HOUR_MS)
    for table in (old, every):
        report = {}
        for fire in fires:
            for pair, rate, change in rows(rate_changes(table.where(f"event_time <= {fire}"))):
                report[fire, pair] = (rate, change)
        reports.append(report)
    before, after = reports
    expected = {key for key in before.keys() | after.keys() if before.get(key) != after.get(key)}
    assert found.keys() == expected
    for key, row in found.items():
        assert (row["old_rate"], row["old_change"]) == before.get(key, (None, None))
        assert (row["new_rate"], row["new_change"]) == after.get(key, (None, None))
    assert tuple(found[DAWN, "GBPUSD"])[2:] == ("added", None, None, Decimal("1.30000"), "30.000%")
    assert found[DAWN, "EURUSD"]["status"] == "changed"
    assert found[DAWN + 2 * history.HOUR_MS, "USDJPY"]["status"] == "removed"


def test_a_repeated_firing_replaces_its_own_rejects(spark, scratch):
    table = ticks(
        spark,
        (1, CUTOFF, "", "1"),
        (2, CUTOFF, "MORETHANTEN", "1"),
        (3, DAWN, "", "2"),
        (4, DAWN, "MORETHANTEN", "200000"),
    )
    refused = history.refused_changes(table)
    path = f"{scratch}/rejects"
    write_firing_rejects(refused, path)
    once = read_firing_rejects(spark, path).collect()
    write_firing_rejects(refused, path)
    assert sorted(map(tuple, read_firing_rejects(spark, path).collect())) == sorted(map(tuple, once))
    assert {(r["fire_time"], r["ccy_couple"], r["reason"]) for r in once} == {
        (DAWN, "", "pair_empty"),
        (DAWN, "MORETHANTEN", "pair_too_long"),
    }
