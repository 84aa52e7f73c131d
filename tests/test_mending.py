"""One tick history from a table and raw files, against a plain loop over the same rows."""

import os
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

from quote_engine.operators.mending import mend_pairs, settle_mended
from quote_engine.plans import queries
from quote_engine.schemas import CSV_LINES, TICKS
from quote_engine.sources.tables import read_csv_lines, read_ticks
from quote_engine.sources.tick_files import parse_tick_lines
from quote_engine.sources.tick_table import build_tick_history, read_tick_table


def _mended(pair):
    if pair is None:
        return None
    return re.sub(r"[\s/]", "", unicodedata.normalize("NFKC", pair).split(".")[0]).upper()


def _plain_history(rows):
    versions = defaultdict(set)
    respelled = defaultdict(bool)
    for event_id, event_time, pair, rate in rows:
        code = _mended(pair)
        if code is None or re.fullmatch("[A-Z]{6}", code):
            versions[event_id].add((event_time, code, rate))
            respelled[event_id] |= code != pair
    return {(key, *next(iter(found)), respelled[key]) for key, found in versions.items() if len(found) == 1}


def test_spellings_are_mended_and_conflicts_kept_out(spark, scratch):
    # Made-up rows: the same quotes spelled in several ways, in a table and in a file.
    one = Decimal("1.0000000000")
    ticks = [
        (1, 1000, "EURUSD", one),
        (2, 1001, "eur/usd", one),
        (3, 1002, "ＥＵＲＵＳＤ.SPOT", one),
        (4, 1003, None, None),
        (5, 1004, "EURO", one),
        (6, 1005, "GBPUSD", one),
        (7, 1006, "GBPUSD", None),
        (7, 1006, "gbpusd", None),
        (8, 1007, "", one),
    ]
    lines = [
        ("a.csv", 1, "header"),
        ("a.csv", 2, "1,1000, eurusd ,1.0"),
        ("a.csv", 3, "6,1005,USDGBP,1.0"),
        ("a.csv", 4, "9,1008,AUDUSD.SPOT.VX4,1.0"),
        ("a.csv", 5, "10,x,AUDUSD,1.0"),
        ("a.csv", 6, "11,1009,,1.0"),
    ]
    table, quarantine = os.path.join(scratch, "table"), os.path.join(scratch, "quarantine")
    build_tick_history(spark.createDataFrame(ticks, TICKS), spark.createDataFrame(lines, CSV_LINES), table, quarantine)
    got = {r["event_id"]: (r["currency_pair"], r["mended"]) for r in read_tick_table(spark, table, with_mended=True).collect()}
    assert got == {
        1: ("EURUSD", True),
        2: ("EURUSD", True),
        3: ("EURUSD", True),
        4: (None, False),
        7: ("GBPUSD", True),
        9: ("AUDUSD", True),
    }
    kept_out = {(r["event_id"], r["line_no"], r["reason"]) for r in spark.read.parquet(quarantine).collect()}
    assert kept_out == {
        (5, None, "bad_pair"),
        (8, None, "bad_pair"),
        (11, 6, "bad_pair"),
        (6, None, "conflicting_id"),
        (6, 3, "conflicting_id"),
        (10, 5, "bad_event_time"),
    }


def test_history_of_the_tables_matches_a_plain_loop(spark, data_root):
    for size in ("odd", "sf0.001"):
        folder = os.path.join(data_root, size)
        loaded = parse_tick_lines(read_csv_lines(spark, folder), any_pair=True).where("reason IS NULL")
        rows = [tuple(r) for r in read_ticks(spark, folder).unionByName(loaded.select(*TICKS.fieldNames())).collect()]
        got = [tuple(r) for r in queries.build_tick_history(spark, folder).collect()]
        assert len(got) == len({r[0] for r in got})
        assert set(got) == _plain_history(rows)


def test_rows_are_shuffled_once(spark, scratch, capsys):
    # Made-up rows, one of them misspelled.
    rows = [(n, 1000 + n, "eurusd" if n == 5 else "EURUSD", Decimal(1)) for n in range(100)]
    spark.createDataFrame(rows, TICKS).write.parquet(os.path.join(scratch, "ticks"))
    settled = settle_mended(mend_pairs(spark.read.schema(TICKS).parquet(os.path.join(scratch, "ticks"))), 4)
    assert [r["event_id"] for r in settled.where("mended").collect()] == [5]
    capsys.readouterr()
    settled.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
