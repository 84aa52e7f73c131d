"""Views without reference SQL: pair codes, approximate answers, the board as JSON and published snapshots."""

import json
import math
import os

from pyspark.sql import functions as F

from quote_engine.operators import approx, messages, quality, report
from quote_engine.plans import queries
from quote_engine.sources.tables import read_changes, read_ticks


def test_pair_code_canonical_forms(spark):
    # Made-up spellings of one pair, and of a long form.
    spellings = ["USDJPY", "usdjpy", " USDJPY", "USDJPY ", "USD/JPY", "ＵＳＤＪＰＹ", "USD　JPY", "USDJPY.SPOT.VX4", None]
    df = spark.createDataFrame([(i, 1, s, None) for i, s in enumerate(spellings)], "event_id long, event_time long, currency_pair string, rate decimal(20,10)")
    got = {r["raw_pair"]: (r["canonical"], r["too_long"], r["is_canonical"], r["row_count"]) for r in quality.pair_code_audit(df).collect()}
    for s in spellings[:7]:
        assert got[s][0] == "USDJPY"
        assert got[s][2] == (s == "USDJPY")
    assert got["USDJPY.SPOT.VX4"][:2] == ("USDJPY.SPOT.VX4", True)
    assert got[None][0] is None and got[None][3] == 1


def test_approximate_views_within_bounds(spark, data_root):
    ticks = read_ticks(spark, os.path.join(data_root, "sf0.01"))
    # Quantiles: each value's rank lies within 1% of n of ceil(q * n).
    values = sorted(float(r[0]) for r in report.report_details(ticks).select("raw_pct").collect())
    n = len(values)
    for row in approx.change_quantiles(ticks).collect():
        target = math.ceil(row["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row["value"]]
        assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
    # Distinct pairs per date within 5%.
    exact = {
        r["local_date"]: r["n"]
        for r in quality.pair_tick_counts(ticks)
        .where("valid_ticks > 0")
        .groupBy("local_date")
        .agg(F.count("*").alias("n"))
        .collect()
    }
    for r in approx.active_pairs_per_day(ticks).collect():
        assert abs(r["pairs"] - exact[r["local_date"]]) <= 0.05 * exact[r["local_date"]]
    # Heavy pairs: every pair with at least 1% of rows, none below 0.9%.
    counts = {r["currency_pair"]: r["count"] for r in ticks.where("currency_pair IS NOT NULL").groupBy("currency_pair").count().collect()}
    total = sum(counts.values())
    heavy = {r["currency_pair"]: r["ticks"] for r in approx.tick_heavy_pairs(ticks).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(counts[p] >= 0.009 * total and abs(heavy[p] - counts[p]) <= 0.001 * total for p in heavy)


def test_board_json_follows_positions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    board = queries.current_board(spark, data_dir).orderBy("position").collect()
    items = json.loads(queries.board_json(spark, data_dir).first()["board"])
    assert [(i["ccy_couple"], i["rate"], i["change"]) for i in items] == [
        (r["ccy_couple"], r["rate"], r["change"]) for r in board
    ]
    assert all(set(i) == {"ccy_couple", "rate", "change"} for i in items)
    empty = messages.board_json(spark.createDataFrame([], "position long, ccy_couple string, rate double, change string"))
    assert empty.first()["board"] == "[]"


def test_published_snapshot_parses_to_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    table = {r["ccy_couple"]: (float(r["rate"]), r["change"]) for r in read_changes(spark, data_dir).collect()}
    sent = queries.publish_change_snapshots(spark, data_dir).collect()
    assert len(sent) == len(table)
    for m in sent:
        body = json.loads(bytes(m["value"]).decode("utf-8"))
        assert set(body) == {"ccy_couple", "rate", "change"}
        assert bytes(m["key"]).decode("utf-8") == body["ccy_couple"]
        assert table[body["ccy_couple"]] == (body["rate"], body["change"])
