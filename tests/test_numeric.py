"""Exact rounding of rates and percentage changes, including values a hair away from a half."""

import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from quote_engine.functions.numeric import format_change, percent_change, round_rate

STEP = Decimal("0.0000000001")


def near_half_cases(n=3000, seed=11):
    """Rate pairs whose change lies within a few ten-billionths of a rounding half, either side."""
    getcontext().prec = 80
    rnd = random.Random(seed)
    cases = []
    while len(cases) < n:
        base = (Decimal(rnd.randint(1, 10**15)) * STEP * Decimal(10) ** rnd.randint(-4, 5)).quantize(STEP)
        if base == 0 or abs(base) >= 10**9:
            continue
        if rnd.random() < 0.2:
            base = -base
        half = Decimal(rnd.randint(-5000, 5000)) / 1000 + Decimal("0.0005")
        current = (base + half * base / 100).quantize(STEP)
        for d in (-1, 0, 1):
            cur = current + d * STEP
            if 0 < abs(cur) < 10**9:
                cases.append((base, cur))
    return cases


def exact_text(current, base):
    value = (100 * (current - base) / base).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return f"{value + 0:f}%".replace("-0.000%", "0.000%")


def test_percent_change_is_exact_near_halves(spark):
    cases = near_half_cases()
    df = spark.createDataFrame([(str(b), str(c)) for b, c in cases], "b string, c string").selectExpr(
        "CAST(b AS decimal(20,10)) AS b", "CAST(c AS decimal(20,10)) AS c"
    )
    got = df.select("b", "c", format_change(percent_change("c", "b")).alias("s")).collect()
    wrong = [(r.b, r.c, r.s) for r in got if r.s != exact_text(r.c, r.b)]
    assert not wrong, wrong[:5]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("1.000005", "1"), ("-1.000005", "1"), ("2.0000049999", "2"), ("1.99999", "2.0"), ("2.99999", "3.0")],
        "c string, b string",
    ).selectExpr("CAST(c AS decimal(20,10)) AS c", "CAST(b AS decimal(20,10)) AS b")
    got = [(str(r[0]), r[1]) for r in df.select(round_rate("c"), format_change(percent_change("c", "b"))).collect()]
    assert got == [
        ("1.00001", "0.001%"),
        ("-1.00001", "-200.001%"),
        ("2.00000", "0.000%"),
        ("1.99999", "-0.001%"),
        ("2.99999", "0.000%"),
    ]
