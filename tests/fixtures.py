"""Small hand-built inputs with known answers."""

from decimal import Decimal

from quote_engine.schemas import TICKS

#: 17:00 New York on 2024-03-05, and one hour later.
CUTOFF = 1709676000000
ANCHOR = 1709679600000


def edge_ticks(spark, ids=None):
    """Ticks probing each boundary of the report: window edges, zeros, NULLs, ties and rounding."""
    c, a = CUTOFF, ANCHOR
    rows = [
        (1, c - 30001, "NOBASE", "9.0"),
        (2, c - 30000, "EDGEIN", "2.0"),
        (3, c, "CUTOFF", "1.0"),
        (4, c + 1, "CUTOFF", "5.0"),
        (5, c - 10, "ZEROQT", "4.0"),
        (6, c - 5, "ZEROQT", "0"),
        (7, c - 10, "HALFUP", "2.0"),
        (8, c - 10, "NEGZER", "3.0"),
        (9, c - 10, "STALEP", "1.0"),
        (10, c - 10, "TIEBRK", "1.0"),
        (11, a - 30001, "STALEP", "1.5"),
        (12, a - 30000, "EDGEIN", "2.5"),
        (13, a - 10, "NOBASE", "9.9"),
        (14, a - 10, "CUTOFF", "1.1"),
        (15, a - 10, "ZEROQT", "3.0"),
        (16, a - 10, "HALFUP", "1.99999"),
        (17, a - 10, "NEGZER", "2.99999"),
        (18, a - 10, "TIEBRK", "1.2"),
        (19, a - 10, "TIEBRK", "1.3"),
        (20, a - 5, "ZEROQT", None),
        (21, a, "ZEROQT", "0"),
    ]
    if ids is not None:
        rows = [r for r in rows if r[0] in ids]
    typed = [(i, t, p, None if r is None else Decimal(r)) for i, t, p, r in rows]
    return spark.createDataFrame(typed, TICKS)


#: The report the edge ticks must give.
EDGE_REPORT = {
    ("CUTOFF", Decimal("1.10000"), "10.000%"),
    ("EDGEIN", Decimal("2.50000"), "25.000%"),
    ("HALFUP", Decimal("1.99999"), "-0.001%"),
    ("NEGZER", Decimal("2.99999"), "0.000%"),
    ("TIEBRK", Decimal("1.30000"), "30.000%"),
    ("ZEROQT", Decimal("3.00000"), "-25.000%"),
}
