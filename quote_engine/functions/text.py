"""Pair-code text functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(text: Column | str) -> Column:
    """Number of Unicode code points (Spark's ``char_length``)."""
    return F.char_length(_col(text))


def _canonical_udf():
    # Built inside a function so the UDF is shipped to Python workers by value.
    @pandas_udf("string")
    def canonical(values: pd.Series) -> pd.Series:
        import re
        import unicodedata

        drop = re.compile(r"[\s/]")

        def one(v):
            if v is None:
                return None
            return drop.sub("", unicodedata.normalize("NFKC", v)).upper()

        return values.map(one)

    return canonical


def canonical_pair(pair: Column | str) -> Column:
    """Canonical pair code: NFKC-normalised, all Unicode white space and ``/`` removed, upper case.

    Spark has no Unicode normalisation function, so this runs in an
    Arrow-batched pandas UDF; callers apply it to distinct spellings only.
    """
    return _canonical_udf()(_col(pair))
