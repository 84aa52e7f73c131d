"""Each query with a DuckDB reference statement returns the same rows on the small and the odd tables."""

import glob
import os

import pytest

import compare
from quote_engine.plans import queries, streams

NAMES = sorted(
    os.path.basename(p)[:-4] for p in glob.glob(os.path.join(compare.PACKAGE, "*", "sql", "*.sql"))
)


def job(name):
    return getattr(queries, name, None) or getattr(streams, name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    got = [tuple(r) for r in job(name)(spark, data_dir).collect()]
    expected = compare.duckdb_rows(data_dir, compare.reference_sql(name))
    assert compare.same(got, expected), compare.diff(got, expected)
