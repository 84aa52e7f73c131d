"""Large tables are divided among more tasks, so that the rows of one task, and with them its memory, stay bounded."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quote_engine.operators import quality, sequence
from quote_engine.schemas import TICKS


@pytest.fixture()
def ticks(spark, monkeypatch):
    """Made-up ticks: 1,000 ids that come twice, for a table that tasks share by the hundred rows."""
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 100)
    rows = [(n, 5_000 - n, "EURUSD", Decimal(1)) for n in range(1_000) for _ in range(2)]
    return spark.createDataFrame(rows, TICKS)


def _tasks(rows):
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_ids_are_compared_by_more_tasks(ticks):
    found = quality.duplicate_event_ids(ticks)
    assert found.count() == 1_000
    assert _tasks(found) > 15


def test_late_ticks_are_sought_by_more_tasks(ticks, monkeypatch):
    scanned = []
    monkeypatch.setattr(quality, "running_before", lambda *a, **k: scanned.append(sequence.running_before(*a, **k)) or scanned[0])
    assert quality.late_ticks(ticks).count() == 999
    assert _tasks(scanned[0]) > 10
