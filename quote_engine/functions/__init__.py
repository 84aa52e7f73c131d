"""Scalar expressions: time zones, exact rate arithmetic and pair-code text."""

from quote_engine.functions.numeric import format_change, percent_change, raw_percent_change, round_rate
from quote_engine.functions.time import (
    NEW_YORK,
    event_timestamp,
    local_clock_millis,
    local_date,
    local_time,
    previous_cutoff,
)

__all__ = [
    "NEW_YORK",
    "event_timestamp",
    "format_change",
    "local_clock_millis",
    "local_date",
    "local_time",
    "percent_change",
    "previous_cutoff",
    "raw_percent_change",
    "round_rate",
]
