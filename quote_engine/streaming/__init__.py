"""Structured Streaming jobs: change-table refresh, tick-table loading, topic consumption, the live board and snapshot publishing."""
