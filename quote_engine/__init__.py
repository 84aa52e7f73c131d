"""Quote engine: currency-quote analytics on Apache Spark.

From a table or stream of ticks (``event_id, event_time, currency_pair, rate``)
the engine finds each pair's latest valid rate, looks up its rate at the daily
17:00 New York cutoff and reports the percentage change in exact decimal
arithmetic.  Reports are delivered as DataFrames, CSV files, upserted change
tables and JSON message streams, and a live board keeps one entry per pair that
moves only when the pair's change text moves.

Every operator is a plain function from DataFrames to DataFrames built from
Spark SQL expressions, so Catalyst can push filters into the scan, prune
columns and aggregate partially before each shuffle.
"""

from quote_engine.schemas import CHANGES, MESSAGES, TICKS

__all__ = ["CHANGES", "MESSAGES", "TICKS"]
