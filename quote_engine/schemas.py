"""Fixed schemas of the engine's tables.  Nothing is ever inferred."""

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: Stored precision of a tick rate.
TICK_RATE = DecimalType(20, 10)
#: Stored precision of the change table's rate.
TABLE_RATE = DecimalType(10, 5)
#: A tick rate rounded to 5 places keeps its integer digits.
REPORT_RATE = DecimalType(16, 5)

#: The tick table: one quote per row, times in epoch milliseconds (UTC).
TICKS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("event_time", LongType()),
        StructField("currency_pair", StringType()),
        StructField("rate", TICK_RATE),
    ]
)

#: Raw lines of tick CSV files, one row per line.
CSV_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

#: The change table that refresh jobs upsert into, keyed by ``ccy_couple``.
CHANGES = StructType(
    [
        StructField("ccy_couple", StringType()),
        StructField("rate", TABLE_RATE),
        StructField("change", StringType()),
    ]
)

#: A topic read as a table, with the columns of Spark's Kafka source.
MESSAGES = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

#: A decoded rate message.
DECODED = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("ccy_couple", StringType()),
        StructField("rate", DoubleType()),
        StructField("change", StringType()),
    ]
)

#: Limits the change table enforces on the rows it stores.
MAX_PAIR_CHARS = 10
MAX_CHANGE_CHARS = 10
MAX_TABLE_RATE = 100000
