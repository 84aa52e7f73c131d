"""Tick CSV files: parsing lines into typed ticks, with rejects, and reading files as a stream.

A file's first line is a header and is skipped whatever it holds.  Other
lines lose one trailing carriage return, split on commas, lose double quotes
that wrap a whole field, and bind by position to
``event_id, event_time, currency_pair, rate``.  Text is kept exactly.
Ids whose loadable lines disagree are rejected entirely; identical repeats
load once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quote_engine.schemas import MAX_PAIR_CHARS, TICK_RATE
from quote_engine.session import stored

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
TICK_COLUMNS = ["event_id", "event_time", "currency_pair", "rate"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def parse_tick_lines(lines: DataFrame, *, any_pair: bool = False) -> DataFrame:
    """Parses ``(file_name, line_no, line)`` rows; adds typed tick columns and ``reason`` (NULL when loadable).

    With ``any_pair``, pair codes of any length load, for callers that mend them first.
    """
    body = lines.where(F.col("line_no") > 1)
    text = F.regexp_replace("line", r"\r\z", "")
    fields = F.transform(F.split(text, ",", -1), lambda f: F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1"))
    staged = body.withColumn("_f", fields).withColumn("_blank", F.length(text) == 0)

    def field(i: int):
        return F.try_element_at(F.col("_f"), F.lit(i + 1))

    event_id = F.when(field(0).rlike(_INTEGER), field(0).try_cast("bigint"))
    event_time = F.when(field(1).rlike(_INTEGER), field(1).try_cast("bigint"))
    pair = field(2)
    rate = F.when(field(3).rlike(_DECIMAL), field(3).try_cast(TICK_RATE))
    staged = staged.select(
        *lines.columns,
        "_blank",
        F.size("_f").alias("_n"),
        event_id.alias("event_id"),
        event_time.alias("event_time"),
        pair.alias("currency_pair"),
        rate.alias("rate"),
    )
    reason = (
        F.when(F.col("_blank"), "blank")
        .when(F.col("_n") != 4, "field_count")
        .when(F.col("event_id").isNull(), "bad_event_id")
        .when(F.col("event_time").isNull(), "bad_event_time")
        .when(F.lit(not any_pair) & ~F.char_length("currency_pair").between(1, MAX_PAIR_CHARS), "bad_pair")
        .when(F.col("rate").isNull(), "bad_rate")
    )
    return staged.withColumn("reason", reason).drop("_blank", "_n")


def load_tick_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ticks (one row per loadable id) and rejected lines with their reason.

    An id loads when all its loadable lines agree, which is when the smallest
    and largest of its full rows are equal: one partially aggregated
    ``groupBy(event_id)``.  Lines of ids that disagree join the rejects as
    ``conflicting_id``; that side output is only computed when read.
    """
    return split_parsed_lines(parse_tick_lines(lines))


def split_parsed_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ticks and rejects of lines that are parsed already."""
    loadable = parsed.where(F.col("reason").isNull())
    row = F.struct(*TICK_COLUMNS)
    per_id = loadable.groupBy("event_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    ticks = per_id.where(F.col("lo") == F.col("hi")).select("lo.*")
    conflicting = per_id.where(F.col("lo") != F.col("hi")).select("event_id")
    clashes = loadable.join(conflicting, "event_id", "left_semi").withColumn("reason", F.lit("conflicting_id"))
    rejects = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).unionByName(
        clashes.select(*REJECT_COLUMNS)
    )
    return ticks, rejects


def file_lines(splits: DataFrame) -> DataFrame:
    """Numbers the lines of text files: ``(file_name, line_no, line)`` from the rows of ``split_lines``.

    Several tasks may read one file, each a block of it.  A line's number is its place in its block plus the lines in all
    earlier blocks of the file, so only one count per block is gathered by file.  The rows must come straight from the
    scan, in its order.
    """
    lines = stored(splits.withColumn("place", F.monotonically_increasing_id()), "file_lines")
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    through = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    blocks = blocks.select("file_name", "block", (through - F.col("n") - F.col("first") + 1).alias("shift"))
    numbered = lines.join(blocks, ["file_name", "block"])
    return numbered.select("file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def split_lines(files: DataFrame) -> DataFrame:
    """Lines of a text scan with their file and the start of the block that they were read in."""
    file_name, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return files.select(file_name.alias("file_name"), block.alias("block"), F.col("value").alias("line"))


def read_tick_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reads every tick CSV file under ``folder`` as numbered lines (batch)."""
    return file_lines(split_lines(spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)))


def stream_tick_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watches ``folder`` for new tick CSV files; all blocks of a file arrive in one batch, for ``file_lines`` to number."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return split_lines(reader.load(folder))


def load_ticks_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Loads every tick CSV file under ``path``: typed ticks and rejected lines (with file, line number, reason)."""
    return load_tick_lines(read_tick_files(spark, path))
