"""Report files: unquoted comma-separated text, one file per firing, header first."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quote_engine.functions.numeric import plain_decimal_text


#: Makes the CSV writer put out each line as it is: its special characters are ones that no report holds.
_WHOLE_LINES = {
    "sep": "\u0001",
    "quote": "\u0002",
    "comment": "\u0003",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_lines(report: DataFrame) -> DataFrame:
    """One line per row: the pair exactly as it is, the rate with 5 decimals, and the change text."""
    return report.select(F.concat_ws(",", "ccy_couple", plain_decimal_text("rate", 5), "change").alias("value"))


def _header(key_header: str) -> str:
    return f"{key_header},rate,change"


def _is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished file lies there; a write that broke off leaves none."""
    try:
        return not spark.read.text(path).isEmpty()
    except AnalysisException:
        return False


def write_report_csv(report: DataFrame, folder: str, firing: str, key_header: str = "ccy_couple") -> str:
    """Writes one firing's report as a single file with a header line; returns the firing's folder.

    A firing that is repeated keeps its finished file and replaces an unfinished one. The report has one row per active
    pair, so a single output file is small.
    """
    spark, path = report.sparkSession, os.path.join(folder, f"firing={firing}")
    if not _is_written(spark, path):
        header = spark.createDataFrame([(0, _header(key_header))], "part int, value string")
        lines = header.unionByName(report_lines(report).withColumn("part", F.lit(1)))
        lines = lines.repartition(1).sortWithinPartitions("part").select("value")
        lines.write.mode("overwrite").options(**_WHOLE_LINES).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str, key_header: str = "ccy_couple") -> DataFrame:
    """Reads a firing's report back as text; only a line's last two commas separate fields."""
    lines = spark.read.text(path).where(F.col("value") != _header(key_header))
    fields = [F.regexp_extract("value", r"^(.*),([^,]*),([^,]*)\z", n) for n in (1, 2, 3)]
    return lines.select(*(field.alias(name) for field, name in zip(fields, (key_header, "rate", "change"), strict=True)))
