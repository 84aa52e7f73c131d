"""Report rows that the change table refused, stored by firing time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SCHEMA = "ccy_couple string, rate decimal(16,5), change string, reason string, fire_time bigint"


def write_firing_rejects(refused: DataFrame, path: str) -> None:
    """Stores refused rows in one folder for each ``fire_time``; a repeated firing replaces its own rows."""
    writer = refused.repartition("fire_time").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("fire_time").parquet(path)


def read_firing_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of every firing."""
    return spark.read.schema(_SCHEMA).parquet(path).select("fire_time", "ccy_couple", "rate", "change", "reason")
