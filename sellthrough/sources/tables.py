"""Read the stored Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["fact_rows", "feed_lines", "export_cells", "ledger", "owners", "opps", "weather_feeds"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; columns are pruned and filters pushed by the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table (staged rows as stored)."""
    return read_table(spark, tables_dir, "fact_rows")


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger")


def owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "owners")


def opps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "opps")


def weather_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_feeds")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def export_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_cells")
