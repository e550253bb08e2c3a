"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw incident records, every column text except the two timestamps."""
    return read_table(spark, data_dir, "incidents")


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country name to map code dictionary."""
    return read_table(spark, data_dir, "country_codes").select("country", "iso_alpha")


def view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view requests with their raw parameters."""
    return read_table(spark, data_dir, "view_requests")


def incident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported CSV files, one physical line per row."""
    return read_table(spark, data_dir, "incident_files")
