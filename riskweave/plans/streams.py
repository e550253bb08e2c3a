"""Streaming jobs run to completion over the incidents in a data folder.

Each function starts its streaming job over the Parquet files of ``data_dir``
matching ``glob`` (``incidents.parquet`` by default; ``*.parquet`` for a feed folder)
with an available-now trigger (every file present is processed, in as many
micro-batches as the source allows, then the query stops), waits for it, and
returns the published result.  Output and checkpoint folders live in a fresh
run folder below ``spark.checkpoint.dir`` unless ``out_dir`` is given;
calling again with the same ``out_dir`` resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import config
from riskweave.operators import scoring
from riskweave.schema import INDEX_SCHEMA
from riskweave.streaming import jobs as sj
from riskweave.streaming import tables as st

SOURCE_GLOB = "incidents.parquet"


def _source(spark, data_dir, glob=SOURCE_GLOB, max_files_per_trigger=None):
    if glob == SOURCE_GLOB and st.is_folder(spark, f"{data_dir.rstrip('/')}/{glob}"):
        return sj.incident_stream(spark, f"{data_dir.rstrip('/')}/{glob}", "*.parquet", max_files_per_trigger)
    return sj.incident_stream(spark, data_dir, glob, max_files_per_trigger)


def _folder(spark, name, out_dir):
    return out_dir or config.run_dir(spark, name)


def stream_clean_incidents(
        spark: SparkSession, data_dir: str, out_dir: str | None = None,
        glob: str = SOURCE_GLOB) -> DataFrame:
    """Stream-clean the feed into a Parquet table of distinct cleaned rows; returns the table."""
    base = _folder(spark, "stream_clean", out_dir)
    sj.stream_clean_incidents(_source(spark, data_dir, glob), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def stream_country_totals(
        spark: SparkSession, data_dir: str, out_dir: str | None = None,
        glob: str = SOURCE_GLOB) -> DataFrame:
    """Running per-country totals of the feed; returns the latest published snapshot."""
    base = _folder(spark, "stream_totals", out_dir)
    sj.stream_country_totals(_source(spark, data_dir, glob), f"{base}/totals", f"{base}/checkpoint").awaitTermination()
    return st.read_snapshot(spark, f"{base}/totals",
                            "country string, totalIncidents bigint, totalKilled bigint, totalWounded bigint, "
                            "successfulAttacks bigint, suicideAttacks bigint, propertyDamage bigint")


def stream_safety_index(
        spark: SparkSession, data_dir: str, out_dir: str | None = None,
        glob: str = SOURCE_GLOB) -> DataFrame:
    """Continuously updated safety index of the feed; returns the latest published index."""
    base = _folder(spark, "stream_index", out_dir)
    sj.stream_safety_index(_source(spark, data_dir, glob), f"{base}/index", f"{base}/checkpoint").awaitTermination()
    return scoring.ranked_index(st.read_snapshot(spark, f"{base}/index", INDEX_SCHEMA))


def stream_band_alerts(
        spark: SparkSession, data_dir: str, out_dir: str | None = None,
        glob: str = SOURCE_GLOB) -> DataFrame:
    """Alert feed of risk-band changes after each day of arrivals; returns all alerts published."""
    base = _folder(spark, "stream_alerts", out_dir)
    sj.stream_band_alerts(_source(spark, data_dir, glob), base, f"{base}/checkpoint").awaitTermination()
    return st.read_batches(spark, f"{base}/alerts",
                           "day date, country string, bandBefore string, bandAfter string, safetyIndex double")


def stream_feed_latency(
        spark: SparkSession, data_dir: str, out_dir: str | None = None,
        glob: str = SOURCE_GLOB) -> DataFrame:
    """Daily arrival, late and early-stamped counts of the feed; returns the latest snapshot."""
    base = _folder(spark, "stream_latency", out_dir)
    sj.stream_feed_latency(_source(spark, data_dir, glob), f"{base}/daily", f"{base}/checkpoint").awaitTermination()
    return st.read_snapshot(spark, f"{base}/daily",
                            "day date, rows bigint, lateRows bigint, earlyRows bigint, maxLagSeconds bigint")


def stream_hourly_arrivals(
        spark: SparkSession, data_dir: str, out_dir: str | None = None,
        glob: str = SOURCE_GLOB) -> DataFrame:
    """On-time records per reporting hour and region (late rows set aside); returns current counts."""
    base = _folder(spark, "stream_hourly", out_dir)
    late, counts = sj.stream_hourly_arrivals(_source(spark, data_dir, glob), f"{base}/counts", f"{base}/late",
                                             f"{base}/checkpoint")
    late.awaitTermination()
    counts.awaitTermination()
    return sj.hourly_counts(spark, f"{base}/counts")


def stream_upsert_incidents(
        spark: SparkSession, data_dir: str, out_dir: str | None = None,
        glob: str = SOURCE_GLOB) -> DataFrame:
    """Current version of every incident, merged batch by batch; returns the current table."""
    base = _folder(spark, "stream_upsert", out_dir)
    sj.stream_upsert_incidents(_source(spark, data_dir, glob), f"{base}/incidents", f"{base}/checkpoint").awaitTermination()
    return st.read_changes(spark, f"{base}/incidents", ["eventid"],
                           "eventid string, receivedAt timestamp, country string, year int, nkill int, "
                           "nwound int, versions bigint").select(
        "eventid", "receivedAt", "country", "year", "nkill", "nwound", F.col("versions"))
