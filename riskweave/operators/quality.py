"""Data-quality reports over the raw incident feed.

Each report is one or two hash aggregations.  Where whole rows must be
compared, a 128-bit fingerprint of the row stands in for it, so a shuffle
carries 16 bytes instead of the free text, and exact copies collapse map-side before
any shuffle (a group of copies holding a third of all rows costs nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.parse import digits_int, label_or_unknown, lenient_int, row_digest, strip_ws
from riskweave.functions.text import nfc_casefold_key
from riskweave.operators.cleaning import DIGEST, cleaned_rows
from riskweave.schema import LENIENT_INT_COLUMNS

DAY_MICROS = 86_400_000_000


def deduplication_report(raw: DataFrame) -> DataFrame:
    """Per cleaned country text: raw rows, distinct cleaned rows and rows removed."""
    rows = cleaned_rows(raw)
    per_row = (rows.select("country_txt", row_digest(rows).alias(DIGEST))
                   .groupBy("country_txt", DIGEST).agg(F.count(F.lit(1)).alias("n")))
    return (per_row.groupBy("country_txt")
                   .agg(F.sum("n").cast("bigint").alias("rawRows"),
                        F.count(F.lit(1)).alias("distinctRows"))
                   .withColumn("removed", F.col("rawRows") - F.col("distinctRows")))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Incident ids with more than one raw row, and how their copies differ."""
    # country_txt, nkill and received_at are part of the row, so grouping by
    # them as well as the fingerprint keeps this a hash aggregate.
    copies = (raw.select("eventid", "country_txt", "nkill", "received_at", row_digest(raw).alias(DIGEST))
                 .groupBy("eventid", DIGEST, "country_txt", "nkill", "received_at")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (copies.groupBy("eventid")
                  .agg(F.sum("n").cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinctRows"),
                       F.countDistinct("country_txt").alias("countryTexts"),
                       F.countDistinct("nkill").alias("nkillValues"),
                       F.min("received_at").alias("firstReceived"),
                       F.max("received_at").alias("lastReceived"))
                  .filter(F.col("rows") > 1))


def latest_incident_versions(raw: DataFrame) -> DataFrame:
    """The current version of every incident: the row received last.

    Country, year, nkill and nwound are derived from that row as the valid
    rows derive them (after the space trim and lenient parse), without the
    validity filter; ``versions`` counts distinct whole raw rows of the id.
    """
    rows = cleaned_rows(raw.withColumn(DIGEST, row_digest(raw)))
    derived = rows.select(
        "eventid", "received_at",
        label_or_unknown("country_txt").alias("country"),
        digits_int("iyear", strip=True).alias("year"),
        F.when(F.col("nkill") >= 0, F.col("nkill")).otherwise(F.lit(0)).alias("nkill"),
        F.when(F.col("nwound") >= 0, F.col("nwound")).otherwise(F.lit(0)).alias("nwound"),
        DIGEST)
    versions = derived.dropDuplicates()
    latest = F.max_by(F.struct("country", "year", "nkill", "nwound"), "received_at")
    return (versions.groupBy("eventid")
                    .agg(F.max("received_at").alias("receivedAt"), latest.alias("_v"),
                         F.count(F.lit(1)).alias("versions"))
                    .select("eventid", "receivedAt", "_v.country", "_v.year", "_v.nkill", "_v.nwound",
                            "versions"))


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Raw numeric texts that the parsers reject, counted per column and exact value."""
    lenient = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                        (F.col(c).isNotNull() & lenient_int(c).isNull()).alias("bad"))
               for c in LENIENT_INT_COLUMNS]
    digit_only = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                           (F.col(c).isNotNull()
                            & F.regexp_extract(strip_ws(c), r"^([0-9]+)\z", 1).try_cast("int").isNull())
                           .alias("bad"))
                  for c in ("iyear", "success", "suicide")]
    # Only rejected cells are exploded; clean values never become rows.
    rejected = F.filter(F.array(*lenient, *digit_only), lambda cell: cell["bad"])
    cells = raw.select(F.inline(rejected))
    return cells.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Country texts that split one country into several keys by case, spacing or Unicode form.

    Counts per distinct raw text come from a partial aggregation; the
    normalization runs on those distinct texts only.
    """
    per_text = (raw.select("country_txt").filter(F.col("country_txt").isNotNull())
                   .groupBy("country_txt").agg(F.count(F.lit(1)).alias("rows")))
    keyed = per_text.select(F.col("country_txt").alias("raw_value"),
                            nfc_casefold_key("country_txt").alias("normalized"), "rows")
    w = Window.partitionBy("normalized")
    return (keyed.filter(F.col("normalized") != "")
                 .withColumn("_variants", F.count(F.lit(1)).over(w))
                 .filter(F.col("_variants") > 1).drop("_variants"))


def feed_latency_report(raw: DataFrame) -> DataFrame:
    """Per UTC arrival day: records, late records (lag above 24 h), early-stamped records, max lag."""
    lag = F.unix_micros("received_at") - F.unix_micros("reported_at")
    return feed_latency(raw.select(
        F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(DAY_MICROS)).cast("int")).alias("day"),
        lag.alias("lag")))


def feed_latency(lags: DataFrame) -> DataFrame:
    """Aggregate (day, lag in microseconds) rows into the daily latency figures."""
    return lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > DAY_MICROS, 1)).alias("lateRows"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("earlyRows"),
        F.max(F.expr("lag div 1000000")).alias("maxLagSeconds"))
