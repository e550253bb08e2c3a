"""Dashboard view requests answered in bulk.

Each request names a band, a chart size and a country.  Parameters are
validated with column expressions; the index (one row per country) is the
small side of every join and is broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.parse import strip_ws
from riskweave.schema import VIEW_LEVELS


def validated_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``level``, ``n`` and ``valid`` derived from the raw parameters."""
    level = strip_ws("risk_level")
    n = strip_ws("top_n")
    n_int = F.regexp_extract(n, r"^([0-9]+)\z", 1).try_cast("int")
    return requests.select(
        "request_id", "country",
        F.when(level.isin(*VIEW_LEVELS), level).alias("level"),
        F.when((n == "All") | ((n_int >= 5) & (n_int <= 50)), n).alias("n"),
    ).withColumn("valid", F.col("level").isNotNull() & F.col("n").isNotNull())


def view_request_details(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Per request: validated parameters and the requested country's score, band and visibility."""
    req = validated_requests(requests).withColumn("_key", strip_ws("country"))
    idx = index.select(F.col("country").alias("_country"), "safetyIndex", "riskLevel")
    joined = req.join(idx, req["_key"] == idx["_country"], "left")
    in_view = (F.col("_country").isNotNull()
               & ((F.col("level") == "All") | (F.col("riskLevel") == F.col("level"))))
    return joined.select(
        "request_id", "level", "n", "valid", F.col("_country").alias("country"),
        "safetyIndex", "riskLevel", F.coalesce(in_view, F.lit(False)).alias("inView"))


def ranked_views(index: DataFrame) -> DataFrame:
    """Every view's rows with their position descending and ascending by score."""
    tagged = index.select(F.explode(F.array(F.lit("All"), F.col("riskLevel"))).alias("view"),
                          "country", "safetyIndex")
    desc = Window.partitionBy("view").orderBy(F.desc("safetyIndex"), F.asc("country"))
    asc = Window.partitionBy("view").orderBy(F.asc("safetyIndex"), F.asc("country"))
    return (tagged.withColumn("_desc", F.row_number().over(desc))
                  .withColumn("_asc", F.row_number().over(asc)))


def view_request_rankings(requests: DataFrame, index: DataFrame) -> DataFrame:
    """For each valid request, the ranking chart rows it asks for, numbered from 1."""
    req = validated_requests(requests).filter("valid").select("request_id", "level", "n")
    ranked = ranked_views(index)
    take_all = F.col("n") == "All"
    cond = (req["level"] == ranked["view"]) & (take_all | (ranked["_desc"] <= req["n"].try_cast("int")))
    return (req.join(ranked, cond, "inner")
               .select("request_id",
                       F.when(take_all, F.col("_asc")).otherwise(F.col("_desc")).cast("int").alias("position"),
                       "country", "safetyIndex"))
