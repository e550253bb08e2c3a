"""Breakdowns of the valid incidents: by year, attack type, weapon and target,
perpetrator group, location cell, and the deadliest incidents.

All of them aggregate first (partial aggregation map-side) and only then
apply windows, so every window runs over a small aggregated table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.parse import label_or_unknown, strip_ws
from riskweave.operators.canonical import casualty_count, distinct_valid_rows
from riskweave.schema import UNKNOWN

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def yearly_country_totals(valid: DataFrame) -> DataFrame:
    """Per (country, year): incidents, killed, wounded, successful attacks."""
    return valid.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("nkill").cast("bigint").alias("killed"),
        F.sum("nwound").cast("bigint").alias("wounded"),
        F.sum("success").cast("bigint").alias("successful"))


def attack_type_profile(valid: DataFrame) -> DataFrame:
    """Per (country, attack type): incidents, killed, wounded and share of the country's incidents."""
    agg = valid.groupBy("country", "attackType").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("nkill").cast("bigint").alias("killed"),
        F.sum("nwound").cast("bigint").alias("wounded"))
    total = F.sum("incidents").over(Window.partitionBy("country"))
    return agg.withColumn("share", F.col("incidents") / total * F.lit(100.0))


def weapon_target_matrix(valid: DataFrame) -> DataFrame:
    """Per (weapon type, target type): incidents, casualties and success rate (not capped)."""
    return valid.groupBy("weaponType", "targetType").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum(casualty_count()).alias("casualties"),
        (F.sum("success") / F.count(F.lit(1)) * F.lit(100.0)).alias("successRate"))


def attack_patterns(valid: DataFrame, columns: Sequence[str] = ("attackType", "targetType", "weaponType", "region"),
                    min_share: float = 1.0) -> DataFrame:
    """Labels of two or more ``columns`` that occur together in at least ``min_share`` percent of the incidents.

    Columns outside a pattern are null.  ``lift`` tells how many times oftener
    its labels meet than if they were independent.  Patterns with an unknown
    label are left out.  Incidents are first counted by all columns together, so
    the subsets are formed from few rows, however many incidents there are.
    """
    counts = valid.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum(casualty_count()).alias("hurt"))
    counts = counts.select("*", F.sum("n").over(Window.partitionBy()).alias("total"),
                           *[F.sum("n").over(Window.partitionBy(c)).alias(f"n_{c}") for c in columns])
    # All rows of a pattern agree on how often each of its labels occurs.
    patterns = counts.cube(*columns).agg(
        F.sum("n").alias("incidents"), F.sum("hurt").alias("casualties"), F.max("total").alias("total"),
        *[F.max(f"n_{c}").alias(f"n_{c}") for c in columns])
    held = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in columns])
    known = reduce(lambda a, b: a & b, [F.coalesce(F.col(c) != UNKNOWN, F.lit(True)) for c in columns])
    chance = reduce(mul, [F.when(F.col(c).isNull(), 1.0).otherwise(F.col(f"n_{c}") / F.col("total")) for c in columns])
    share = F.col("incidents") / F.col("total")
    return (patterns.where((held > 1) & known & (F.col("incidents") * 100 >= F.col("total") * min_share))
            .select(*columns, "incidents", "casualties", (share * 100).alias("share"), (share / chance).alias("lift")))


def group_activity(raw: DataFrame) -> DataFrame:
    """Per perpetrator group: incidents, countries reached, casualties, first and last year.

    The distinct count of countries is planned as a two-step aggregation keyed
    first by (group, country), so the 'Unknown' group, which may hold half of
    all rows, is spread over many tasks.
    """
    rows = distinct_valid_rows(raw, {"groupName": label_or_unknown("gname")})
    return rows.groupBy("groupName").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.countDistinct("country").alias("countries"),
        F.sum("nkill").cast("bigint").alias("killed"),
        F.sum("nwound").cast("bigint").alias("wounded"),
        F.min("year").alias("firstYear"),
        F.max("year").alias("lastYear"))


def top_countries_by_year(valid: DataFrame, k: int = 5) -> DataFrame:
    """For each year, the k countries with most casualties (ties by country)."""
    per = valid.groupBy("year", "country").agg(
        F.sum(casualty_count()).alias("casualties"),
        F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy("year").orderBy(F.desc("casualties"), F.asc("country"))
    return (per.withColumn("rank", F.row_number().over(w))
               .filter(F.col("rank") <= k)
               .select("year", "rank", "country", "casualties", "incidents"))


def deadliest_incidents(raw: DataFrame, k: int = 100) -> DataFrame:
    """The k valid incidents with most casualties, one row per incident id.

    Each id keeps its version with the most casualties (a hash aggregate);
    the final ranking is a top-k, not a full sort.
    """
    rows = distinct_valid_rows(raw, {"eventid": F.col("eventid")})
    best = rows.groupBy("eventid").agg(F.max(F.struct(
        casualty_count().alias("casualties"),
        "country", "year", "nkill", "nwound")).alias("_v"))
    return (best.select("eventid", "_v.country", "_v.year", "_v.nkill", "_v.nwound", "_v.casualties")
                .orderBy(F.desc("casualties"), F.asc("eventid")).limit(k))


def country_trend(valid: DataFrame) -> DataFrame:
    """Least-squares slope of yearly incident counts per country, zero years included.

    With n years from first to last and x = year - firstYear, the zero years
    add nothing to the sums of y and x*y, and the sums of x and x^2 have
    closed forms, so no per-year rows need to be generated.
    """
    yearly = valid.groupBy("country", "year").agg(F.count(F.lit(1)).alias("c"))
    per = yearly.groupBy("country").agg(
        F.min("year").alias("firstYear"), F.max("year").alias("lastYear"),
        F.sum("c").alias("incidents"),
        F.sum(F.col("year").cast("bigint") * F.col("c")).alias("_sxy_abs"))
    n = (F.col("lastYear") - F.col("firstYear") + 1).cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sy = F.col("incidents").cast("double")
    sxy = (F.col("_sxy_abs") - F.col("firstYear").cast("bigint") * F.col("incidents")).cast("double")
    # Adding 0.0 turns a negative zero into zero.
    slope = (n * sxy - sx * sy) / (n * sxx - sx * sx) + F.lit(0.0)
    return per.select("country", "firstYear", "lastYear", "incidents",
                      F.when(F.col("firstYear") == F.col("lastYear"), F.lit(None).cast("double"))
                       .otherwise(slope).alias("slope"))


def coordinate(c: str, bound: float):
    """A decimal number of degrees within ``bound`` of zero, else null."""
    text = strip_ws(c)
    v = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when((v >= -bound) & (v <= bound), v)


def incident_geo_grid(raw: DataFrame) -> DataFrame:
    """Valid incidents binned into one-degree cells with casualties."""
    rows = distinct_valid_rows(raw, {"_lat": coordinate("latitude", 90.0),
                                     "_lon": coordinate("longitude", 180.0)})
    return (rows.filter(F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
                .groupBy(F.floor("_lat").cast("int").alias("latCell"),
                         F.floor("_lon").cast("int").alias("lonCell"))
                .agg(F.count(F.lit(1)).alias("incidents"),
                     F.sum(casualty_count()).alias("casualties")))


def region_year_matrix(valid: DataFrame) -> DataFrame:
    """Per (region, year): incidents, casualties and countries affected (a regional heat map)."""
    return valid.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum(casualty_count()).alias("casualties"),
        F.countDistinct("country").alias("countries"))
