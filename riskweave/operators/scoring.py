"""Per-country totals and the weighted safety index.

With N, K, W and S for a group's incidents, killed, wounded and successful
attacks, and maxN, maxK, maxW the largest totals over all groups (a maximum of
0 counting as 1):

    safetyIndex = round((1-N/maxN)*wN + (1-K/maxK)*wK + (1-W/maxW)*wW + (1-S/N)*wS, 2)

in doubles, added left to right, rounded half-up and never clamped.  Higher
is safer.  The maxima come from a window over the (small) totals table, so
the input is scanned once and no value passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.canonical import valid_incidents
from riskweave.schema import (
    DEFAULT_THRESHOLDS,
    DEFAULT_WEIGHTS,
    INDEX_COLUMNS,
    RISK_COLORS,
)


def country_totals(valid: DataFrame, key: str | Sequence[str] = "country") -> DataFrame:
    """Per key: incident count and sums of killed, wounded, successful, suicide and damage.

    A hash aggregate with map-side partial aggregation: each task ships one
    row per key, so a key holding a third of all rows does not skew the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("totalIncidents"),
        F.sum("nkill").cast("bigint").alias("totalKilled"),
        F.sum("nwound").cast("bigint").alias("totalWounded"),
        F.sum("success").cast("bigint").alias("successfulAttacks"),
        F.sum("suicide").cast("bigint").alias("suicideAttacks"),
        F.sum("propertyDamage").cast("bigint").alias("propertyDamage"),
    )


def _max_or_one(c: str, w) -> Column:
    m = F.max(c).over(w)
    return F.when(m.isNull() | (m == 0), F.lit(1)).otherwise(m).cast("double")


def risk_level(score: Column, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> Column:
    """Band of a rounded score: above low Low, above moderate Moderate, above high High."""
    low, moderate, high = thresholds
    return (F.when(score > F.lit(float(low)), F.lit("Low"))
             .when(score > F.lit(float(moderate)), F.lit("Moderate"))
             .when(score > F.lit(float(high)), F.lit("High"))
             .otherwise(F.lit("Critical")))


def color_code(level: Column) -> Column:
    """Stored colour of a band."""
    return (F.when(level == "Critical", F.lit(RISK_COLORS["Critical"]))
             .when(level == "High", F.lit(RISK_COLORS["High"]))
             .when(level == "Moderate", F.lit(RISK_COLORS["Moderate"]))
             .otherwise(F.lit(RISK_COLORS["Low"])))


def with_maxima(totals: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``maxIncidents``, ``maxKilled``, ``maxWounded`` (0 or null counts as 1) to every row.

    The maxima come from a window over the totals table, which has one row per
    country or region, within each ``partition_by`` group.
    """
    cols = {"maxIncidents": "totalIncidents", "maxKilled": "totalKilled", "maxWounded": "totalWounded"}
    w = Window.partitionBy(*partition_by)
    return totals.select("*", *[_max_or_one(src, w).alias(dst) for dst, src in cols.items()])


def normalized_scores(df: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS[:3]) -> DataFrame:
    """Weighted inverse shares of the maxima: ``incidentScore``, ``fatalityScore``, ``injuryScore``."""
    wN, wK, wW = (float(w) for w in weights)
    return df.select(
        "*",
        ((F.lit(1) - F.col("totalIncidents") / F.col("maxIncidents")) * F.lit(wN)).alias("incidentScore"),
        ((F.lit(1) - F.col("totalKilled") / F.col("maxKilled")) * F.lit(wK)).alias("fatalityScore"),
        ((F.lit(1) - F.col("totalWounded") / F.col("maxWounded")) * F.lit(wW)).alias("injuryScore"))


def success_score(df: DataFrame, weight: float = DEFAULT_WEIGHTS[3]) -> DataFrame:
    """``successRateScore`` from the key's own success ratio."""
    return df.select("*", ((F.lit(1) - F.col("successfulAttacks") / F.col("totalIncidents"))
                           * F.lit(float(weight))).alias("successRateScore"))


def composite_index(df: DataFrame) -> DataFrame:
    """``safetyIndex``: the four scores added left to right, rounded half-up to 2 places."""
    total = (F.col("incidentScore") + F.col("fatalityScore")
             + F.col("injuryScore") + F.col("successRateScore"))
    return df.select("*", F.round(total, 2).alias("safetyIndex"))


def casualties(df: DataFrame) -> DataFrame:
    """``casualties``: killed plus wounded."""
    return df.select("*", (F.col("totalKilled") + F.col("totalWounded")).alias("casualties"))


def success_rate(df: DataFrame) -> DataFrame:
    """``attackSuccessRate``: successful attacks per incident as a percentage, 2 places."""
    return df.select("*", F.round(F.col("successfulAttacks") / F.col("totalIncidents") * F.lit(100), 2)
                     .alias("attackSuccessRate"))


def classify(df: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """``riskLevel`` and ``colorCode`` from the rounded score."""
    level = risk_level(F.col("safetyIndex"), thresholds)
    return df.select("*", level.alias("riskLevel"), color_code(level).alias("colorCode"))


def score_totals(totals: DataFrame, key: str = "country",
                 weights: Sequence[float] = DEFAULT_WEIGHTS,
                 thresholds: Sequence[float] = DEFAULT_THRESHOLDS,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Score a totals table: the 12 index columns (``key`` first) plus ``partition_by``.

    Maxima are taken within each ``partition_by`` group (all rows when empty).  Catalyst collapses the steps
    into one projection.
    """
    scored = with_maxima(totals, partition_by)
    scored = success_score(normalized_scores(scored, weights[:3]), weights[3])
    scored = classify(success_rate(casualties(composite_index(scored))), thresholds)
    cols = [key] + list(INDEX_COLUMNS[1:])
    return scored.select(*partition_by, *cols)


def rank_order(key: str = "country") -> list[Column]:
    """Index order: safety index descending, then key ascending by code point."""
    return [F.desc("safetyIndex"), F.asc(key)]


def ranked_index(scored: DataFrame, key: str = "country") -> DataFrame:
    """The 12 index columns sorted safest first, ties by key."""
    return scored.orderBy(*rank_order(key))


def safety_index_from_valid(valid: DataFrame, key: str = "country",
                            weights: Sequence[float] = DEFAULT_WEIGHTS,
                            thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Ranked safety index of canonical valid rows grouped by ``key``."""
    scored = score_totals(country_totals(valid, key), key, weights, thresholds)
    if key != "country":
        return ranked_index(scored, key)
    return ranked_index(scored)


def safety_index(raw: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                 thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Raw incident rows to the ranked per-country safety index (one lazy plan)."""
    return safety_index_from_valid(valid_incidents(raw), "country", weights, thresholds)


def top_k(index: DataFrame, k: int = 15) -> DataFrame:
    """The k safest rows, ties at the cut decided by country (a top-k, no full sort)."""
    return index.orderBy(*rank_order()).limit(k)
