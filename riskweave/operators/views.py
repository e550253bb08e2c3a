"""Dashboard queries over the safety index.

A *view* is the index filtered to one risk band (or all rows).  Views are
never rescored: the maxima stay those of the whole index.  Every ranking
breaks ties by country ascending, so results do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.schema import INDEX_COLUMNS, SUMMARY_TABLE_COLUMNS, VIEW_LEVELS


def filter_by_risk(index: DataFrame, level: str = "All") -> DataFrame:
    """The rows of one band (exact match), or every row for 'All'."""
    if level == "All":
        return index
    return index.filter(F.col("riskLevel") == F.lit(level))


def country_detail(view: DataFrame, country: str) -> DataFrame:
    """The full row of one country, matched exactly; no row when absent."""
    return view.filter(F.col("country") == F.lit(country)).select(*INDEX_COLUMNS).limit(1)


def risk_distribution(view: DataFrame) -> DataFrame:
    """Countries per band present in the view with each band's share, largest first."""
    counts = view.groupBy("riskLevel").agg(F.count(F.lit(1)).alias("countries"))
    total = F.sum("countries").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("countries") / total * F.lit(100.0))
                  .orderBy(F.desc("countries"), F.asc("riskLevel")))


def risk_levels(index: DataFrame) -> DataFrame:
    """Distinct bands of the whole index, alphabetical by code point."""
    return index.select("riskLevel").distinct().orderBy("riskLevel")


def _parse_n(n):
    if isinstance(n, str) and n == "All":
        return None
    n = int(n)
    if n <= 0:
        raise ValueError("n must be a positive whole number or 'All'")
    return n


def safest_countries(view: DataFrame, n=15) -> DataFrame:
    """Ranking chart data: the n highest scores, or for 'All' every row ascending."""
    cols = ["country", "safetyIndex", "riskLevel"]
    k = _parse_n(n)
    if k is None:
        return view.select(*cols).orderBy(F.asc("safetyIndex"), F.asc("country"))
    return view.select(*cols).orderBy(F.desc("safetyIndex"), F.asc("country")).limit(k)


def most_casualties(view: DataFrame, n=15) -> DataFrame:
    """Casualty chart data: the n rows with most casualties, split into killed and wounded."""
    cols = ["country", "totalKilled", "totalWounded", "casualties"]
    ordered = view.select(*cols).orderBy(F.desc("casualties"), F.asc("country"))
    k = _parse_n(n)
    return ordered if k is None else ordered.limit(k)


def country_list(view: DataFrame) -> DataFrame:
    """Country names in code-point order, as offered to the detail selector."""
    return view.select("country").orderBy("country")


def summary_table(view: DataFrame) -> DataFrame:
    """Eight index columns by safety index descending, then country."""
    return view.select(*SUMMARY_TABLE_COLUMNS).orderBy(F.desc("safetyIndex"), F.asc("country"))


def headline_figures() -> list[Column]:
    """Aggregates of a view: countries, incidents, casualties and its safest country, ties to the smallest name."""
    best = F.min(F.struct((-F.col("safetyIndex")).alias("index"), F.col("country")))
    return [F.count(F.lit(1)).alias("countries"),
            F.coalesce(F.sum("totalIncidents"), F.lit(0)).cast("bigint").alias("incidents"),
            F.coalesce(F.sum("casualties"), F.lit(0)).cast("bigint").alias("casualties"),
            best["country"].alias("safestCountry"), (-best["index"]).alias("safestIndex")]


def view_levels(spark: SparkSession) -> DataFrame:
    """The five view names as a one-column table."""
    return spark.createDataFrame([(v, i) for i, v in enumerate(VIEW_LEVELS)], "view string, _pos int")


def risk_report(index: DataFrame, mapped: DataFrame) -> DataFrame:
    """Headline figures of every view in one aggregation.

    ``mapped`` is the index with a boolean ``mapped`` column (see
    :func:`riskweave.operators.geo.mark_mapped`).  Each index row is counted in
    the 'All' view and in its own band's view; views without rows still appear
    with zero counts and no safest country.
    """
    spark = index.sparkSession
    tagged = mapped.select(
        F.explode(F.array(F.lit("All"), F.col("riskLevel"))).alias("view"),
        "country", "safetyIndex", "totalIncidents", "casualties", "mapped")
    agg = tagged.groupBy("view").agg(*headline_figures(), F.sum(F.col("mapped").cast("bigint")).alias("mappedCountries"))
    return (view_levels(spark).join(F.broadcast(agg), "view", "left")
        .select(
            "view",
            F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"),
            F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
            F.coalesce("casualties", F.lit(0)).cast("bigint").alias("casualties"),
            "safestCountry", "safestIndex",
            F.coalesce("mappedCountries", F.lit(0)).cast("bigint").alias("mappedCountries"),
            "_pos")
        .orderBy("_pos").drop("_pos"))
