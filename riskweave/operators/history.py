"""The safety index over time: as it stood after each year, before and after a
split year, and before and after a cutoff in arrival time.

Each variant aggregates the valid rows once into small per-(scenario,
country) totals, writes these as a checkpoint, and scores every scenario with its own maxima by
partitioning the scoring window by scenario.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.config import materialize
from riskweave.operators.canonical import distinct_valid_rows
from riskweave.operators.scoring import country_totals, score_totals
from riskweave.schema import TOTAL_COLUMNS


def cumulative_index(valid: DataFrame, time_col: str, as_of: str) -> DataFrame:
    """The index as it stood after each value T of ``time_col``: rows with time <= T."""
    return cumulative_scores(country_totals(valid, ["country", time_col]), time_col, as_of)


def cumulative_scores(totals: DataFrame, time_col: str, as_of: str) -> DataFrame:
    """The index after each value T of ``time_col``, from totals per country and time.

    One row per (``as_of``, country) from the country's first time on, with
    maxima taken within each T.  Times are numbered densely so each country
    expands to exactly the times that occur, joined back by an equi-join;
    cumulative totals are running sums over each country's (short) list of
    times.  Returns ``as_of``, country and all 12 index columns.
    """
    per_time = materialize(totals)
    times = (per_time.select(time_col).distinct()
                     .withColumn("_i", F.row_number().over(Window.orderBy(time_col)))
                     .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy())))
    first = (per_time.groupBy("country").agg(F.min(time_col).alias(time_col))
                     .join(times, time_col)
                     .select("country", F.col("_i").alias("_first"), F.col("_n").alias("_last")))
    grid = (first.select("country", F.explode(F.sequence("_first", "_last")).alias("_i"))
                 .join(times.drop("_n"), "_i")
                 .select("country", F.col(time_col).alias(as_of)))
    cum = Window.partitionBy("country").orderBy(as_of).rowsBetween(Window.unboundedPreceding, 0)
    filled = (grid.join(per_time.withColumnRenamed(time_col, as_of), ["country", as_of], "left")
                  .select("country", as_of, *[
                      F.sum(F.coalesce(F.col(c), F.lit(0))).over(cum).cast("bigint").alias(c)
                      for c in TOTAL_COLUMNS]))
    return score_totals(filled, partition_by=[as_of])


def index_history(valid: DataFrame) -> DataFrame:
    """Index after each year Y present in the data: rows with year <= Y, maxima within Y."""
    scored = cumulative_index(valid, "year", "asOfYear")
    return scored.select("asOfYear", "country", "safetyIndex", "riskLevel", "totalIncidents", "casualties")


def band_changes(scored: DataFrame) -> DataFrame:
    """Days on which a country's band differs from that of the day before it in ``scored``; the first band is a change."""
    before = F.lag("riskLevel").over(Window.partitionBy("country").orderBy("day"))
    return (scored.select("day", "country", before.alias("bandBefore"), F.col("riskLevel").alias("bandAfter"), "safetyIndex")
            .where(~F.col("bandBefore").eqNullSafe(F.col("bandAfter"))))


def arrival_day() -> Column:
    """UTC calendar day of ``received_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))


def band_transitions(raw: DataFrame) -> DataFrame:
    """Arrival days on which a country's band changed as the index accumulated.

    The index is rebuilt as of the end of every UTC arrival day (rows
    received up to that day); a row is reported where a country's band
    differs from its band on the previous arrival day it was scored.
    """
    rows = distinct_valid_rows(raw, {"arrivalDay": arrival_day()})
    return (band_changes(cumulative_index(rows, "arrivalDay", "day")).where("bandBefore is not null")
            .select("country", "day", "bandBefore", "bandAfter", F.col("safetyIndex").alias("indexAfter")))


def _ranked_scenarios(totals: DataFrame) -> DataFrame:
    scored = score_totals(totals, partition_by=["scenario"])
    w = Window.partitionBy("scenario").orderBy(F.desc("safetyIndex"))
    return scored.withColumn("rank", F.rank().over(w))


def _side(scored: DataFrame, name: str, cols: dict[str, str]) -> DataFrame:
    return scored.filter(F.col("scenario") == name).select(
        "country", *[F.col(src).alias(dst) for src, dst in cols.items()])


def period_comparison(valid: DataFrame, split_year: int = 2000) -> DataFrame:
    """Index before and after a split year, each period with its own maxima, with ranks."""
    tagged = valid.withColumn(
        "scenario", F.when(F.col("year") < F.lit(split_year), F.lit("before")).otherwise(F.lit("after")))
    scored = _ranked_scenarios(materialize(country_totals(tagged, ["scenario", "country"])))
    before = _side(scored, "before", {"safetyIndex": "indexBefore", "rank": "rankBefore"})
    after = _side(scored, "after", {"safetyIndex": "indexAfter", "rank": "rankAfter"})
    return (before.join(after, "country", "full")
                  .select("country", "indexBefore", "indexAfter",
                          F.col("rankBefore").cast("int").alias("rankBefore"),
                          F.col("rankAfter").cast("int").alias("rankAfter"),
                          (F.col("indexAfter") - F.col("indexBefore")).alias("change")))


def index_change_since(raw: DataFrame, cutoff: Column) -> DataFrame:
    """How each country's index and band change by adding the rows received at or after ``cutoff``.

    One pass: valid rows are tagged by arrival before the cutoff, totals are
    taken per (tag, country), and the two scenarios are scored side by side.
    """
    rows = distinct_valid_rows(raw, {"_early": F.col("received_at") < cutoff})
    split = materialize(country_totals(rows, ["_early", "country"]))
    sums = [F.sum(c).cast("bigint").alias(c) for c in TOTAL_COLUMNS]
    after = split.groupBy("country").agg(*sums).withColumn("scenario", F.lit("after"))
    before = (split.filter("_early").drop("_early")
                   .select("country", *TOTAL_COLUMNS).withColumn("scenario", F.lit("before")))
    scored = score_totals(after.unionByName(before), partition_by=["scenario"])
    b = _side(scored, "before", {"safetyIndex": "indexBefore", "riskLevel": "bandBefore"})
    a = _side(scored, "after", {"safetyIndex": "indexAfter", "riskLevel": "bandAfter"})
    return (b.join(a, "country", "full")
             .select("country", "indexBefore", "indexAfter", "bandBefore", "bandAfter",
                     (~F.col("bandBefore").eqNullSafe(F.col("bandAfter"))).alias("bandChanged")))
