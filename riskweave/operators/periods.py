"""When a country's level of violence changed, and how many incidents to expect next year.

Both start from the incidents per country and year, a small table whatever the
number of records.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.config import materialize

TIE = 1e-6  # total costs that differ by less are equal
KEEP = (0.0, 0.3, 0.5, 0.65, 0.75, 0.85)  # how much of a year's weight the year before it has


def steady_periods(years: list[int], counts: list[int], penalty: float) -> list[tuple[int, int, int]]:
    """Cut the years from the first to the last into periods with a steady yearly number.

    ``years`` ascend and have positive counts; years between them count 0.  A
    period with S incidents in L years costs -2 S ln(S / L), and each cut costs
    ``penalty``.  Returns first year, last year and incidents of each period.
    Of equally cheap divisions, the one with fewest periods counts, then the
    one whose first different period starts earlier.

    A period's cost is concave in its length, so the best cuts lie right before
    or after a year with incidents, however long the gaps between them are.
    """
    edges = sorted({y for year in years for y in (year, year + 1)})  # a period lasts from one edge to another
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(years, edges)].astype(float)
    total = before[None, :] - before[:, None]
    length = np.subtract.outer(np.array(edges, float), np.array(edges, float)).T
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = np.where(total > 0, -2 * total * np.log(total / length), 0.0)
    cost[length <= 0] = np.inf
    bound = -2 * float(np.sum(np.array(counts) * np.log(counts)))  # no division costs less before its cuts
    rest = [np.append(np.full(len(edges) - 1, np.inf), 0.0)]  # least cost from each edge on, by number of periods
    while len(rest) < len(edges):
        rest.append((cost + rest[-1]).min(axis=1))
        if bound + penalty * (len(rest) - 1) > min(x[0] + penalty * i for i, x in enumerate(rest[1:])) + TIE:
            break
    totals = [x[0] + penalty * i for i, x in enumerate(rest[1:])]
    periods = next(i for i, x in enumerate(totals, 1) if x <= min(totals) + TIE)
    spare = min(totals) + TIE - penalty * (periods - 1)
    found, at = [], 0
    for left in range(periods - 1, -1, -1):
        to = int(np.argmax(cost[at] + rest[left] <= spare))
        spare -= cost[at, to]
        found.append((edges[at], edges[to] - 1, int(total[at, to])))
        at = to
    return found


def country_turning_points(valid: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Each country's years in periods with a steady yearly number of incidents.

    ``change`` is a period's yearly mean divided by that of the period before.
    A group holds one row for each year in which a country had incidents.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        found = pd.DataFrame(steady_periods(rows["year"].tolist(), rows["incidents"].tolist(), penalty),
                             columns=["startYear", "endYear", "incidents"])
        return found.assign(country=rows["country"].iloc[0])[["country", "startYear", "endYear", "incidents"]]

    periods = (valid.groupBy("country", "year").agg(F.count("*").alias("incidents")).groupBy("country")
               .applyInPandas(cut, "country string, startYear int, endYear int, incidents bigint"))
    mean = F.col("incidents") / (F.col("endYear").cast("long") - F.col("startYear") + 1)
    before = F.lag("yearlyMean").over(Window.partitionBy("country").orderBy("startYear"))
    return (periods.withColumn("yearlyMean", mean)
            .withColumn("change", F.when(before > 0, F.col("yearlyMean") / F.nullif(before, F.lit(0.0)))))


def _weighted(kept: float, total: Column) -> Column:
    """Sum over earlier years of ``total``, each year weighing ``kept`` times the one after it."""
    return F.sum(total * F.pow(F.lit(kept), F.col("ago") - 1))


def incident_forecast(valid: DataFrame, back_years: int = 5, memory: int = 15) -> DataFrame:
    """Incidents to expect per country in the year after the latest, and in the last ``back_years`` as a test.

    A forecast is a mean of the country's earlier years in which recent years
    weigh more, either as it is or scaled by how the total of all countries has
    moved against its own mean.  How fast weights fall, and whether to scale,
    is chosen anew for each target year: by the squared errors that every choice
    would have made in the ``memory`` years before it.  Rows of the target year
    or later are never used.
    """
    yearly = materialize(valid.groupBy("country", "year").agg(F.count("*").alias("n")))
    shown = [r["year"] for r in yearly.select("year").distinct().orderBy(F.desc("year")).limit(back_years).collect()]
    latest, oldest = (shown[0], shown[-1]) if shown else (0, 0)
    targets = (yearly.where(F.col("year") >= oldest - memory).select(F.explode(F.array("year", F.lit(latest + 1))).alias("target"))
               .distinct())
    past = (yearly.join(targets, F.col("year") < F.col("target"))
            .withColumn("ago", F.col("target").cast("long") - F.col("year")))
    span = F.max("ago")
    sums = past.groupBy("target", "country").agg(span.alias("span"), *[
        _weighted(k, F.col("n")).alias(f"s{i}") for i, k in enumerate(KEEP)])
    every = past.groupBy("target").agg(span.alias("all_span"), F.sum(F.when(F.col("ago") == 1, F.col("n")).otherwise(0)).alias("last"),
                                       *[_weighted(k, F.col("n")).alias(f"t{i}") for i, k in enumerate(KEEP)])

    def mean(total: str, years: str, kept: float) -> Column:
        return F.col(total) * (1 - kept) / (1 - F.pow(F.lit(kept), F.col(years))) if kept else F.col(total).cast("double")

    choices = []
    for i, kept in enumerate(KEEP):
        own = mean(f"s{i}", "span", kept)
        choices += [own, F.coalesce(own * F.col("last") / F.nullif(mean(f"t{i}", "all_span", kept), F.lit(0.0)), own)]
    actual = yearly.select(F.col("year").alias("target"), "country", F.col("n").alias("actual"))
    tried = materialize(sums.join(F.broadcast(every), "target").select("target", "country", F.array(*choices).alias("tried"))
                        .join(actual, ["target", "country"], "left").withColumn("actual", F.coalesce("actual", F.lit(0))))
    errors = (tried.select("target", "actual", F.posexplode("tried").alias("choice", "expected"))
              .groupBy("target", "choice").agg(F.sum((F.col("expected") - F.col("actual")) ** 2).alias("error")))
    so_far = Window.partitionBy("choice").orderBy("target").rangeBetween(-memory, -1)
    best = (errors.withColumn("past_error", F.coalesce(F.sum("error").over(so_far), F.lit(0.0)))
            .groupBy("target").agg(F.min(F.struct("past_error", "choice"))["choice"].alias("choice")))
    return (tried.where(F.col("target").isin([*shown, latest + 1])).join(F.broadcast(best), "target")
            .select(F.col("target").alias("year"), "country", F.get("tried", "choice").alias("expected"),
                    F.when(F.col("target") <= latest, F.col("actual")).alias("actual")))
