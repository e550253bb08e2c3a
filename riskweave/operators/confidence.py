"""How firm the safety index is, given that it rests on few or extreme incidents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.config import materialize
from riskweave.operators.scoring import country_totals, ranked_index, score_totals

SUMS = ("totalIncidents", "totalKilled", "totalWounded", "successfulAttacks")


def index_confidence(valid: DataFrame, seed: int = 0, replicates: int = 400) -> DataFrame:
    """Standard error of each country's index and the share of replicates that keep its band.

    A bootstrap over counts: incidents with equal country, killed, wounded and
    success are one outcome, and each replicate draws how often it occurs from
    a Poisson distribution around its count.  The index depends on ratios of
    totals only, for which this equals drawing the rows with replacement.  The
    draws depend on ``seed`` and the outcome, not on how rows are partitioned.
    """
    columns = ["country", "nkill", "nwound", "success"]
    outcomes = materialize(valid.groupBy(*columns).agg(F.count("*").alias("n"))
                           .withColumn("key", F.xxhash64(*columns)))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for country, rows in batch.groupby("country"):
                sums = np.zeros((len(SUMS), replicates), np.int64)
                for key, n, *values in rows[["key", "n", "nkill", "nwound", "success"]].itertuples(index=False):
                    times = np.random.default_rng([seed, key % 2**64]).poisson(n, replicates)
                    sums += np.outer([1, *values], times)
                yield pd.DataFrame({"country": country, "replicate": np.arange(replicates), **dict(zip(SUMS, sums))})

    def scored(totals: DataFrame, *by: str) -> DataFrame:
        totals = totals.withColumns({"suicideAttacks": F.lit(0), "propertyDamage": F.lit(0)})
        return score_totals(totals, partition_by=by)

    draws = (outcomes.mapInPandas(draw, "country string, replicate int, " + ", ".join(f"{c} long" for c in SUMS))
             .groupBy("replicate", "country").agg(*[F.sum(c).alias(c) for c in SUMS]).where("totalIncidents > 0"))
    redrawn = scored(draws, "replicate").select("country", F.col("safetyIndex").alias("drawn"),
                                                F.col("riskLevel").alias("band"))
    index = scored(outcomes.groupBy("country").agg(F.sum("n").alias("totalIncidents"), *[
        F.sum(F.col(c) * F.col("n")).alias(total) for c, total in zip(columns[1:], SUMS[1:])]))
    return (index.join(redrawn, "country").groupBy("country", "safetyIndex", "riskLevel", "totalIncidents")
            .agg(F.stddev("drawn").alias("standardError"),
                 F.avg((F.col("band") == F.col("riskLevel")).cast("double")).alias("bandShare")))


def with_steadied_successes(totals: DataFrame) -> DataFrame:
    """Totals whose success rates are drawn to the overall rate, the more so the fewer incidents a country has.

    The countries' true rates are taken to vary around the overall one as a beta
    distribution does.  ``alike``, the correlation between incidents of one
    country, measures how far the observed rates differ beyond chance: at 0
    every country gets the overall rate, at 1 each keeps its own.
    ``successfulAttacks`` may not exceed ``totalIncidents``, and becomes a double.
    """
    every = Window.partitionBy()  # totals have one row a country
    n, won = F.col("totalIncidents"), F.col("successfulAttacks")
    sums = totals.select("*", *[F.sum(x).over(every).alias(name) for name, x in {
        "_n": n, "_won": won, "_countries": F.lit(1), "_squares": n.cast("double") * n, "_own": won.cast("double") * won / n}.items()])
    rate, free = F.col("_won") / F.col("_n"), F.col("_countries") - 1
    spread = F.try_divide(F.col("_own") - rate * F.col("_won"), rate * (1 - rate))
    alike = F.try_divide(spread - free, F.col("_n") - F.col("_squares") / F.col("_n") - free)
    alike = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(alike, F.lit(0.0))))
    trust = n * alike / (n * alike + 1 - alike)
    return sums.select(*[c for c in totals.columns if c != "successfulAttacks"],
                       (n * (rate + (won / n - rate) * trust)).alias("successfulAttacks"))


def steadied_safety_index(valid: DataFrame) -> DataFrame:
    """Ranked safety index in which a country's few incidents can't give it an extreme success rate.

    ``attackSuccessRate`` is the steadied rate; a success value above 1 counts
    as one success.  All else is as in the plain index, so every view of that
    works on this one too.
    """
    totals = country_totals(valid.withColumn("success", F.least("success", F.lit(1))))
    return ranked_index(score_totals(with_steadied_successes(totals)))
