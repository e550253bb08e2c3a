"""Incidents on the map: hot spots, and whether attacks draw others nearby soon afterwards."""

from __future__ import annotations

from fractions import Fraction
from itertools import product
from math import pi, sin, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.config import materialize
from riskweave.functions.parse import digits_int
from riskweave.operators.canonical import latest_valid
from riskweave.operators.profiles import coordinate

ROWS, COLUMNS = 180, 360  # one-degree cells of the globe
EARTH_KM = 6371.0
KM_BANDS = (10, 25, 50)
DAY_BANDS = (7, 14, 28)


def connected_cells(hot: np.ndarray) -> np.ndarray:
    """For each hot cell of a globe grid, the smallest place of a cell that a chain of hot neighbours links it with.

    Neighbours touch by edge or corner, across the date line too, but not
    across a pole.  Other cells get -1.
    """
    label = np.where(hot, np.arange(hot.size).reshape(hot.shape), hot.size)
    while True:
        wide = np.pad(label, ((1, 1), (0, 0)), constant_values=hot.size)
        least = np.minimum.reduce([np.roll(wide[1 + i:wide.shape[0] - 1 + i], j, axis=1) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        least = np.where(hot, np.minimum(label, least), hot.size)
        # A label is a place itself, whose own label may have become smaller.
        least = np.where(hot, np.append(least.ravel(), hot.size)[least], hot.size)
        if (least == label).all():
            return np.where(hot, label, -1)
        label = least


def incident_hot_spots(grid: DataFrame, min_score: float = 2.58) -> DataFrame:
    """Connected areas with significantly more incidents than the rest of the globe.

    ``grid`` has incidents and casualties by one-degree cell.  A cell's score
    compares the incidents in it and its neighbours with what as many average
    cells hold, in standard deviations.  The globe has 64,800 cells however many
    incidents there are, so scoring and linking them is work for one task.
    """
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        incidents, casualties = np.zeros((2, ROWS, COLUMNS), np.int64)
        row = np.minimum(rows["latCell"].to_numpy(), 89) + 90
        column = (rows["lonCell"].to_numpy() + 180) % COLUMNS
        np.add.at(incidents, (row, column), rows["incidents"].to_numpy())
        np.add.at(casualties, (row, column), rows["casualties"].to_numpy())
        around = np.pad(incidents, ((1, 1), (0, 0)))
        around = around[:-2] + around[1:-1] + around[2:]
        around = around + np.roll(around, 1, axis=1) + np.roll(around, -1, axis=1)
        cells = np.full((ROWS, 1), 9.0)
        cells[[0, -1]] = 6
        n, spread = incidents.size, incidents.std()
        columns = ["latCell", "lonCell", "cells", "incidents", "casualties", "peakScore"]
        if not spread:
            return pd.DataFrame(columns=columns)
        score = (around - incidents.mean() * cells) / (spread * np.sqrt((n * cells - cells ** 2) / (n - 1)))
        label = connected_cells(score >= min_score)
        hot = np.flatnonzero(label.ravel() >= 0)
        found = pd.DataFrame({"spot": label.ravel()[hot], "cells": 1, "incidents": incidents.ravel()[hot],
                              "casualties": casualties.ravel()[hot], "peakScore": score.ravel()[hot]})
        found = found.groupby("spot").agg({"cells": "sum", "incidents": "sum", "casualties": "sum", "peakScore": "max"}).reset_index()
        return found.assign(latCell=found["spot"] // COLUMNS - 90, lonCell=found["spot"] % COLUMNS - 180)[columns]

    return grid.groupBy().applyInPandas(
        find, "latCell int, lonCell int, cells bigint, incidents bigint, casualties bigint, peakScore double")


def dated_places(raw: DataFrame) -> DataFrame:
    """One row per incident with a calendar date and coordinates: day number, latitude and longitude.

    Of an incident's versions the one received last counts, then the latest
    date, the largest latitude and the largest longitude.
    """
    year, month, day = (digits_int(c, strip=True) for c in ("iyear", "imonth", "iday"))
    date = F.when(year.between(1, 9999), F.format_string("%04d-%02d-%02d", year, month, day).try_cast("date"))
    found = latest_valid(
        raw, {"day": F.unix_date(date), "latitude": coordinate("latitude", 90.0), "longitude": coordinate("longitude", 180.0)},
        also=F.col("day").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return found.select("day", "latitude", "longitude")


def _on_sphere(points: DataFrame) -> DataFrame:
    """Replace latitude and longitude by the place on a sphere, in kilometres from its centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return (points.withColumns({"x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM,
                                "z": F.sin(lat) * EARTH_KM}).drop("latitude", "longitude"))


def _distance_band(edges: tuple[int, ...]) -> Column:
    """The smallest edge that isn't below the great-circle distance of points a and b, or null."""
    square = sum((F.col(f"a.{c}") - F.col(f"b.{c}")) * (F.col(f"a.{c}") - F.col(f"b.{c}")) for c in "xyz")
    straight = [2 * EARTH_KM * sin(min(e / (2 * EARTH_KM), pi / 2)) for e in edges]  # the line through the ground
    return F.coalesce(*[F.when(square <= s * s, F.lit(e)) for e, s in zip(edges, straight)])


def _band(value: Column, edges: tuple[int, ...]) -> Column:
    """The smallest edge that isn't below ``value``, or null."""
    return F.coalesce(*[F.when(value <= e, F.lit(e)) for e in edges])


def in_cells(points: DataFrame, km: int | None = None, days: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``points`` as two sides a and b, each dealt out to numbered cells.

    Cells are cubes over twice as wide as ``km``, spans of over ``days``, or both.
    If b is up to ``km`` away from a, and on the same day or up to ``days`` later,
    the two share exactly one cell.  Along each axis one side stands in its own
    cell and the other in the two it may be near.  The sides take turns at that,
    so each has four copies of a point at most; one side alone would need sixteen.
    """
    a = b = points
    cell = F.lit(0)
    if days is not None:
        own = F.floor(F.col("day") / (days + 1))
        a, b = a.withColumn("span", F.explode(F.array(own, own + 1))), b.withColumn("span", own)
        cell = F.col("span")
    if km is not None:
        edge = 2 * km + 1
        half = int(EARTH_KM / edge) + 2  # cubes from the centre to beyond the surface
        for c in "xyz":
            own, first = F.floor(F.col(c) / edge), F.floor(F.col(c) / edge - 0.5)
            both = F.explode(F.array(first, first + 1))
            a = a.withColumn(f"c{c}", both if c == "z" else own)
            b = b.withColumn(f"c{c}", own if c == "z" else both)
            cell = cell * (2 * half) + F.col(f"c{c}") + half
    return a.select(*points.columns, cell.alias("cell")), b.select(*points.columns, cell.alias("cell"))


def near_repeat_attacks(incidents: DataFrame, km_bands: tuple[int, ...] = KM_BANDS,
                        day_bands: tuple[int, ...] = DAY_BANDS) -> DataFrame:
    """Pairs of incidents close in space and time, against what chance gives.

    ``incidents`` has day, latitude and longitude.  ``expected`` and
    ``deviation`` are the exact mean and standard deviation of the number of
    pairs if the dates were dealt out anew among the incidents.  They follow
    from how many near partners each incident has in space, and each date in
    time, so no date is ever dealt out.

    Incidents at one place on one day are counted as one point, and points meet
    in cells.  Both sides of these joins grow with the incidents, so neither is
    ever sent to all tasks.
    """
    points = materialize(_on_sphere(incidents).groupBy("day", "x", "y", "z").agg(F.count("*").alias("n")))
    spark = incidents.sparkSession
    places = points.groupBy("x", "y", "z").agg(F.sum("n").alias("n"))
    dates = points.groupBy("day").agg(F.sum("n").alias("n"))

    def met(points: DataFrame, km: int | None = None, days: int | None = None) -> DataFrame:
        """Pairs of points a and b, each with itself too, that may be near; in time, b is never before a."""
        a, b = in_cells(points, km, days)
        return a.alias("a").join(b.alias("b").hint("merge"), F.col("a.cell") == F.col("b.cell"))

    same_place = (F.col("a.x") == F.col("b.x")) & (F.col("a.y") == F.col("b.y")) & (F.col("a.z") == F.col("b.z"))
    later = F.col("b.day") - F.col("a.day")
    in_space, in_days = _distance_band(km_bands), F.when(later >= 0, _band(later, day_bands))

    def by_band(band: str, edges: tuple[int, ...], partners: Column) -> list[Column]:
        return [F.sum(F.when(F.col(band) == e, partners)).alias(f"near{e}") for e in edges]

    partners = (met(places, km=km_bands[-1]).withColumn("km", in_space).where("km is not null")
                .groupBy("a.x", "a.y", "a.z", "a.n").agg(*by_band("km", km_bands, F.col("b.n") - same_place.cast("long"))))
    # Points of one day meet in both orders, others in one.
    pairs = F.when(later > 0, F.col("a.n") * F.col("b.n") * 2).otherwise(F.col("a.n") * (F.col("b.n") - same_place.cast("long")))
    observed = (met(points, km_bands[-1], day_bands[-1]).withColumns({"km": in_space, "days": in_days})
                .where("km is not null and days is not null").groupBy("km", "days").agg(F.sum(pairs).alias("pairs")))

    near_dates = met(dates, days=day_bands[-1]).withColumn("days", in_days).where("days is not null")
    both_ways = near_dates.select("days", F.explode(F.array(
        F.struct(F.col("a.day").alias("day"), F.col("a.n").alias("n"), (F.col("b.n") - (later == 0).cast("long")).alias("m")),
        F.when(later > 0, F.struct(F.col("b.day").alias("day"), F.col("b.n").alias("n"), F.col("a.n").alias("m"))))).alias("of"))
    in_time = both_ways.where("of is not null").groupBy("of.day", "of.n").agg(*by_band("days", day_bands, F.col("of.m")))

    def degrees(found: DataFrame, edges: tuple[int, ...]) -> dict[int, tuple[int, int]]:
        """Ordered pairs, and ordered pairs of pairs that share their first incident, by band."""
        near = [F.col(f"near{e}").cast("decimal(19,0)") for e in edges]
        sums = found.agg(*[F.sum(F.col("n") * m) for m in near], *[F.sum(F.col("n") * m * (m - 1)) for m in near]).first()
        return {e: (int(one or 0), int(two or 0)) for e, one, two in zip(edges, sums, sums[len(edges):])}

    total = points.agg(F.sum("n")).first()[0] or 0
    space, time = degrees(partners, km_bands), degrees(in_time, day_bands)
    seen = {(r["km"], r["days"]): r["pairs"] // 2 for r in observed.collect()}  # nine rows at most
    rows = []
    for km, days in product(km_bands, day_bands):
        mean, variance = dealt_anew(total, *space[km], *time[days])
        deviation = sqrt(variance)
        pairs = seen.get((km, days), 0)
        rows.append((km, days, pairs, float(mean), deviation, float(pairs - mean) / deviation if deviation else None))
    return spark.createDataFrame(rows, "maxKm int, maxDays int, observed bigint, expected double, deviation double, score double")


def dealt_anew(n: int, space: int, space_two: int, time: int, time_two: int) -> tuple[Fraction, Fraction]:
    """Exact mean and variance of the pairs near in space and time when dates are dealt out anew.

    ``space`` and ``time`` count ordered pairs of the ``n`` incidents that are
    near in that respect; ``space_two`` and ``time_two`` count ordered triples
    in which the first is near both others.
    """
    if n < 2:
        return Fraction(0), Fraction(0)
    mean = Fraction(space * time, 2 * n * (n - 1))
    # Two near pairs are the same one, share an incident, or have none in common.
    square = mean
    if n > 2:
        square += Fraction(space_two * time_two, n * (n - 1) * (n - 2))
    if n > 3:
        apart = [pairs * pairs - 2 * pairs - 4 * two for pairs, two in ((space, space_two), (time, time_two))]
        square += Fraction(apart[0] * apart[1], 4 * n * (n - 1) * (n - 2) * (n - 3))
    return mean, square - mean ** 2
