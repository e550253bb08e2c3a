"""Turning points, forecasts, hot spots, near repeats, attribution and linkage against brute force (all rows made up here)."""

import math
import os
import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from riskweave.operators import linkage, periods, places
from riskweave.plans import jobs


def cheapest_division(counts, penalty):
    """Try every division of ``counts``, one number a year."""
    best = None
    for k in range(len(counts)):
        for cuts in combinations(range(1, len(counts)), k):
            edges = [0, *cuts, len(counts)]
            sums = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
            cost = sum(-2 * s * math.log(s / n) for s, n in sums if s) + penalty * k
            if best is None or cost < best[0] - 1e-6:
                best = cost, edges
    return list(zip(best[1], best[1][1:]))


@pytest.mark.parametrize("seed", range(30))
def test_periods_are_the_cheapest_division(seed):
    rnd = random.Random(seed)
    counts = [rnd.choice([0, 0, 1, 1, 3, 12]) * rnd.choice([1, 1, 4]) for _ in range(rnd.randint(1, 9))]
    counts[0], counts[-1] = max(counts[0], 1), max(counts[-1], 1)
    years = [2000 + i for i, c in enumerate(counts) if c]
    penalty = rnd.choice([0.5, 2.0, 10.0])
    got = periods.steady_periods(years, [c for c in counts if c], penalty)
    assert got == [(2000 + a, 2000 + b - 1, sum(counts[a:b])) for a, b in cheapest_division(counts, penalty)]


def test_turning_points_of_countries(spark):
    rows = [("A", y) for y in range(1990, 2010) for _ in range(2 if y < 2000 else 12)] + [("B", 5), ("B", 2_000_000_000)]
    found = periods.country_turning_points(spark.createDataFrame(rows, "country string, year int")).orderBy("country", "startYear")
    assert [tuple(r) for r in found.where("country = 'A'").collect()] == [
        ("A", 1990, 1999, 20, 2.0, None), ("A", 2000, 2009, 120, 12.0, 6.0)]
    assert found.where("country = 'B'").agg(F.sum("incidents")).first()[0] == 2


def test_forecasts_use_earlier_years_only(spark, data_root):
    valid = jobs.valid_incidents(spark, os.path.join(data_root, "sf0.01")).select("country", "year").cache()
    found = {(r["year"], r["country"]): (r["expected"], r["actual"]) for r in periods.incident_forecast(valid).collect()}
    count = Counter(map(tuple, valid.select("year", "country").collect()))
    latest = sorted({y for y, _ in count})[-5:]
    assert set(found) == {(t, c) for t in [*latest, latest[-1] + 1] for y, c in count if y < t}
    assert all(x >= 0 and a == (count[k] if k[0] <= latest[-1] else None) for k, (x, a) in found.items())
    known = {k: v for k, v in found.items() if v[1] is not None}
    assert sum((x - a) ** 2 for x, a in known.values()) < sum((count[y - 1, c] - a) ** 2 for (y, c), (_, a) in known.items())
    before = {(r["year"], r["country"]): r["expected"] for r in periods.incident_forecast(valid.where(F.col("year") < latest[-1])).collect()}
    shared = [k for k in found if k in before and k[0] <= latest[-1]]
    assert len(shared) > 100 and all(found[k][0] == pytest.approx(before[k]) for k in shared)


def test_hot_spots_match_brute_force(spark):
    rnd = random.Random(3)
    cells = {(rnd.choice([-90, -89, 88, 89, 0, 1, 2]), rnd.choice([-180, -179, 178, 179, 5, 6, 7])): rnd.randint(1, 9) for _ in range(40)}
    rows = [(a, b, n, 2 * n) for (a, b), n in cells.items()] + [(90, 179, 3, 1), (0, 180, 4, 1)]
    grid = spark.createDataFrame(rows, "latCell int, lonCell int, incidents long, casualties long")
    count, hurt = Counter(), Counter()
    for a, b, n, c in rows:
        count[min(a, 89), (b + 180) % 360 - 180] += n
        hurt[min(a, 89), (b + 180) % 360 - 180] += c
    n = 64_800
    mean = sum(count.values()) / n
    spread = math.sqrt(sum(x * x for x in count.values()) / n - mean ** 2)

    def around(a, b):
        return [(i, (b + j + 180) % 360 - 180) for i in range(max(a - 1, -90), min(a + 1, 89) + 1) for j in (-1, 0, 1)]

    score = {}
    for cell in {x for c in count for x in around(*c)}:
        near = around(*cell)
        value = (sum(count[x] for x in near) - mean * len(near)) / (spread * math.sqrt((n * len(near) - len(near) ** 2) / (n - 1)))
        if value >= 2.58:
            score[cell] = value
    want, left = set(), set(score)
    while left:
        spot, todo = set(), [left.pop()]
        while todo:
            spot.add(cell := todo.pop())
            todo += [x for x in around(*cell) if x in left]
            left -= set(todo)
        want.add((*min(spot), len(spot), sum(count[x] for x in spot), sum(hurt[x] for x in spot), round(max(score[x] for x in spot), 6)))
    got = {(*tuple(r)[:5], round(r["peakScore"], 6)) for r in places.incident_hot_spots(grid).collect()}
    assert got == want and len(want) > 2
    assert places.incident_hot_spots(grid.where("false")).collect() == []


def kilometres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


@pytest.mark.parametrize("where", [(10.0, 20.0), (89.95, -180.0), (0.0, 179.9)])
def test_near_repeats_match_every_permutation(spark, where):
    rnd = random.Random(str(where))
    rows = [(rnd.randint(0, 35), min(where[0] + rnd.choice([0, 0.05, 0.2, 0.4]), 90.0),
             (where[1] + rnd.choice([0, 0.1, 0.3]) + 180) % 360 - 180) for _ in range(6)]
    rows.append(rows[0])
    band = lambda value, edges: next((e for e in edges if value <= e), None)
    pairs = list(combinations(range(7), 2))
    km = {p: band(kilometres(rows[p[0]][1:], rows[p[1]][1:]), (10, 25, 50)) for p in pairs}
    days = [r[0] for r in rows]
    dealt = [Counter((km[p], band(abs(d[p[0]] - d[p[1]]), (7, 14, 28))) for p in pairs) for d in permutations(days)]
    got = places.near_repeat_attacks(spark.createDataFrame(rows, "day int, latitude double, longitude double")).collect()
    assert len(got) == 9
    for r in got:
        key = r["maxKm"], r["maxDays"]
        counts = [d[key] for d in dealt]
        mean = sum(counts) / len(counts)
        spread = math.sqrt(sum((c - mean) ** 2 for c in counts) / len(counts))
        assert r["observed"] == dealt[0][key]
        assert (r["expected"], r["deviation"]) == (pytest.approx(mean, abs=1e-9), pytest.approx(spread, abs=1e-6))
        assert r["score"] is None if spread < 1e-9 else r["score"] == pytest.approx((counts[0] - mean) / spread, abs=1e-6)


def test_near_repeats_send_no_table_to_all_tasks(spark):
    rows = [(i % 40, i % 7 * 0.1, i % 11 * 0.1) for i in range(200)]
    incidents = spark.createDataFrame(rows, "day int, latitude double, longitude double")
    want = places.near_repeat_attacks(incidents).collect()
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # a broadcast now fails
    try:
        assert places.near_repeat_attacks(incidents).collect() == want
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_near_points_share_one_cell_and_few_copies_are_sent(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(-40, 40), *(rnd.uniform(-120, 120) for _ in "xyz")) for i in range(150)]
    rows += [(150, None, 1.0, 2.0, 3.0), (151, 3, None, 2.0, 3.0), (152, 29, 101.0, 0.0, -50.5)]
    points = spark.createDataFrame(rows, "id int, day int, x double, y double, z double")
    near = [(p[0], q[0]) for p in rows for q in rows if None not in p + q and 0 <= q[1] - p[1] <= 28 and math.dist(p[2:], q[2:]) <= 50]
    a, b = places.in_cells(points, 50, 28)
    met = Counter(map(tuple, a.alias("a").join(b.alias("b"), "cell").select("a.id", "b.id").collect()))
    assert len(near) > 160 and all(met[pair] == 1 for pair in near)
    assert set(met.values()) == {1} and not {150, 151} & {i for pair in met for i in pair}
    assert a.count() + b.count() == 8 * len(rows)


def test_linked_records_merge(spark):
    rnd = random.Random(9)
    columns = ["iyear", "imonth", "iday", "latitude", "longitude", *linkage.COMPARED]
    rows = []
    for i in range(300):
        row = ["2001", str(rnd.randint(1, 12)), str(rnd.randint(1, 27)), str(rnd.uniform(-60, 60)), str(rnd.uniform(-90, 90)),
               f"city {rnd.randint(0, 40)}", f"state {rnd.randint(0, 9)}", *[str(rnd.randint(0, 5)) for _ in range(10)]]
        rows.append((f"{i:03d}", *row))
        if i % 3 == 0:  # recorded again: a day later, with less exact coordinates or without the place, some values missing
            again = [row[0], row[1], str(int(row[2]) + 1), *[str(round(float(x), 1)) for x in row[3:5]], *row[5:]]
            for at in rnd.sample(range(7, len(again)), 3) + ([5] if i % 2 else [3]):
                again[at] = None
            rows.append((f"{i:03d}B", *again))
    records = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["eventid", *columns]))
    links = linkage.linked_records(records)
    found = {(r["eventidA"], r["eventidB"]) for r in links.collect()}
    true = {(f"{i:03d}", f"{i:03d}B") for i in range(0, 300, 3)}
    assert len(found & true) >= 0.9 * len(true) and len(found & true) >= 0.9 * len(found)
    merged = {r["eventid"]: r for r in linkage.merged_records(records, links).collect()}
    assert len(merged) == len(rows) - len(found)
    assert all(merged[a]["city"] is not None for a, _ in found)
    chain = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "y")], "eventidA string, eventidB string")
    assert {tuple(r) for r in linkage.linked_groups(chain).collect()} == {(i, "a") for i in "abcd"} | {("x", "x"), ("y", "x")}
    assert linkage.linked_records(records.where("false")).collect() == []
