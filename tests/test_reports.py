"""Reports without a DuckDB statement, checked against brute force in Python."""

import collections
import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import history, quality, requests, scoring
from riskweave.operators.canonical import valid_incidents
from riskweave.plans import jobs
from riskweave.sources import tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def valid_rows(spark, odd):
    return [r.asDict() for r in valid_incidents(tables.incidents(spark, odd)).collect()]


def _index(rows):
    tot = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        t = tot[r["country"]]
        t[0] += 1; t[1] += r["nkill"]; t[2] += r["nwound"]; t[3] += r["success"]
    mn = max([t[0] for t in tot.values()], default=0) or 1
    mk = max([t[1] for t in tot.values()], default=0) or 1
    mw = max([t[2] for t in tot.values()], default=0) or 1
    return {c: (1 - n / mn) * 30.0 + (1 - k / mk) * 40.0 + (1 - w / mw) * 20.0 + (1 - s / n) * 10.0
            for c, (n, k, w, s) in tot.items()}


def test_index_history_brute_force(spark, odd, valid_rows):
    got = {(r["asOfYear"], r["country"]): r["safetyIndex"] for r in jobs.index_history(spark, odd).collect()}
    years = sorted({r["year"] for r in valid_rows})
    want = {}
    for y in years:
        for c, v in _index([r for r in valid_rows if r["year"] <= y]).items():
            want[(y, c)] = v
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.0051 for k in want)
    last = {r["country"]: r["safetyIndex"] for r in jobs.index_rows(spark, odd).collect()}
    assert {c: v for (y, c), v in got.items() if y == years[-1]} == last


def test_period_comparison_brute_force(spark, odd, valid_rows):
    got = {r["country"]: r for r in jobs.period_comparison(spark, odd, 2000).collect()}
    before = _index([r for r in valid_rows if r["year"] < 2000])
    after = _index([r for r in valid_rows if r["year"] >= 2000])
    assert set(got) == set(before) | set(after)
    for c, r in got.items():
        if c in before:
            assert abs(r["indexBefore"] - before[c]) <= 0.0051
            assert r["rankBefore"] == 1 + sum(1 for v in before.values() if round(v, 2) > round(before[c], 2))
        else:
            assert r["indexBefore"] is None and r["rankBefore"] is None and r["change"] is None


def test_country_trend_matches_least_squares(spark, odd, valid_rows):
    got = {r["country"]: r for r in jobs.country_trend(spark, odd).collect()}
    per = collections.defaultdict(collections.Counter)
    for r in valid_rows:
        per[r["country"]][r["year"]] += 1
    for c, counts in per.items():
        lo, hi = min(counts), max(counts)
        assert (got[c]["firstYear"], got[c]["lastYear"], got[c]["incidents"]) == (lo, hi, sum(counts.values()))
        if lo == hi:
            assert got[c]["slope"] is None
        else:
            xs = np.arange(lo, hi + 1)
            slope = np.polyfit(xs, [counts.get(x, 0) for x in xs], 1)[0]
            assert abs(got[c]["slope"] - slope) < 1e-9


def test_casualty_quantiles_within_tolerance(spark, odd, valid_rows):
    got = {r["country"]: r for r in jobs.approx_casualty_quantiles(spark, odd).collect()}
    per = collections.defaultdict(list)
    for r in valid_rows:
        per[r["country"]].append(r["nkill"] + r["nwound"])
    for c, vals in per.items():
        for p, v in ((0.5, got[c]["p50"]), (0.9, got[c]["p90"])):
            n = len(vals)
            assert v in vals
            assert sum(x < v for x in vals) / n <= p + 0.01
            assert sum(x <= v for x in vals) / n >= p - 0.01


def test_heavy_countries(spark, odd, valid_rows):
    got = {r["country"]: r["estimatedIncidents"] for r in jobs.approx_heavy_countries(spark, odd).collect()}
    counts = collections.Counter(r["country"] for r in valid_rows)
    total = sum(counts.values())
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.009 * total and abs(v - counts[c]) <= 0.001 * total for c, v in got.items())


def test_deadliest_and_grid(spark, odd, valid_rows):
    top = jobs.deadliest_incidents(spark, odd).collect()
    cas = [r["casualties"] for r in top]
    assert len(top) == 100 and cas == sorted(cas, reverse=True)
    assert len({r["eventid"] for r in top}) == 100
    grid = jobs.incident_geo_grid(spark, odd).collect()
    assert sum(r["incidents"] for r in grid) <= len(valid_rows)


def test_latest_versions_and_duplicates(spark, odd):
    raw = tables.incidents(spark, odd)
    latest = {r["eventid"]: r for r in quality.latest_incident_versions(raw).collect()}
    ids = [r[0] for r in raw.select("eventid").collect()]
    assert set(latest) == set(ids)
    last = {r[0]: r[1] for r in raw.groupBy("eventid").agg(F.max("received_at")).collect()}
    assert all(latest[e]["receivedAt"] == last[e] for e in last)
    dup = {r["eventid"]: r for r in quality.duplicate_report(raw).collect()}
    counts = collections.Counter(ids)
    assert set(dup) == {e for e, n in counts.items() if n > 1}
    assert all(dup[e]["rows"] == counts[e] for e in dup)
    assert all(latest[e]["versions"] == dup[e]["distinctRows"] for e in dup)


def test_unparseable_values_and_name_variants(spark):
    # Made-up raw rows exercising both parsers and country-name variants.
    raw = spark.createDataFrame([
        ("1", " 2001", "3.0", " 4 ", "Borarenia"), ("2", "n/a", "x", "5", " borarenia"),
        ("3", "2001.0", None, "", "Borárenia"), ("4", "2002", "7", "1", "Boráreniа"),
        ("5", "2003", "7", "1", "Other"),
    ], "eventid string, iyear string, nkill string, nwound string, country_txt string")
    for c in ("nperps", "nperpcap", "property", "weaptype1", "weapsubtype1", "attacktype1", "targtype1",
              "nreleased", "success", "suicide"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    bad = {(r[0], r[1]): r[2] for r in quality.unparseable_values(raw).collect()}
    assert bad == {("nkill", "3.0"): 1, ("nkill", "x"): 1, ("nwound", ""): 1,
                   ("iyear", "n/a"): 1, ("iyear", "2001.0"): 1}
    variants = {r["raw_value"]: r["normalized"] for r in quality.country_name_variants(raw).collect()}
    assert variants == {"Borarenia": "borarenia", " borarenia": "borarenia"}


def test_feed_latency_edges(spark):
    t0 = dt.datetime(2023, 1, 1, 23, 0, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([
        (t0, t0 + dt.timedelta(hours=24)), (t0, t0 + dt.timedelta(hours=24, seconds=1)),
        (t0, t0 - dt.timedelta(seconds=1, microseconds=500000)),
    ], "reported_at timestamp, received_at timestamp")
    got = sorted(tuple(r) for r in quality.feed_latency_report(raw).collect())
    assert got == [(dt.date(2023, 1, 1), 1, 0, 1, -1), (dt.date(2023, 1, 2), 2, 1, 0, 86401)]


def test_view_requests(spark, odd):
    index = jobs.index_rows(spark, odd)
    reqs = tables.view_requests(spark, odd)
    details = {r["request_id"]: r for r in requests.view_request_details(reqs, index).collect()}
    assert len(details) == reqs.count()
    idx = {r["country"]: r for r in index.collect()}
    ranking = collections.defaultdict(list)
    for r in requests.view_request_rankings(reqs, index).collect():
        ranking[r["request_id"]].append((r["position"], r["country"]))
    for rid, d in details.items():
        if d["country"] is not None:
            assert idx[d["country"]]["safetyIndex"] == d["safetyIndex"]
        if not d["valid"]:
            assert rid not in ranking
            continue
        view = [r for r in idx.values() if d["level"] == "All" or r["riskLevel"] == d["level"]]
        if d["n"] == "All":
            want = sorted(view, key=lambda r: (r["safetyIndex"], r["country"]))
        else:
            want = sorted(view, key=lambda r: (-r["safetyIndex"], r["country"]))[:int(d["n"])]
        assert sorted(ranking.get(rid, [])) == [(i + 1, r["country"]) for i, r in enumerate(want)]


def test_index_change_since(spark, odd):
    cutoff = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    raw = tables.incidents(spark, odd)
    got = {r["country"]: r for r in history.index_change_since(raw, F.lit(cutoff)).collect()}
    before = {r["country"]: r.asDict() for r in
              scoring.safety_index(raw.filter(F.col("received_at") < F.lit(cutoff))).collect()}
    after = {r["country"]: r.asDict() for r in scoring.safety_index(raw).collect()}
    assert set(got) == set(before) | set(after)
    for c, r in got.items():
        assert r["indexBefore"] == (before[c]["safetyIndex"] if c in before else None)
        assert r["indexAfter"] == (after[c]["safetyIndex"] if c in after else None)
        assert r["bandChanged"] == ((before.get(c) or {}).get("riskLevel") != (after.get(c) or {}).get("riskLevel"))


def test_sampled_index_is_repeatable_and_whole_at_full_fraction(spark, odd):
    full = [tuple(r) for r in jobs.index_rows(spark, odd).collect()]
    assert [tuple(r) for r in jobs.sampled_safety_index(spark, odd, fraction=1.0).collect()] == full
    a = jobs.sampled_safety_index(spark, odd, fraction=0.3, seed=5).collect()
    b = jobs.sampled_safety_index(spark, odd, fraction=0.3, seed=5).collect()
    assert a == b and 0 < sum(r["totalIncidents"] for r in a) < sum(r[4] for r in full)


def test_custom_weights_brute_force(spark, odd, valid_rows):
    weights, thresholds = (10.0, 20.0, 30.0, 40.0), (80.0, 60.0, 40.0)
    got = {r["country"]: r for r in jobs.safety_index_custom_weights(spark, odd, weights, thresholds).collect()}
    tot = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in valid_rows:
        t = tot[r["country"]]
        t[0] += 1; t[1] += r["nkill"]; t[2] += r["nwound"]; t[3] += r["success"]
    mn, mk, mw = (max(t[i] for t in tot.values()) or 1 for i in range(3))
    for c, (n, k, w, s) in tot.items():
        v = (1 - n / mn) * 10.0 + (1 - k / mk) * 20.0 + (1 - w / mw) * 30.0 + (1 - s / n) * 40.0
        assert abs(got[c]["safetyIndex"] - v) <= 0.0051
        si = got[c]["safetyIndex"]
        band = "Low" if si > 80 else "Moderate" if si > 60 else "High" if si > 40 else "Critical"
        assert got[c]["riskLevel"] == band


def test_band_transitions_brute_force(spark, odd):
    from decimal import ROUND_HALF_UP, Decimal

    from riskweave.operators.canonical import distinct_valid_rows
    raw = tables.incidents(spark, odd)
    rows = [r.asDict() for r in distinct_valid_rows(raw, {"d": F.date_from_unix_date(
        F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))}).collect()]

    def band(v):
        v = float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        return "Low" if v > 75 else "Moderate" if v > 50 else "High" if v > 25 else "Critical"

    want, prev = set(), {}
    for d in sorted({r["d"] for r in rows}):
        for c, v in _index([r for r in rows if r["d"] <= d]).items():
            b = band(v)
            if c in prev and prev[c] != b:
                want.add((c, d, prev[c], b))
            prev[c] = b
    got = {tuple(r)[:4] for r in jobs.band_transitions(spark, odd).collect()}
    assert got == want
