"""Resampled errors of the index against drawing the rows themselves."""

import numpy as np
import pytest

from riskweave.operators.confidence import with_steadied_successes
from riskweave.plans import jobs


def resampled_scores(rows, replicates):
    """Index of each country in every replicate; NaN where it does not occur."""
    names, country = np.unique([r["country"] for r in rows], return_inverse=True)
    values = np.array([[1, r["nkill"], r["nwound"], r["success"]] for r in rows], float)
    rng, out = np.random.default_rng(1), np.full((replicates, len(names)), np.nan)
    for i in range(replicates):
        drawn = rng.integers(0, len(rows), len(rows))
        sums = np.stack([np.bincount(country[drawn], v, len(names)) for v in values[drawn].T])
        top = np.maximum(sums.max(1), 1)
        has = sums[0] > 0
        n, killed, wounded, success = sums[:, has]
        out[i, has] = np.round((1 - n / top[0]) * 30 + (1 - killed / top[1]) * 40 + (1 - wounded / top[2]) * 20
                               + (1 - success / n) * 10, 2)
    return dict(zip(names.tolist(), out.T))


def band(score):
    return "Low" if score > 75 else "Moderate" if score > 50 else "High" if score > 25 else "Critical"


def test_errors_match_drawing_rows(spark, small_dir):
    got = {r["country"]: r for r in jobs.index_confidence(spark, small_dir).collect()}
    index = {r["country"]: r for r in jobs.index_rows(spark, small_dir).collect()}
    want = resampled_scores(jobs.valid_incidents(spark, small_dir).collect(), 2000)
    assert got.keys() == index.keys() == want.keys()
    for country, scores in want.items():
        row, scores = got[country], scores[~np.isnan(scores)]
        assert (row["safetyIndex"], row["riskLevel"]) == (index[country]["safetyIndex"], index[country]["riskLevel"])
        error = scores.std()
        assert abs(row["standardError"] - error) <= max(0.25 * error, 0.05), country
        share = np.mean([band(s) == row["riskLevel"] for s in scores])
        assert abs(row["bandShare"] - share) <= 0.1, country


def test_same_seed_same_result(spark, small_dir):
    first, again = (sorted(jobs.index_confidence(spark, small_dir, seed=3, replicates=20).collect()) for _ in range(2))
    assert first == again


def steadied_rates(spark, counts):
    """Rates by country of made-up (incidents, successes)."""
    rows = [(str(i), int(n), int(s)) for i, (n, s) in enumerate(counts)]
    found = with_steadied_successes(spark.createDataFrame(rows, "country string, totalIncidents long, successfulAttacks long"))
    return {int(r["country"]): r["successfulAttacks"] / r["totalIncidents"] for r in found.collect()}


def test_steadied_rates_are_nearer_the_true_ones(spark):
    rng = np.random.default_rng(4)
    true, n = rng.beta(8, 2, 300), rng.choice([1, 2, 5, 20, 1000], 300)
    won = rng.binomial(n, true)
    got = steadied_rates(spark, zip(n, won))
    steadied, few = np.array([got[i] for i in range(300)]), n <= 5
    assert ((steadied - true)[few] ** 2).mean() < 0.4 * ((won / n - true)[few] ** 2).mean()
    assert np.abs(steadied - won / n)[n == 1000].max() < 0.01
    # A beta distribution with these parameters counts like 8 + 2 incidents seen before.
    best = (won + 8) / (n + 10)
    assert np.abs(steadied - best).max() < 0.1


@pytest.mark.parametrize("counts, rates", [
    ([], {}), ([(3, 1)], {0: 1 / 3}), ([(1, 1), (1, 0)], {0: 0.5, 1: 0.5}), ([(5, 5), (2, 2)], {0: 1, 1: 1}),
    ([(4, 0), (9, 0)], {0: 0, 1: 0}), ([(10, 5), (100, 50)], {0: 0.5, 1: 0.5}), ([(50, 50), (50, 0)], {0: 1, 1: 0})])
def test_steadied_rates_of_odd_totals(spark, counts, rates):
    assert steadied_rates(spark, counts) == pytest.approx(rates)
