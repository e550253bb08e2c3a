"""End-to-end goldens on small tables built here (all rows made up for the test)."""

import pytest
from pyspark.sql import functions as F

from riskweave.operators import cleaning, scoring, views
from riskweave.operators.canonical import canonical_incidents, valid_incidents
from riskweave.schema import INDEX_COLUMNS
from riskweave.sources import csv as csv_io

RAW_CSV = """eventid,iyear,country_txt,region_txt,success,suicide,nkill,nwound,property,nperps,nperpcap,nreleased,attacktype1,attacktype1_txt,targtype1,targtype1_txt,weaptype1,weapsubtype1,weaptype1_txt,summary
1,2001,Alpha,North,1,1,10,20,1,2,0,,1,A1,1,T1,1,1,W1,first
1,2001, Alpha ,North,1,1,10,20,1,2,0,,1,A1,1,T1,1,1,W1,first
2,2002,Alpha,North,1,0,6,10,0,-99,,,2,A2,1,T1,1,1,W1,
3,2003,Alpha,North,1,0,2,5,-9,,,,2,A2,2,T2,2,,W2,note a
3,2003,Alpha,North,1,0,2,5,-9,,,,2,A2,2,T2,2,,W2,note b
4,2001,Beta,North,1,0,12,20,1,1,1,,1,A1,2,T2,1,1,W1,
5,2004,Beta,North,1,1,abc,,1,1,,,1,A1,2,T2,1,1,W1,
6,2005,Gamma,South,1,0,5,-3,,3,,,2,A2,1,T1,2,2,W2,
7,2005,Gamma,,0,0,3.0,10,0,,,,,,,,,,,
8,2006,Delta,South,0,0,,,0,,,,1,A1,1,T1,1,1,W1,
9,2006,,South,1,0,99,99,1,,,,1,A1,1,T1,1,1,W1,
10,2006,Unknown,South,1,0,99,99,1,,,,1,A1,1,T1,1,1,W1,
11,0,Delta,South,1,0,99,99,1,,,,1,A1,1,T1,1,1,W1,
12,n/a,Delta,South,1,0,99,99,1,,,,1,A1,1,T1,1,1,W1,
"""

EXPECTED_INDEX = [
    ("Delta", 92.5, "Low", "#008000", 1, 0, 0, 0, 0.0, 0, 0, 0),
    ("Gamma", 65.0, "Moderate", "#FFFF00", 2, 5, 10, 15, 50.0, 1, 0, 0),
    ("Beta", 41.0, "High", "#FFA500", 2, 12, 20, 32, 100.0, 2, 1, 2),
    ("Alpha", 0.0, "Critical", "#FF0000", 4, 20, 40, 60, 100.0, 4, 1, 1),
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "raw.csv"
    path.write_text(RAW_CSV)
    return csv_io.read_incidents(spark, str(path))


def test_cleaning_shapes(raw):
    cleaned = cleaning.clean_incidents(raw)
    assert (raw.count(), len(raw.columns)) == (14, 20)
    assert (cleaned.count(), len(cleaned.columns)) == (13, 18)
    assert "nreleased" not in cleaned.columns and "summary" not in cleaned.columns


def test_valid_rows(raw):
    assert valid_incidents(raw).count() == 9


def test_index_golden_in_order(raw):
    got = [tuple(r) for r in scoring.safety_index(raw).collect()]
    assert got == EXPECTED_INDEX


def test_index_ignores_order_partitioning_and_repeats(raw):
    shuffled = raw.unionByName(raw).repartition(5).orderBy(F.rand(3))
    assert [tuple(r) for r in scoring.safety_index(shuffled).collect()] == EXPECTED_INDEX


def test_views_and_kpis(raw):
    index = scoring.safety_index(raw)
    assert tuple(index.agg(*views.headline_figures()).first()) == (4, 9, 107, "Delta", 92.5)
    assert [r[0] for r in views.most_casualties(index, 2).collect()] == ["Alpha", "Beta"]
    dist = {r["riskLevel"]: r["countries"] for r in views.risk_distribution(index).collect()}
    assert dist == {"Low": 1, "Moderate": 1, "High": 1, "Critical": 1}
    assert [r[0] for r in views.safest_countries(index, "All").collect()] == ["Alpha", "Beta", "Gamma", "Delta"]
    assert views.country_detail(index, "delta").count() == 0


# (country, N, K, W, S, expected safetyIndex, expected riskLevel): band edges, rounding, ties.
BANDS = [
    ("Worst", 100, 10000, 100, 100, 0.0, "Critical"),
    ("Edge25", 80, 7000, 75, 64, 25.0, "Critical"),
    ("Edge50", 50, 5000, 50, 25, 50.0, "High"),
    ("Edge75", 20, 2500, 20, 10, 75.0, "Moderate"),
    ("RoundsTo75", 20, 2499, 20, 10, 75.0, "Moderate"),
    ("Above75", 20, 2497, 20, 10, 75.01, "Low"),
    ("TieB", 1, 0, 0, 0, 99.7, "Low"),
    ("TieA", 1, 0, 0, 0, 99.7, "Low"),
    ("BadFlags", 100, 10000, 100, 200, -10.0, "Critical"),
]


def _totals(spark, rows):
    return spark.createDataFrame(
        [(c, n, k, w, s, 0, 0) for c, n, k, w, s, *_ in rows],
        "country string, totalIncidents bigint, totalKilled bigint, totalWounded bigint, "
        "successfulAttacks bigint, suicideAttacks bigint, propertyDamage bigint")


def test_bands_rounding_and_no_clamp(spark):
    got = {r["country"]: (r["safetyIndex"], r["riskLevel"])
           for r in scoring.score_totals(_totals(spark, BANDS)).collect()}
    assert got == {c: (si, lvl) for c, *_, si, lvl in BANDS}


def test_ties_break_by_country(spark):
    index = scoring.ranked_index(scoring.score_totals(_totals(spark, BANDS)))
    assert scoring.top_k(index, 1).first()["country"] == "TieA"


def test_zero_maxima_count_as_one(spark):
    got = scoring.score_totals(_totals(spark, [("Only", 2, 0, 0, 1, 65.0, "Moderate")])).first()
    assert (got["safetyIndex"], got["riskLevel"]) == (65.0, "Moderate")


def test_header_only_input_gives_empty_index(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text(RAW_CSV.splitlines()[0] + "\n")
    index = scoring.safety_index(csv_io.read_incidents(spark, str(path)))
    assert index.columns == list(INDEX_COLUMNS) and index.count() == 0
    assert tuple(index.agg(*views.headline_figures()).first()) == (0, 0, 0, None, None)


def test_all_null_suicide_still_scores(spark, raw):
    no_suicide = raw.withColumn("suicide", F.lit(None).cast("string"))
    rows = scoring.safety_index(no_suicide).collect()
    assert len(rows) == 4 and all(r["suicideAttacks"] == 0 for r in rows)


def test_lenient_parse_is_per_value(spark):
    df = spark.createDataFrame([("1",), ("2",), ("2.5",)], "nkill string")
    assert [r[0] for r in cleaning.cleaned_rows(df).collect()] == [1, 2, 0]


def test_labels_damage_and_empty_columns(raw):
    rows = cleaning.cleaned_rows(raw)
    assert cleaning.empty_columns(rows) == ["nreleased"]
    assert "nreleased" in cleaning.clean_incidents(raw, keep=["nreleased"]).columns
    canonical = canonical_incidents(rows.where("eventid in (1, 2, 3, 6, 7)")).groupBy("region", "propertyDamage").count()
    assert sorted(map(tuple, canonical.collect())) == [("North", 0, 3), ("North", 1, 2), ("South", 0, 1), ("Unknown", 0, 1)]


def test_index_job_with_no_valid_rows(spark, raw, scratch):
    from riskweave.plans import jobs
    out = jobs.run_index_job(spark, raw.filter(F.lit(False)), scratch + "/idx")
    assert out.columns == list(INDEX_COLUMNS) and out.count() == 0
