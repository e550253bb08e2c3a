"""Each query against its DuckDB statement over the same tables."""

import math
import os

import duckdb
import pytest

from riskweave.plans import duckdb_sql as sql
from riskweave.plans import jobs

PAIRS = {
    "coerce_ints": (jobs.coerce_ints, sql.COERCE_INTS),
    "parse_counts": (jobs.parse_counts, sql.PARSE_COUNTS),
    "deduplicate": (jobs.deduplicate, sql.DEDUPLICATION_REPORT),
    "non_null_counts": (jobs.non_null_counts, sql.NON_NULL_COUNTS),
    "valid_incidents": (jobs.valid_incidents, sql.VALID_INCIDENTS),
    "country_totals": (jobs.country_totals, sql.COUNTRY_TOTALS),
    "safety_index": (jobs.index_rows, sql.SAFETY_INDEX),
    "region_safety_index": (jobs.region_safety_index, sql.REGION_SAFETY_INDEX),
    "risk_report": (jobs.risk_report, sql.RISK_REPORT),
    "risk_levels": (jobs.risk_levels, sql.RISK_LEVELS),
    "risk_distribution": (jobs.risk_distribution, sql.RISK_DISTRIBUTION),
    "safest_countries": (jobs.safest_countries, sql.SAFEST_COUNTRIES),
    "most_casualties": (jobs.most_casualties, sql.MOST_CASUALTIES),
    "country_list": (jobs.country_list, sql.COUNTRY_LIST),
    "summary_table": (jobs.summary_table, sql.SUMMARY_TABLE),
    "with_iso_codes": (jobs.with_iso_codes, sql.WITH_ISO_CODES),
    "unmapped_countries": (jobs.unmapped_countries, sql.UNMAPPED_COUNTRIES),
    "map_dataset": (jobs.map_dataset, sql.MAP_DATASET),
    "country_detail": (jobs.country_detail, sql.COUNTRY_DETAIL),
    "yearly_country_totals": (jobs.yearly_country_totals, sql.YEARLY_COUNTRY_TOTALS),
    "attack_type_profile": (jobs.attack_type_profile, sql.ATTACK_TYPE_PROFILE),
    "weapon_target_matrix": (jobs.weapon_target_matrix, sql.WEAPON_TARGET_MATRIX),
    "attack_patterns": (jobs.attack_patterns, sql.ATTACK_PATTERNS),
    "steadied_safety_index": (jobs.steadied_safety_index, sql.STEADIED_SAFETY_INDEX),
    "top_countries_by_year": (jobs.top_countries_by_year, sql.TOP_COUNTRIES_BY_YEAR),
    "feed_latency_report": (jobs.feed_latency_report, sql.FEED_LATENCY_REPORT),
    "group_activity": (jobs.group_activity, sql.GROUP_ACTIVITY),
    "deadliest_incidents": (jobs.deadliest_incidents, sql.DEADLIEST_INCIDENTS),
    "incident_geo_grid": (jobs.incident_geo_grid, sql.INCIDENT_GEO_GRID),
    "duplicate_report": (jobs.duplicate_report, sql.DUPLICATE_REPORT),
    "unparseable_values": (jobs.unparseable_values, sql.UNPARSEABLE_VALUES),
    "country_trend": (jobs.country_trend, sql.COUNTRY_TREND),
    "index_history": (jobs.index_history, sql.INDEX_HISTORY),
    "period_comparison": (jobs.period_comparison, sql.PERIOD_COMPARISON),
    "index_change_since": (jobs.index_change_since, sql.INDEX_CHANGE_SINCE),
    "approx_heavy_countries": (jobs.approx_heavy_countries, sql.APPROX_HEAVY_COUNTRIES),
    "view_request_details": (jobs.view_request_details, sql.VIEW_REQUEST_DETAILS),
    "view_request_rankings": (jobs.view_request_rankings, sql.VIEW_REQUEST_RANKINGS),
    "reconciled_safety_index": (jobs.reconciled_safety_index, sql.RECONCILED_SAFETY_INDEX),
    "region_year_matrix": (jobs.region_year_matrix, sql.REGION_YEAR_MATRIX),
}
ORDERED = {"safety_index", "steadied_safety_index", "risk_levels", "risk_distribution", "safest_countries", "most_casualties",
           "country_list", "summary_table", "unmapped_countries", "risk_report", "reconciled_safety_index"}


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 9) + 0.0
        elif getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("incidents", "country_codes", "view_requests"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, tables, name):
    d, con = tables
    job, statement = PAIRS[name]
    got = [_norm(r) for r in job(spark, d).collect()]
    want = [_norm(r) for r in con.sql(statement).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
