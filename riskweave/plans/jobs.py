"""Batch jobs over a data folder holding the incident tables.

Every public function takes ``(spark, data_dir)`` plus keyword parameters
with the dashboard's defaults, reads the Parquet tables it needs and returns
a DataFrame.  Jobs that publish files write them below ``out_dir`` (a fresh
folder in the shared ``spark.checkpoint.dir`` when omitted) and return what
they wrote, read back, so the result has no lineage back to the raw scan.
"""

from __future__ import annotations

import datetime
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import config
from riskweave.functions import parse
from riskweave.operators import (
    approx,
    canonical,
    cleaning,
    confidence,
    geo,
    history,
    models,
    periods,
    places,
    profiles,
    quality,
    reconciled,
    requests,
    scoring,
    views,
)
from riskweave.schema import (
    DEFAULT_THRESHOLDS,
    DEFAULT_WEIGHTS,
    EXPORT_COLUMNS,
    FREE_TEXT_COLUMNS,
    INDEX_COLUMNS,
    INDEX_INPUT_COLUMNS,
    LENIENT_INT_COLUMNS,
)
from riskweave.sources import csv as csv_io
from riskweave.sources import exports, tables

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- cleaning

def coerce_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient INT parse of the ten count and code columns, one row per raw row."""
    raw = tables.incidents(spark, data_dir)
    return cleaning.coerce_ints(raw.select("eventid", *LENIENT_INT_COLUMNS))


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digits-only parse of year, casualty and flag columns (anything else 0)."""
    return canonical.parse_counts(tables.incidents(spark, data_dir))


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null values per raw column, in one aggregation."""
    return cleaning.non_null_counts(tables.incidents(spark, data_dir))


def valid_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical rows the safety index counts."""
    return canonical.valid_incidents(tables.incidents(spark, data_dir))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country totals over the valid rows."""
    return scoring.country_totals(valid_incidents(spark, data_dir))


def run_cleaning_job(spark: SparkSession, raw: DataFrame, out_dir: str,
                     drop=None) -> tuple[DataFrame, DataFrame]:
    """Clean raw rows, write them as a header CSV folder and report the counts.

    One pass over the input removes the repeats.  The distinct rows stay on the
    executors' disks until they are written, since the empty columns must be
    known before: an aggregation over them finds these columns and the numbers
    of raw and cleaned rows.  Returns (cleaned rows read back from the folder,
    audit).
    """
    drop = tuple(FREE_TEXT_COLUMNS if drop is None else drop)
    distinct = cleaning.clean_incidents(raw, drop=drop, empty=(), copies=True).persist(StorageLevel.DISK_ONLY)
    try:
        profile = cleaning.non_null_counts(distinct, rawRows=F.sum(cleaning.COPIES)).collect()
        raw_rows, cleaned_rows = profile[0]["rawRows"] or 0, profile[0]["rows"]
        empty = {r["column_name"] for r in profile if r["empty"]} - set(INDEX_INPUT_COLUMNS)
        cleaned = distinct.drop(cleaning.COPIES, *empty)
        csv_io.write_cleaned(cleaned, out_dir)
    finally:
        distinct.unpersist()
    back = csv_io.read_csv_folder(spark, out_dir, cleaned.schema)
    audit = cleaning.cleaning_audit(spark, raw_rows, len(raw.columns), cleaned_rows)
    log.info("cleaning: %d raw rows, %d raw columns, %d cleaned rows -> %s",
             raw_rows, len(raw.columns), cleaned_rows, out_dir)
    return back, audit


def clean_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    drop=None) -> DataFrame:
    """Cleaning job over the incidents table; returns the written cleaned rows."""
    out = out_dir or config.run_dir(spark, "cleaned")
    cleaned, _ = run_cleaning_job(spark, tables.incidents(spark, data_dir), out, drop)
    return cleaned


def clean_incidents_csv(spark: SparkSession, data_dir: str, path: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Cleaning job started from a header CSV of raw incidents; returns the written cleaned rows.

    Without ``path``, the incidents table is first exported to such a file.
    """
    if path is None:
        path = config.run_dir(spark, "raw_csv")
        csv_io.write_csv(tables.incidents(spark, data_dir), path)
    cleaned, _ = run_cleaning_job(spark, csv_io.read_raw_incidents(spark, path),
                                  out_dir or config.run_dir(spark, "cleaned"))
    return cleaned


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and distinct cleaned rows per cleaned country text."""
    return quality.deduplication_report(tables.incidents(spark, data_dir))


# ---------------------------------------------------------------- index

def run_index_job(spark: SparkSession, raw: DataFrame, out_dir: str, k: int = 15,
                  weights=DEFAULT_WEIGHTS, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Raw rows to the ranked index: one CSV file in ``out_dir`` plus ``top{k}``.

    The index is computed once (one pass over the input), written, and read
    back; the top-k file and the returned rows come from the written copy.
    """
    return publish_index(spark, scoring.safety_index(raw, weights, thresholds), out_dir, k)


def publish_index(spark: SparkSession, index: DataFrame, out_dir: str, k: int = 15) -> DataFrame:
    """Write the index and its top-k file; returns the written rows."""
    csv_io.write_index(index, out_dir)
    saved = csv_io.read_index(spark, out_dir)
    csv_io.write_top_k(saved, out_dir, k)
    return scoring.ranked_index(saved)


def safety_index(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 k: int = 15) -> DataFrame:
    """Flagship job: the ranked per-country safety index, written with its top-k file."""
    out = out_dir or config.run_dir(spark, "safety_index")
    return run_index_job(spark, tables.incidents(spark, data_dir), out, k)


def safety_index_from_cleaned(spark: SparkSession, data_dir: str, path: str | None = None,
                              out_dir: str | None = None, k: int = 15) -> DataFrame:
    """Score a saved folder of cleaned incidents; without ``path`` the folder is written first.

    Repeats were removed before the free text was dropped, so every saved row
    counts, also where two have become equal.
    """
    if path is None:
        path = config.run_dir(spark, "cleaned")
        run_cleaning_job(spark, tables.incidents(spark, data_dir), path)
    saved = csv_io.read_cleaned(spark, path)
    counts = {c: F.coalesce(parse.lenient_int(c), F.lit(0)) for c in ("nkill", "nwound", "property")}
    valid = canonical.canonical_incidents(saved.withColumns(counts)).where(canonical.is_valid())
    return publish_index(spark, scoring.safety_index_from_valid(valid), out_dir or config.run_dir(spark, "safety_index"), k)


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked index as a lazy plan (nothing written)."""
    return scoring.safety_index(tables.incidents(spark, data_dir))


def reconciled_safety_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index with each incident counted once and each country scored under all its spellings."""
    return reconciled.reconciled_safety_index(tables.incidents(spark, data_dir), tables.country_codes(spark, data_dir))


def steadied_safety_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked index with success rates that few incidents can't make extreme."""
    return confidence.steadied_safety_index(_valid(spark, data_dir))


def index_confidence(spark: SparkSession, data_dir: str, seed: int = 0, replicates: int = 400) -> DataFrame:
    """Standard error of each country's index, and how often resampling keeps its risk band."""
    return confidence.index_confidence(_valid(spark, data_dir), seed, replicates)


def load_saved_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index as the index job does, then load the folder as the dashboard does."""
    out = out_dir or config.run_dir(spark, "saved_index")
    csv_io.write_index(index_rows(spark, data_dir), out)
    saved = csv_io.read_index(spark, out)
    csv_io.write_top_k(saved, out, 15)
    return csv_io.read_index(spark, out)


def export_view(spark: SparkSession, data_dir: str, level: str = "All",
                out_dir: str | None = None) -> DataFrame:
    """Export one band's view as a header CSV folder; returns the exported rows."""
    out = out_dir or config.run_dir(spark, "export")
    view = views.filter_by_risk(index_rows(spark, data_dir), level).select(*INDEX_COLUMNS)
    csv_io.export_view(view, out)
    return csv_io.read_index(spark, out)


def write_top_k(spark: SparkSession, data_dir: str, k: int = 15,
                out_dir: str | None = None) -> DataFrame:
    """Write the index and then its k safest rows into ``top{k}``; returns those rows."""
    out = out_dir or config.run_dir(spark, "top_k")
    csv_io.write_index(index_rows(spark, data_dir), out)
    saved = csv_io.read_index(spark, out)
    top = csv_io.write_top_k(saved, out, k)
    return scoring.top_k(csv_io.read_index(spark, top), k)


def safety_index_custom_weights(spark: SparkSession, data_dir: str,
                                weights=DEFAULT_WEIGHTS,
                                thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """The index with caller-chosen component weights and band thresholds."""
    return scoring.safety_index(tables.incidents(spark, data_dir), weights, thresholds)


def region_safety_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index with region as the grouping key (maxima over regions)."""
    valid = canonical.valid_incidents(tables.incidents(spark, data_dir))
    return scoring.safety_index_from_valid(valid, key="region")


def sampled_safety_index(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                         seed: int = 7) -> DataFrame:
    """Preview of the index computed from a Bernoulli sample of the raw rows."""
    raw = tables.incidents(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    return scoring.safety_index(raw)


# ---------------------------------------------------------------- dashboard views

def _view(spark, data_dir, level):
    return views.filter_by_risk(index_rows(spark, data_dir), level)


def country_detail(spark: SparkSession, data_dir: str, country: str | None = None,
                   level: str = "All") -> DataFrame:
    """The detail card of one country of a view, matched exactly.

    Without a country, the first name the detail selector offers (the view's
    countries in code-point order) is shown, as the dashboard does.
    """
    view = views.filter_by_risk(config.materialize(index_rows(spark, data_dir)), level)
    if country is None:
        first = views.country_list(view).limit(1).collect()
        if not first:
            return view.limit(0)
        country = first[0]["country"]
    return views.country_detail(view, country)


def risk_distribution(spark: SparkSession, data_dir: str, level: str = "All") -> DataFrame:
    """Countries per band of a view with each band's share, largest band first."""
    return views.risk_distribution(_view(spark, data_dir, level))


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands present in the whole index, alphabetical, as offered to the view filter."""
    return views.risk_levels(index_rows(spark, data_dir))


def safest_countries(spark: SparkSession, data_dir: str, level: str = "All", n=15) -> DataFrame:
    """Ranking chart rows: the n safest countries of a view, or the whole view ascending."""
    return views.safest_countries(_view(spark, data_dir, level), n)


def most_casualties(spark: SparkSession, data_dir: str, level: str = "All", n=15) -> DataFrame:
    """Casualty chart rows: the n countries of a view with most casualties."""
    return views.most_casualties(_view(spark, data_dir, level), n)


def country_list(spark: SparkSession, data_dir: str, level: str = "All") -> DataFrame:
    """Country names of a view in code-point order, for the detail selector."""
    return views.country_list(_view(spark, data_dir, level))


def summary_table(spark: SparkSession, data_dir: str, level: str = "All") -> DataFrame:
    """Eight index columns of a view by safety index descending."""
    return views.summary_table(_view(spark, data_dir, level))


def with_iso_codes(spark: SparkSession, data_dir: str, level: str = "All") -> DataFrame:
    """Index rows of a view with a map code from the dictionary, else the name."""
    return geo.with_iso_codes(_view(spark, data_dir, level), tables.country_codes(spark, data_dir))


def unmapped_countries(spark: SparkSession, data_dir: str, level: str = "All") -> DataFrame:
    """Countries of a view the dictionary does not map, for the map warning."""
    return geo.unmapped_countries(_view(spark, data_dir, level), tables.country_codes(spark, data_dir))


def map_dataset(spark: SparkSession, data_dir: str, level: str = "All") -> DataFrame:
    """Choropleth input: map code, score, band and casualty figures per country."""
    return geo.map_dataset(_view(spark, data_dir, level), tables.country_codes(spark, data_dir))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of all five views, with map coverage."""
    index = index_rows(spark, data_dir)
    return views.risk_report(index, geo.mark_mapped(index, tables.country_codes(spark, data_dir)))


# ---------------------------------------------------------------- quality

def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids with several raw rows and how their copies differ."""
    return quality.duplicate_report(tables.incidents(spark, data_dir))


def latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every incident (received last) with its version count."""
    return quality.latest_incident_versions(tables.incidents(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw numeric texts the parsers reject, counted per column and value."""
    return quality.unparseable_values(tables.incidents(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country texts that split one country by case, spacing or Unicode form."""
    return quality.country_name_variants(tables.incidents(spark, data_dir))


def feed_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: records, late records, early-stamped records and the largest lag."""
    return quality.feed_latency_report(tables.incidents(spark, data_dir))


# ---------------------------------------------------------------- profiles

def _valid(spark, data_dir):
    return canonical.valid_incidents(tables.incidents(spark, data_dir))


def yearly_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year: incidents, killed, wounded and successful attacks."""
    return profiles.yearly_country_totals(_valid(spark, data_dir))


def attack_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and attack type: incidents, casualties and share of the country's incidents."""
    return profiles.attack_type_profile(_valid(spark, data_dir))


def weapon_target_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weapon type by target type: incidents, casualties and success rate."""
    return profiles.weapon_target_matrix(_valid(spark, data_dir))


def attack_patterns(spark: SparkSession, data_dir: str, min_share: float = 1.0) -> DataFrame:
    """Attack, target, weapon and region labels that recur together, against what chance gives."""
    return profiles.attack_patterns(_valid(spark, data_dir), min_share=min_share)


def group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per perpetrator group: incidents, countries reached, casualties and active years."""
    return profiles.group_activity(tables.incidents(spark, data_dir))


def top_countries_by_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each year, the k countries with most casualties."""
    return profiles.top_countries_by_year(_valid(spark, data_dir), k)


def deadliest_incidents(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k valid incidents with most casualties, one row per incident id."""
    return profiles.deadliest_incidents(tables.incidents(spark, data_dir), k)


def country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of yearly incident counts per country, empty years counted as zero."""
    return profiles.country_trend(_valid(spark, data_dir))


def incident_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid incidents and casualties per one-degree latitude and longitude cell."""
    return profiles.incident_geo_grid(tables.incidents(spark, data_dir))


# ---------------------------------------------------------------- history

def index_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index as it stood after each year, each year with its own maxima."""
    return history.index_history(_valid(spark, data_dir))


def period_comparison(spark: SparkSession, data_dir: str, split_year: int = 2000) -> DataFrame:
    """The index before and after a split year, each period scored alone, with ranks."""
    return history.period_comparison(_valid(spark, data_dir), split_year)


def index_change_since(spark: SparkSession, data_dir: str, cutoff=None,
                       lookback_days: int = 30) -> DataFrame:
    """Index change from the rows received at or after ``cutoff``.

    Without a cutoff, the last ``lookback_days`` (of 24 hours each) before the
    latest arrival are the new rows; the cutoff is computed in epoch
    microseconds, so it does not depend on any time zone.
    """
    raw = tables.incidents(spark, data_dir)
    if cutoff is None:
        latest = raw.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if latest is None:
            cutoff = F.current_timestamp()
        else:
            cutoff = F.timestamp_micros(F.lit(latest - lookback_days * 86_400_000_000))
    elif isinstance(cutoff, (str, datetime.datetime)):
        cutoff = F.lit(cutoff).cast("timestamp")
    return history.index_change_since(raw, cutoff)


def country_turning_points(spark: SparkSession, data_dir: str, penalty: float = 10.0) -> DataFrame:
    """Each country's years cut into periods with a steady yearly number of incidents."""
    return periods.country_turning_points(_valid(spark, data_dir), penalty)


def incident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents to expect per country in the coming year, with forecasts of the last five years."""
    return periods.incident_forecast(_valid(spark, data_dir))


# ---------------------------------------------------------------- places

def incident_hot_spots(spark: SparkSession, data_dir: str, min_score: float = 2.58) -> DataFrame:
    """Connected areas of the map with significantly more incidents than the rest of the globe."""
    return places.incident_hot_spots(incident_geo_grid(spark, data_dir), min_score)


def near_repeat_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident pairs close in space and time, against what chance gives."""
    return places.near_repeat_attacks(places.dated_places(tables.incidents(spark, data_dir)))


# ---------------------------------------------------------------- approximate

def approx_distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct perpetrator groups per country (HyperLogLog)."""
    return approx.approx_distinct_groups(tables.incidents(spark, data_dir))


def approx_casualty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of casualties per incident, per country."""
    return approx.approx_casualty_quantiles(_valid(spark, data_dir))


def approx_heavy_countries(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Countries holding at least ``min_share`` of the valid incidents, with their counts."""
    return approx.approx_heavy_countries(_valid(spark, data_dir), min_share)


# ---------------------------------------------------------------- view requests

def view_request_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests validated and answered from the index, computed once and broadcast."""
    index = config.materialize(index_rows(spark, data_dir))
    return requests.view_request_details(tables.view_requests(spark, data_dir), index)


def view_request_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking rows of every valid request, from the index computed once and broadcast."""
    index = config.materialize(index_rows(spark, data_dir))
    return requests.view_request_rankings(tables.view_requests(spark, data_dir), index)


# ---------------------------------------------------------------- exported CSV files

def run_file_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse exported CSV lines once, write the parsed records, quarantine the malformed.

    Returns (well-formed records, per-file audit).  The lines are scanned once and
    written to ``{out_dir}/lines`` with their quotes counted.  Parsed records are written
    to ``{out_dir}/parsed`` so both outputs read them instead of reparsing,
    malformed records go to ``{out_dir}/quarantine``, and the audit to ``{out_dir}/report``.
    """
    marked = config.written(exports.marked_lines(lines), f"{out_dir}/lines")
    parsed = config.written(exports.parse_records(marked), f"{out_dir}/parsed")
    exports.malformed_records(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    report = config.written(exports.file_audit(marked, parsed), f"{out_dir}/report")
    return exports.well_formed_records(parsed), report


def ingest_incident_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed records of the exported files, malformed ones set aside."""
    out = out_dir or config.run_dir(spark, "ingest")
    good, _ = run_file_ingest(spark, tables.incident_files(spark, data_dir), out)
    return good


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported file: header problems, records read, malformed records and empty lines."""
    marked = config.written(exports.marked_lines(tables.incident_files(spark, data_dir)), config.run_dir(spark, "file_audit"))
    return exports.file_audit(marked, exports.parse_records(marked))


def safety_index_from_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exported files to the ranked index: ingest, quarantine, clean, score, write."""
    out = out_dir or config.run_dir(spark, "from_files")
    good, _ = run_file_ingest(spark, tables.incident_files(spark, data_dir), f"{out}/ingest")
    return run_index_job(spark, good.select(*EXPORT_COLUMNS), f"{out}/index")


# ---------------------------------------------------------------- models

def success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out success probabilities from a logistic regression on incident attributes."""
    return models.success_model(tables.incidents(spark, data_dir))


def group_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeliest perpetrator group of each incident that none is known for, and of held-out ones."""
    return models.group_attribution(tables.incidents(spark, data_dir))


def country_risk_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Countries grouped by k-means on their incident profiles."""
    return models.country_risk_clusters(_valid(spark, data_dir), k)


# ---------------------------------------------------------------- audits

def cleaning_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the cleaning job and report raw rows, raw columns and cleaned rows."""
    out = out_dir or config.run_dir(spark, "cleaned")
    _, audit = run_cleaning_job(spark, tables.incidents(spark, data_dir), out)
    return audit


def map_coverage(spark: SparkSession, data_dir: str, level: str = "All") -> DataFrame:
    """Mapped, unmapped and all countries of a view, as the map title reports them."""
    return geo.map_coverage(_view(spark, data_dir, level), tables.country_codes(spark, data_dir))


def region_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, casualties and countries affected per region and year."""
    return profiles.region_year_matrix(_valid(spark, data_dir))


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival days on which each country's risk band changed as records accumulated."""
    return history.band_transitions(tables.incidents(spark, data_dir))
