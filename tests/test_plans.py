"""Physical-plan properties the jobs rely on at scale."""

import os

from riskweave.operators import geo, scoring
from riskweave.sources import tables


def _plan(df):
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_index_scans_once_without_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(scoring.safety_index(tables.incidents(spark, d)))
    assert plan.count("ReadSchema") == 1
    assert "Python" not in plan
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_code_join_broadcasts_the_dictionary(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    index = scoring.safety_index(tables.incidents(spark, d))
    plan = _plan(geo.with_iso_codes(index, tables.country_codes(spark, d)))
    assert "BroadcastHashJoin" in plan


def test_projection_reaches_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    from riskweave.plans import jobs
    plan = jobs.parse_counts(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<eventid:string,iyear:string,success:string,suicide:string,nkill:string,nwound:string>" in plan \
        or ("ReadSchema" in plan and "summary" not in plan)


def test_row_distinct_is_not_partitioned_by_country_alone(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(scoring.safety_index(tables.incidents(spark, d)))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("_rowDigest" in line for line in exchanges)
    # The country-level exchange carries partial aggregates, one row per country per task.
    assert "partial_count" in plan


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from riskweave.operators import quality
    d = os.path.join(data_root, "odd")
    raw = tables.incidents(spark, d)
    utc = sorted(tuple(r) for r in quality.feed_latency_report(raw).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = sorted(tuple(r) for r in quality.feed_latency_report(raw).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert other == utc


def test_history_reads_checkpointed_totals(spark, data_root):
    from riskweave.plans import jobs
    d = os.path.join(data_root, "sf0.001")
    for job in (jobs.index_history, jobs.period_comparison, jobs.band_transitions):
        assert "ReadSchema" not in _plan(job(spark, d))


def test_exported_lines_are_scanned_once(spark, data_root):
    from riskweave.plans import jobs
    from riskweave.sources import exports
    d = os.path.join(data_root, "sf0.001")
    assert _plan(exports.marked_lines(tables.incident_files(spark, d))).count("ReadSchema") == 1
    audit = jobs.file_audit(spark, d)
    assert audit.inputFiles() and not any("incident_files" in path for path in audit.inputFiles())


def test_cleaning_reads_each_raw_row_once(spark, scratch):
    from riskweave.plans import jobs
    # eventid, nkill, summary, resolution, success: repeats, nulls, spaces, rows that differ only in free text, columns without a value
    rows = [("1", "2", "a", None, None), ("1", " 2 ", "a", None, None), ("1", "2", "b", None, None),
            (None, None, None, None, None), (None, "x", None, None, None), ("", "3.0", None, None, None)]
    schema = "eventid string, nkill string, summary string, resolution string, success string"
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    raw = spark.createDataFrame(rows, schema).mapInPandas(count, schema)
    cleaned, audit = jobs.run_cleaning_job(spark, raw, scratch + "/cleaned")
    assert read.value == len(rows)
    assert cleaned.columns == ["eventid", "nkill", "success"]
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted(
        [("1", 2, None), ("1", 2, None), (None, 0, None), ("", 0, None)], key=str)
    assert tuple(audit.first()) == (6, 5, 4)
    cleaned, audit = jobs.run_cleaning_job(spark, spark.createDataFrame([], schema), scratch + "/none")
    assert cleaned.columns == ["nkill", "success"] and tuple(audit.first()) == (0, 5, 0)


def test_cleaning_counts_rows_without_reading_its_output(spark, scratch, monkeypatch):
    from riskweave.plans import jobs
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def read_back(*args, found=jobs.csv_io.read_csv_folder):
        return found(*args).mapInArrow(count, args[-1])

    monkeypatch.setattr(jobs.csv_io, "read_csv_folder", read_back)
    raw = spark.createDataFrame([("1", "2"), ("1", "2"), ("2", None), (None, None)], "eventid string, nkill string")
    cleaned, audit = jobs.run_cleaning_job(spark, raw, scratch + "/cleaned")
    assert tuple(audit.first()) == (4, 2, 3) and read.value == 0
    assert cleaned.count() == 3 == read.value
