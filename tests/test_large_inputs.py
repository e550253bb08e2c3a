"""Inputs at their limits: counts near INT, long quoted fields, tables of several files in any order."""

import os

import pytest
from pyspark.sql import functions as F
from riskweave.plans import jobs, streams
from riskweave.sources import csv, exports, tables
from riskweave.streaming import tables as st


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """The incidents as a folder of five part files in table order."""
    path = str(tmp_path_factory.mktemp("folder"))
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "incidents.parquet"))
    rows.repartition(5).write.parquet(path + "/incidents.parquet")
    return path


def test_long_quoted_fields_and_text_after_a_quote(spark):
    long = "x," * 50_000
    # Made up for the test: the third record is broken on purpose.
    lines = ["eventid,summary,nkill", f'1,"{long}",2', '2,"abc"def,3', '3,"a ""b""",4']
    table = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = exports.parse_records(exports.marked_lines(table))
    good = exports.well_formed_records(parsed).orderBy("line_no").collect()
    assert [(r["eventid"], r["summary"], r["nkill"]) for r in good] == [("1", long, "2"), ("3", 'a "b"', "4")]
    assert [r["record"] for r in exports.malformed_records(parsed).collect()] == [lines[2]]


def test_hours_are_counted_in_any_file_order(spark, folder):
    rows = spark.read.parquet(folder + "/incidents.parquet")
    on_time = rows.where("unix_micros(received_at) - unix_micros(reported_at) <= 24 * 3600 * 1000000L").count()
    assert streams.stream_hourly_arrivals(spark, folder).agg(F.sum("rows")).first()[0] == on_time


def test_streams_read_a_folder_table(spark, folder, small_dir):
    assert streams.stream_safety_index(spark, folder).collect() == jobs.safety_index(spark, small_dir).collect()


def test_saved_cleaned_rows_score_like_raw_ones(spark, small_dir):
    assert jobs.safety_index_from_cleaned(spark, small_dir).collect() == jobs.safety_index(spark, small_dir).collect()


def test_cleaning_starts_from_a_header_csv(spark, data_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        raw = tables.incidents(spark, os.path.join(data_root, folder))
        empty_as_null = raw.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in raw.dtypes])
        want, _ = jobs.run_cleaning_job(spark, empty_as_null, str(tmp_path / folder / "want"))
        path = str(tmp_path / folder / "raw")
        csv.write_csv(raw.select(*reversed(raw.columns)), path)
        got = jobs.clean_incidents_csv(spark, "", path)
        assert got.count() == want.count()
        assert got.select(*want.columns).exceptAll(want).isEmpty()
        assert jobs.clean_incidents_csv(spark, os.path.join(data_root, folder)).exceptAll(want).isEmpty()


def test_ingest_writes_its_report(spark, small_dir, tmp_path):
    jobs.ingest_incident_files(spark, small_dir, str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "report"))
    assert sorted(report.collect()) == sorted(jobs.file_audit(spark, small_dir).collect())


def test_changes_merge_into_one_table(spark, tmp_path):
    path, last = str(tmp_path), {}
    for batch in (0, 1, 2, 3, 3, 4):  # batch 3 runs again, as after a restart
        rows = [(k, batch * 10 + k) for k in range(batch, batch + 3)]
        last.update(rows)
        st.write_changes(spark.createDataFrame(rows, "k long, v long"), path, batch, ["k"], merge_every=2)
    assert st.committed_batches(spark, path, "merged") == [1, 3]
    current = st.read_changes(spark, path, ["k"])
    assert dict(map(tuple, current.collect())) == last
    assert {f.split("/")[-2] for f in current.inputFiles()} == {"merged=3", "batch=4"}
