"""CSV sources and sinks: exact round trips, folder layout, overwrite."""

import os

import pytest

from riskweave.operators import scoring
from riskweave.schema import INDEX_SCHEMA
from riskweave.sources import csv as csv_io

from tests.test_golden import EXPECTED_INDEX, RAW_CSV


def test_round_trip_keeps_odd_values(spark, scratch):
    # Made-up values: quotes, commas, line breaks, padding, empty vs null.
    vals = ['q"uote', "com,ma", "new\nline", "cr\r", " lead", "trail ", "\ttab", "", None, "a\"\"b"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, s string")
    csv_io.write_csv(df, scratch + "/out")
    back = csv_io.read_csv_folder(spark, scratch + "/out", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_saved_index_reads_only_top_level_data_files(spark, scratch, tmp_path):
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text(RAW_CSV)
    index = scoring.safety_index(csv_io.read_incidents(spark, str(raw_path)))
    out = scratch + "/index"
    csv_io.write_index(index, out)
    saved = csv_io.read_index(spark, out)
    csv_io.write_top_k(saved, out, 2)
    # A second part file, an empty data file and a nested folder next to the index.
    csv_io.write_csv(scoring.top_k(saved, 1), scratch + "/extra")
    part = [f for f in os.listdir(scratch + "/extra") if f.endswith(".csv")][0]
    os.rename(os.path.join(scratch, "extra", part), os.path.join(out, "part-extra.csv"))
    open(os.path.join(out, "empty.csv"), "w").close()
    rows = sorted(tuple(r) for r in csv_io.read_index(spark, out).collect())
    assert rows == sorted(EXPECTED_INDEX + [EXPECTED_INDEX[0]])
    assert [tuple(r) for r in csv_io.read_index(spark, out + "/top2").collect()] == EXPECTED_INDEX[:2]


def test_single_ranked_file(spark, scratch, tmp_path):
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text(RAW_CSV)
    out = scratch + "/index"
    csv_io.write_index(scoring.safety_index(csv_io.read_incidents(spark, str(raw_path))), out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0])).read().splitlines()
    assert lines[0].startswith("country,safetyIndex") and lines[1].startswith("Delta,92.5")


def test_empty_folder_is_an_error(spark, scratch):
    os.makedirs(scratch + "/nothing")
    with pytest.raises(FileNotFoundError):
        csv_io.read_index(spark, scratch + "/nothing")


def test_second_write_replaces_first(spark, scratch):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    csv_io.write_csv(a, scratch + "/o")
    csv_io.write_csv(b, scratch + "/o")
    assert sorted(r[0] for r in csv_io.read_csv_folder(spark, scratch + "/o", b.schema).collect()) == [2, 3]


def test_embedded_newline_and_quotes_read_as_one_row(spark, tmp_path):
    path = tmp_path / "q.csv"
    path.write_text('eventid,summary\n1,"said ""hi""\nthen left"\n2,plain\n')
    df = csv_io.read_incidents(spark, str(path), multiLine=True, escape='"')
    assert sorted(tuple(r) for r in df.collect()) == [("1", 'said "hi"\nthen left'), ("2", "plain")]


def test_padded_header_names(spark, tmp_path):
    from riskweave.operators.cleaning import strip_headers
    path = tmp_path / "h.csv"
    path.write_text(" country ,x\nA,1\n")
    assert strip_headers(csv_io.read_incidents(spark, str(path))).columns == ["country", "x"]


def test_index_schema_round_trip_exact(spark, scratch):
    df = spark.createDataFrame([("X", 1 / 3, "Low", "#008000", 1, 2, 3, 5, 2 / 3, 1, 0, 0)], INDEX_SCHEMA)
    csv_io.write_csv(df, scratch + "/i")
    assert csv_io.read_index(spark, scratch + "/i").collect() == df.collect()


def test_export_quotes_commas_and_quotes(spark, scratch):
    # Made-up country names with a comma and with quotes.
    df = spark.createDataFrame([('Côte, "North"', 50.0, "High", "#FFA500", 1, 2, 3, 5, 100.0, 1, 0, 0),
                                ("Plain", 90.0, "Low", "#008000", 1, 0, 0, 0, 0.0, 0, 0, 0)], INDEX_SCHEMA)
    csv_io.export_view(df, scratch + "/export")
    text = "".join(open(os.path.join(scratch, "export", f), encoding="utf-8").read()
                   for f in sorted(os.listdir(scratch + "/export")) if f.endswith(".csv"))
    assert text.splitlines()[0] == ",".join(INDEX_SCHEMA.names)
    assert '"Côte, ""North""",50.0,High,#FFA500,1,2,3,5,100.0,1,0,0' in text
    assert sorted(csv_io.read_index(spark, scratch + "/export").collect()) == sorted(df.collect())


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_one_file_is_read_by_several_tasks(spark, tmp_path, line_break):
    # Made-up values: quotes, line breaks and a field longer than what one task reads.
    values = ["plain", 'say "hi"', "a\nb", "\n\n\n", 'x "\n" y', "com,ma", None, '"', "long\n" * 400, "é\n,"]
    rows = [(str(i), values[i * i % 7 if i % 50 else i // 50 % 10], str(-i)) for i in range(1500)]
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if set(v) & set(',"\n') else v
    path = tmp_path / "raw.csv"
    path.write_bytes(line_break.join([" eventid,summary ,nkill", *(",".join(map(quote, r)) for r in rows), ""]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        read = csv_io.read_raw_incidents(spark, str(path))
        assert read.columns == ["eventid", "summary", "nkill"]
        assert sorted(map(tuple, read.collect())) == sorted(rows)
        assert read.rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, csv_io.read_raw_incidents(spark, str(path)).collect())) == sorted(rows)
