"""Exported CSV files: the Spark ingestion against Python's csv module."""

import collections
import csv
import io
import os

import pyarrow.parquet as pq
import pytest

from riskweave.schema import EXPORT_COLUMNS
from riskweave.sources import exports


def brute_force(rows):
    files = collections.defaultdict(list)
    for fn, no, line in rows:
        files[fn].append((no, line))
    good, bad = set(), set()
    for fn, lines in files.items():
        lines.sort()
        text = "\n".join(line[:-1] if line.endswith("\r") else line for _, line in lines)
        reader = csv.reader(io.StringIO(text, newline=""))
        header, end = None, 0
        for rec in reader:
            start, end = end + 1, reader.line_num
            if header is None:
                header = [h.lstrip("﻿").strip(" \t\r\n") for h in rec]
                continue
            if not rec:
                continue
            if len(rec) != len(header):
                bad.add((fn, start))
                continue
            row = dict(zip(header, rec))
            good.add((fn, start) + tuple((row.get(c) or None) for c in EXPORT_COLUMNS))
    return good, bad


def run(spark, rows, chunk):
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = exports.parse_records(exports.marked_lines(lines, chunk))
    good = {tuple(r) for r in exports.well_formed_records(parsed).collect()}
    bad = {tuple(r)[:2] for r in exports.malformed_records(parsed).collect()}
    return good, bad


# Made-up export: BOM and padded header, CRLF lines, quoted commas and quotes,
# a record spanning three lines, an empty line, too few and too many fields.
CRAFTED = [
    ("a.csv", 1, "﻿ eventid ,country_txt, summary\r"),
    ("a.csv", 2, '1,"Côte d\'X",plain\r'),
    ("a.csv", 3, '2,Beta,"has, comma and ""quotes""\r'),
    ("a.csv", 4, "continues here\r"),
    ("a.csv", 5, '"\r'),
    ("a.csv", 6, "\r"),
    ("a.csv", 7, "3,Gamma\r"),
    ("a.csv", 8, "4,Delta,x,extra\r"),
    ("a.csv", 9, ",,\r"),
    ("b.csv", 1, "summary,eventid"),
    ("b.csv", 2, '"two'),
    ("b.csv", 3, '",9'),
    ("b.csv", 4, ""),
    ("b.csv", 5, "last,10"),
]


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 16])
def test_crafted_lines(spark, chunk):
    assert run(spark, CRAFTED, chunk) == brute_force(CRAFTED)


@pytest.mark.parametrize("scale,chunk", [("odd", 1 << 16), ("sf0.01", 5)])
def test_table_matches_python_csv(spark, data_root, scale, chunk):
    t = pq.read_table(os.path.join(data_root, scale, "incident_files.parquet")).to_pylist()
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in t]
    assert run(spark, rows, chunk) == brute_force(rows)


def test_file_audit(spark):
    lines = spark.createDataFrame(CRAFTED, "file_name string, line_no bigint, line string")
    marked = exports.marked_lines(lines)
    audit = {r["file_name"]: r for r in exports.file_audit(marked, exports.parse_records(marked)).collect()}
    a, b = audit["a.csv"], audit["b.csv"]
    assert (a["lines"], a["records"], a["malformed"], a["emptyLines"]) == (9, 3, 2, 1)
    assert a["headerFixed"] and a["crlf"] and a["missingColumns"] == 19
    assert (b["records"], b["malformed"], b["emptyLines"], b["headerFixed"], b["crlf"]) == (2, 0, 1, False, False)
