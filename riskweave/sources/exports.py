"""Ingestion of exported incident CSV files stored one physical line per row.

A file is its lines in ``line_no`` order.  Standard CSV lets a quoted field
hold a line break, so a line continues the previous record exactly when an
odd number of quote characters precede it in the file (a doubled quote adds
two).  That parity is a prefix sum over the file's lines.  To keep a very
large file from landing in one task, the prefix sum is taken in two levels:
a running sum inside chunks of ``CHUNK_LINES`` lines, and an exclusive prefix
over the chunks of each file.  The record each line belongs to is found the
same way, with running maxima.

``marked_lines`` does the work that needs all lines in order.  Jobs write its
result once, and every later step reads only the columns it needs from there.

Records are then split into fields with one regular expression, mapped to the
22 incident columns by the file's own header (order varies, names may carry a
byte-order mark or spaces), and checked against the header's field count.
Malformed records are set aside with their file, starting line and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.parse import CONTROL_WHITESPACE
from riskweave.schema import EXPORT_COLUMNS

CHUNK_LINES = 1 << 16

# One CSV field after a comma (the record is given a leading comma): quoted
# (doubled quotes inside, line breaks allowed) or unquoted up to the next
# comma.  Every match consumes its comma, so no match is empty.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, '"', ""))


def split_fields(record: Column) -> Column:
    """Array of field values of one CSV record, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')).otherwise(f))


def _header_name(name: Column) -> Column:
    return F.btrim(F.regexp_replace(name, "^﻿", ""), F.lit(CONTROL_WHITESPACE))


def marked_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Lines with their quotes counted, from (file_name, line_no, line) rows.

    ``text`` is the line without its trailing carriage return, ``crlf`` whether
    it had one, ``quotes`` its quote characters and ``prior`` those before it in its chunk.
    """
    prior = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    return (lines.select(
        "file_name", "line_no", F.regexp_replace("line", "\r\\z", "").alias("text"), F.col("line").endswith("\r").alias("crlf"),
        ((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("bigint").alias("chunk"))
        .withColumn("quotes", _quote_count(F.col("text")))
        .withColumn("prior", F.coalesce(F.sum("quotes").over(prior), F.lit(0))))


def assemble_records(marked: DataFrame) -> DataFrame:
    """Rebuild CSV records from marked lines.

    Returns one row per record after the header: ``file_name``, ``line_no``
    (where the record starts) and ``record`` (its lines joined by line
    breaks, each line's trailing carriage return removed).  Empty lines
    outside quoted fields are skipped.
    """
    per_chunk = marked.groupBy("file_name", "chunk").agg(F.sum("quotes").alias("cq"))
    by_chunk = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.withColumn("before", F.coalesce(F.sum("cq").over(by_chunk), F.lit(0)))
    before = F.col("before") + F.col("prior")
    parity = (marked.join(per_chunk.select("file_name", "chunk", "before"), ["file_name", "chunk"])
              .select("file_name", "chunk", "line_no", "text", (before % 2 == 1).alias("inside"),
                      ((before + F.col("quotes")) % 2 == 1).alias("next_inside")))
    body = parity.filter(F.col("line_no") > 1)
    starts = (~F.col("inside")) & (F.col("text") != "")
    body = body.filter(F.col("inside") | starts).withColumn(
        "start", F.when(starts, F.col("line_no")))

    # Most records are one line: a start that the next line doesn't continue
    # needs no grouping and no second shuffle.
    single = F.coalesce(F.col("start").isNotNull() & ~F.col("next_inside"), F.lit(False))
    singles = body.filter(single).select("file_name", "line_no", F.col("text").alias("record"))
    multi = body.filter(~single)

    # Record start of the remaining lines: latest start at or before it,
    # carried across chunks.  Lines between a start and its continuation are
    # all continuations, so restricting to these lines keeps the owner.
    upto = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    multi = multi.withColumn("local", F.max("start").over(upto))
    chunk_max = multi.groupBy("file_name", "chunk").agg(F.max("start").alias("cmax"))
    chunk_max = chunk_max.withColumn("carry", F.max("cmax").over(by_chunk))
    located = (multi.join(chunk_max.select("file_name", "chunk", "carry"), ["file_name", "chunk"], "left")
                    .withColumn("record_line", F.coalesce("local", "carry"))
                    .filter(F.col("record_line").isNotNull()))

    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    grouped = (located.groupBy("file_name", F.col("record_line").alias("line_no"))
                      .agg(F.concat_ws("\n", F.transform(parts, lambda p: p["text"])).alias("record")))
    return singles.unionByName(grouped)


def file_headers(marked: DataFrame) -> DataFrame:
    """Per file: cleaned header names and whether any needed fixing."""
    head = marked.filter(F.col("line_no") == 1).select("file_name", split_fields(F.col("text")).alias("raw_names"))
    head = head.withColumn("names", F.transform("raw_names", _header_name))
    return head.select(
        "file_name", "names",
        F.exists(F.arrays_zip("raw_names", "names"),
                 lambda z: z["raw_names"] != z["names"]).alias("headerFixed"))


def parse_records(marked: DataFrame) -> DataFrame:
    """Every record with its fields mapped to the 22 incident columns and a well-formed flag."""
    records = assemble_records(marked).withColumn("fields", split_fields(F.col("record")))
    headers = file_headers(marked)
    joined = records.join(headers.select("file_name", "names"), "file_name")
    # Text between a closing quote and the next comma belongs to no field.
    rest = F.regexp_replace(F.concat(F.lit(","), "record"), _FIELD, "")
    well_formed = (F.size("fields") == F.size("names")) & (rest == "")

    def value(name: str) -> Column:
        pos = F.array_position("names", name)
        v = F.when(pos > 0, F.try_element_at("fields", F.greatest(pos, F.lit(1)).cast("int")))
        return F.when(v != "", v)

    return joined.select("file_name", "line_no", "record", well_formed.alias("wellFormed"),
                         *[value(c).alias(c) for c in EXPORT_COLUMNS])


def well_formed_records(parsed: DataFrame) -> DataFrame:
    """The ingested rows: file, starting line and the 22 columns as strings."""
    return parsed.filter("wellFormed").select("file_name", "line_no", *EXPORT_COLUMNS)


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: file, starting line and raw record text."""
    return parsed.filter(~F.col("wellFormed")).select("file_name", "line_no", "record")


def file_audit(marked: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: lines, records read, malformed records, empty lines and header problems."""
    per_file = marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when((F.col("line_no") > 1) & (F.col("text") == ""), 1)).alias("emptyLines"),
        F.bool_and("crlf").alias("crlf"))
    per_rec = parsed.groupBy("file_name").agg(
        F.count(F.when(F.col("wellFormed"), 1)).alias("records"),
        F.count(F.when(~F.col("wellFormed"), 1)).alias("malformed"))
    wanted = F.array(*[F.lit(c) for c in EXPORT_COLUMNS])
    heads = file_headers(marked).select(
        "file_name", "headerFixed",
        (F.lit(len(EXPORT_COLUMNS)) - F.size(F.array_intersect(wanted, "names"))).cast("int").alias("missingColumns"))
    return (per_file.join(per_rec, "file_name", "left").join(heads, "file_name", "left")
                    .select("file_name", "lines",
                            F.coalesce("records", F.lit(0)).alias("records"),
                            F.coalesce("malformed", F.lit(0)).alias("malformed"),
                            "emptyLines",
                            F.coalesce("headerFixed", F.lit(False)).alias("headerFixed"),
                            F.coalesce("missingColumns", F.lit(len(EXPORT_COLUMNS))).cast("int").alias("missingColumns"),
                            "crlf"))
