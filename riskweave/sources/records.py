"""Read standard CSV files with several tasks each, also where quoted fields hold line breaks.

A line begins a record exactly if an even number of quote characters come before it
in its file, since inner quotes are doubled.  One pass counts the quotes in each part
of a file; their running parity tells whether a part begins inside a quoted field.
Every task can then cut its part into records.  Only a record that crosses from one
part into the next is put together from its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.config import materialize

# A record; or of one that crosses parts: its last piece, a middle one that fills its part, its first piece.
WHOLE, END, MIDDLE, BEGIN = range(4)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("lineSep", "\n").text(path)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")))


def _cut(inside: set[tuple[str, int]], crossing: set[tuple[str, int]]):
    """Cut each part's lines into records, except the header; the sets name parts that begin and end inside a field."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, parity, pending, role, header = None, 0, [], WHOLE, True

        def close(role: int) -> list[tuple]:
            nonlocal header
            if pending and role == WHOLE and part[1] == 0 and header:
                header = False
                return []
            return [("\n".join(pending), part[0], part[1], role)] if pending else []

        def crossed(role: int) -> int:
            return MIDDLE if role == END else BEGIN

        for batch in batches:
            starts, files = batch["start"].to_numpy(), batch["file"]
            same = pc.equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False).astype(bool)
            edges = [0, *(np.flatnonzero(~same | (starts[1:] != starts[:-1])) + 1).tolist(), len(batch)]
            rows, whole = [], []
            for a, b in zip(edges, edges[1:]):
                if (now := (files[a].as_py(), int(starts[a]))) != part:
                    if part:
                        rows += close(crossed(role) if part in crossing else role)
                    part, parity, pending, header = now, int(now in inside), [], True
                    role = END if parity else WHOLE
                lines = batch["value"].slice(a, b - a)
                quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy())
                begins = np.flatnonzero((parity + np.append(0, quotes[:-1])) % 2 == 0)
                parity = (parity + int(quotes[-1])) % 2
                if not len(begins):
                    pending += lines.to_pylist()
                    continue
                pending += lines[:begins[0]].to_pylist()
                rows += close(role)
                role = WHOLE
                if part[1] == 0 and header and len(begins) > 1:  # the file's first record names the columns
                    header, begins = False, begins[1:]
                records = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), lines)
                whole.append(pc.binary_join(records, "\n"))
                pending = lines[begins[-1]:].to_pylist()
            yield _batch(rows, whole)
        if part:
            yield _batch(close(crossed(role) if part in crossing else role), [])

    return cut


def _batch(rows: list[tuple], whole: list[pa.Array]) -> pa.RecordBatch:
    records = pa.concat_arrays([pa.array([r[0] for r in rows], pa.string()), *whole])
    more = len(records) - len(rows)
    return pa.RecordBatch.from_arrays([
        records, pa.array([r[1] for r in rows] + [None] * more, pa.string()),
        pa.array([r[2] for r in rows] + [None] * more, pa.int64()),
        pa.array([r[3] for r in rows] + [WHOLE] * more, pa.int32())], ["record", "file", "start", "role"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the CSV files at ``path``, in the column ``record``, without their headers.

    Line breaks inside quoted fields stay as they are.  A field may be longer
    than the part of a file that one task reads.
    """
    lines = _lines(spark, path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parts = lines.groupBy("file", "start").agg((F.sum(quotes) % 2).alias("odd")).orderBy("file", "start").collect()
    inside, crossing, odd, file = set(), set(), 0, None
    for r in parts:  # one row for each part, as the scheduler keeps them too
        odd = odd if r["file"] == file else 0
        file = r["file"]
        inside |= {(file, r["start"])} if odd else set()
        odd = (odd + r["odd"]) % 2
        crossing |= {(file, r["start"])} if odd else set()
    pieces = lines.mapInArrow(_cut(inside, crossing), "record string, file string, start long, role int")
    records = pieces.where(F.col("role") == WHOLE).select("record")
    if not crossing:
        return records
    broken = materialize(pieces.where(F.col("role") != WHOLE))  # two pieces of each part at most
    so_far = Window.partitionBy("file").orderBy("start", "role")
    joined = (broken.withColumn("number", F.count(F.when(F.col("role") == BEGIN, 1)).over(so_far))
              .groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "role", "record"))).alias("pieces")))
    return records.union(joined.select(F.array_join(F.transform("pieces", lambda x: x["record"]), "\n")))
