"""Corpus-wide counts of hashed keys, looked up by blocks of documents.

Documents are dealt into blocks of bounded size.  Each block sends every key
that it holds once, with its own count; keys meet in ranges of bounded size, and
a block hears back only about keys that other blocks hold too.  A key that
occurs in a third of all documents is thus one entry for each block.

A block sends to ``FAN`` ranges at most.  Where there are more blocks than that,
the blocks of a group merge their keys first, and groups split these further, so
that the number of messages grows in proportion to the number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.config import run_dir
from riskweave.llm.words import counted

BLOCK_BYTES = 8 << 20
LEAST_BLOCKS = 12  # also small tables are dealt to several tasks
FAN_BITS = 8
ASKED = "range long, unit int, sender int, at int, keys binary, counts binary"
TOLD = "range long, block int, at int, more binary"


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers by byte planes, of which the high ones hardly take space."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, kept as their differences."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    return _packed(np.ascontiguousarray(counts, np.int64).ravel())


def unpack_counts(data: bytes, kinds: int) -> np.ndarray:
    """One row for each kind of count."""
    return _unpacked(data).view(np.int64).reshape(kinds, -1)


def in_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Add the column ``block``, so that blocks hold about ``block_bytes`` of text; and their number.

    The block follows from the row's own values: a task that runs again deals
    alike, whatever the session's settings are.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-size // block_bytes))
    keys = [c for c in docs.columns if c != text]
    return docs.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int")), blocks


def _asks(keys: np.ndarray, counts: np.ndarray, prefix: int, level: int, sender: int, fan_bits: int) -> pa.Table:
    """Messages with a sender's keys, all of which begin with the bits of ``prefix``, by their next bits."""
    shift = 64 - fan_bits * (level + 1)
    first = prefix << fan_bits
    edges = np.searchsorted(keys, np.array([(first + i) << shift for i in range(1, 1 << fan_bits)], np.uint64))
    edges = [0, *edges.tolist(), len(keys)]
    out = [(first + i, a, pack_keys(keys[a:b]), pack_counts(counts[..., a:b]))
           for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    return pa.table({"range": pa.array([x[0] for x in out], pa.int64()),
                     "unit": pa.array([sender >> fan_bits] * len(out), pa.int32()),
                     "sender": pa.array([sender] * len(out), pa.int32()),
                     "at": pa.array([x[1] for x in out], pa.int32()),
                     "keys": pa.array([x[2] for x in out], pa.binary()),
                     "counts": pa.array([x[3] for x in out], pa.binary())})


def _merged(rows: pa.Table) -> tuple[list, list, np.ndarray, np.ndarray]:
    """Each message's keys and counts, and all keys with the sums of their counts."""
    parts = [unpack_keys(x) for x in rows["keys"].to_pylist()]
    counts = [_unpacked(x).view(np.int64).reshape(-1, len(own)) for x, own in zip(rows["counts"].to_pylist(), parts)]
    return parts, counts, *counted(np.concatenate(parts), np.concatenate(counts, axis=1))


def shared_totals(blocked: DataFrame, blocks: int, count: Callable[[pa.Table], tuple],
                  fan_bits: int = FAN_BITS) -> DataFrame:
    """Totals over all blocks of the keys that ``count`` finds in each.

    ``count`` gets a block's rows and returns its sorted keys and their counts,
    one row of them for each kind.  The result tells each block how much other
    blocks add to its keys, without naming these again: ``at`` is the first
    one's place among them.
    """

    def ask(rows: pa.Table) -> pa.Table:
        return _asks(*count(rows), 0, 0, rows["block"][0].as_py(), fan_bits)

    def ask_further(level: int):
        def merge(rows: pa.Table) -> pa.Table:
            return _asks(*_merged(rows)[2:], rows["range"][0].as_py(), level, rows["unit"][0].as_py(), fan_bits)

        return merge

    def answer(rows: pa.Table, told: pa.Table | None = None) -> pa.Table:
        if not len(rows):
            return pa.table({"range": pa.array([], pa.int64()), "block": pa.array([], pa.int32()),
                             "at": pa.array([], pa.int32()), "more": pa.array([], pa.binary())})
        parts, counts, keys, totals = _merged(rows)
        if told is not None:
            totals = with_totals(totals, told)
        out = []
        for block, at, own, n in zip(rows["sender"].to_pylist(), rows["at"].to_pylist(), parts, counts):
            more = totals[:, np.searchsorted(keys, own)] - n
            if more.any():
                out.append((block, at, pack_counts(more)))
        return pa.table({"range": pa.array([rows["range"][0].as_py() >> fan_bits] * len(out), pa.int64()),
                         "block": pa.array([x[0] for x in out], pa.int32()),
                         "at": pa.array([x[1] for x in out], pa.int32()),
                         "more": pa.array([x[2] for x in out], pa.binary())})

    asked = [blocked.groupBy("block").applyInArrow(ask, ASKED)]
    while blocks > 1 << fan_bits * len(asked):
        asked.append(asked[-1].groupBy("range", "unit").applyInArrow(ask_further(len(asked)), ASKED))
    told = asked.pop().groupBy("range", "unit").applyInArrow(lambda rows: answer(rows), TOLD)
    while asked:
        told = asked.pop().groupBy("range", "unit").cogroup(told.groupBy("range", "block")).applyInArrow(answer, TOLD)
    return told


def with_totals(own: np.ndarray, told: pa.Table) -> np.ndarray:
    """Totals of a block's sorted keys, from its own counts and what the others add."""
    totals = np.array(np.atleast_2d(own), np.int64)
    for at, more in zip(told["at"].to_pylist(), told["more"].to_pylist()):
        more = unpack_counts(more, len(totals))
        totals[:, at:at + more.shape[1]] += more
    return totals.reshape(own.shape)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared folder and read it from there.

    Later steps, and tasks that run again after an executor is lost, read the
    files instead of computing the rows anew.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
