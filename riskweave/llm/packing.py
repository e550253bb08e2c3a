"""Pack tokenized texts into as few fixed-length training sequences as possible.

How pieces combine depends only on their lengths, and there are no more lengths
than tokens in a sequence.  So the packing is planned on the number of pieces of
each length, as patterns that repeat until a length runs out.  Pieces of equal
length are then numbered in parallel and take the plan's places in turn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.blocks import written
from riskweave.llm.tokens import Encoder, read_vocabulary
from riskweave.sources.tables import read_table

SEPARATOR = 0
RANKS = 1 << 44  # pieces of one length


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Lengths to put together, and how often, until ``counts[length]`` pieces are used up.

    A sequence is filled greedily with the longest piece that fits.  Then its
    shortest piece gives way to two others, as long as two that are left fill
    the gap more tightly.
    """
    counts, size = counts.copy(), len(counts) - 1
    lengths = np.arange(size + 1)
    patterns = []
    while counts.any():
        left, chosen, gap = counts.copy(), [], size
        while (fits := np.flatnonzero(left[:gap + 1])).size:
            chosen.append(int(fits[-1]))
            left[chosen[-1]] -= 1
            gap -= chosen[-1]
        while gap:
            room = gap + chosen[-1]
            longest = np.maximum.accumulate(np.where(left > 0, lengths, 0))  # up to each length
            one = np.flatnonzero(left[:room + 1])
            two = longest[room - one]
            alone = (two == one) & (left[one] < 2)
            two[alone] = longest[np.maximum(one[alone] - 1, 0)]
            both = np.where(two > 0, one + two, 0)
            if not both.size or both.max() <= chosen[-1]:
                break
            best = int(both.argmax())
            left[chosen.pop()] += 1
            pair = sorted((int(one[best]), int(two[best])), reverse=True)
            left[pair] -= 1 if pair[0] != pair[1] else 2
            gap = room - sum(pair)
            chosen = sorted(chosen + pair, reverse=True)
        used, times = np.unique(chosen, return_counts=True)
        repeats = int((counts[used] // times).min())
        counts[used] -= times * repeats
        patterns.append((chosen, repeats))
    return patterns


def _places(patterns: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equally long pieces: its first one's key, its first sequence and the place there."""
    runs, used, sequence = [], {}, 0
    for lengths, repeats in patterns:
        offset = 0
        for n in lengths:
            runs.append((n * RANKS + used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + repeats
            offset += n
        sequence += repeats
    first, sequences, offsets = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    return first, sequences, offsets


def token_pieces(docs: DataFrame, vocabulary: bytes, max_tokens: int, id_column: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Token ids of every text, closed by a separator and cut into pieces.

    Texts of up to ``max_tokens`` ids stay whole; of longer ones, all pieces but
    the first have ``max_tokens``.  Returns ``id_column``, piece, start, length
    and ids_crc32; ``keep_ids`` adds the ids as little-endian unsigned 32-bit
    numbers.  A null text counts as empty and is a lone separator.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            owner, rows = [], []
            for i, ids in enumerate(encoder.encode(batch["text"])):
                ids = np.append(ids, np.uint32(SEPARATOR))
                edges = [0, *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    data = ids[a:b].tobytes()
                    owner.append(i)
                    rows.append((piece, a, b - a, zlib.crc32(data), data if keep_ids else None))
            columns = list(zip(*rows)) or [[]] * 5
            out = {"id": batch["id"].take(pa.array(owner, pa.int64())), "piece": pa.array(columns[0], pa.int32()),
                   **{c: pa.array(x, pa.int64()) for c, x in zip(("start", "length", "ids_crc32"), columns[1:])}}
            yield pa.RecordBatch.from_pydict(out | ({"ids": pa.array(columns[4], pa.binary())} if keep_ids else {}))

    pieces = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)
    return pieces.withColumnRenamed("id", id_column)


def pack(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Give every piece a sequence and its place there: columns ``sequence_id`` and ``offset``.

    ``pieces`` has a column ``length`` from 1 to ``max_tokens``; it is read
    several times, so pass a table that is written.  The places in a sequence
    follow each other without gaps.  Equal rows get places of their own.
    """
    lots = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # a row for each length
        counts[row["length"]] = row["count"]
    first, sequences, offsets = _places(best_two_fit(counts))

    # Pieces of one length, which may be most of them, are numbered in lots side by side.
    names = [c for c in pieces.columns if c != "length"]
    dealt = pieces.withColumn("_lot", F.pmod(F.xxhash64(*names), F.lit(lots)))
    before = (dealt.groupBy("length", "_lot").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(
                  Window.partitionBy("length").orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_n"))
    rank = F.row_number().over(Window.partitionBy("length", "_lot").orderBy(*names)) - 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(key: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, key.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + key.to_numpy() - first[run], "offset": offsets[run]})

    ranked = dealt.withColumn("_rank", rank).join(before, ["length", "_lot"])
    placed = ranked.withColumn("_place", place(F.col("length") * RANKS + F.col("_before") + F.col("_rank")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_texts(docs: DataFrame, vocabulary: bytes, max_tokens: int = 2048, id_column: str = "doc_id",
               text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack all texts: see ``token_pieces`` and ``pack``."""
    pieces = written(token_pieces(docs, vocabulary, max_tokens, id_column, text, keep_ids), "token-pieces")
    return pack(pieces, max_tokens)


def packed_documents(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir))
