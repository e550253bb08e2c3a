"""Find documents that contain benchmark items, also with their parts reordered.

Documents and items are compared by greedy string tiling: of all runs of equal
words, the longest one is marked in both, then the longest among what is left,
and so on.  An item counts as leaked if its marked words make up enough of it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.words import in_slices, ngram_hashes, word_hashes
from riskweave.sources.tables import read_table

SHIFT = np.uint64(38)


def tiles(at: np.ndarray, item_at: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling from the positions where ``least`` words agree.

    ``at`` and ``item_at`` are the places in the document and in the item of
    every shared run of ``least`` words.  Returns the marked runs, longest
    first, as place in the document, place in the item and number of words.
    """
    order = np.lexsort((at, at - item_at))
    at, item_at = at[order], item_at[order]
    edges = np.flatnonzero((np.diff(at) != 1) | (np.diff(item_at) != 1)) + 1
    begins, ends = np.append(0, edges), np.append(edges, len(at))
    runs = [(-(b - a + least - 1), int(at[a]), int(item_at[a])) for a, b in zip(begins.tolist(), ends.tolist())]
    heapq.heapify(runs)
    marked, item_marked, found = set(), set(), []
    while runs:
        length, i, j = heapq.heappop(runs)
        free = [k for k in range(-length) if i + k not in marked and j + k not in item_marked]
        if len(free) == -length:
            marked.update(range(i, i - length))
            item_marked.update(range(j, j - length))
            found.append((i, j, -length))
            continue
        start = 0
        for k in range(1, len(free) + 1):  # what earlier marks have left of the run
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= least:
                    heapq.heappush(runs, (start - k, i + free[start], j + free[start]))
                start = k
    return found


def _seeds(texts: DataFrame, least: int, marks: np.ndarray | None = None) -> DataFrame:
    """The distinct runs of ``least`` words of every text, as hashes, with all their places.

    Equal rows of ``texts`` (id, text) become one, counted in ``copies``.  With
    ``marks``, only runs whose bit is set there are returned.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words, first = word_hashes(batch["text"])
            seeds, begins = ngram_hashes(words, first, least)
            at = np.arange(len(seeds))
            if marks is not None:
                slot = seeds >> SHIFT
                at = np.flatnonzero((marks[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
            row = np.searchsorted(begins, at, "right") - 1
            order = np.lexsort((at, seeds[at], row))
            at, row = at[order], row[order]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(row) != 0) | (seeds[at[1:]] != seeds[at[:-1]])
            new = np.flatnonzero(new)
            places = pa.ListArray.from_arrays(pa.array(np.append(new, len(at)), pa.int32()),
                                              pa.array(at - begins[row], pa.int32()))
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].take(pa.array(row[new])), "hash": batch["hash"].take(pa.array(row[new])),
                "words": np.diff(first)[row[new]], "seed": seeds[at[new]].view(np.int64), "places": places})

    return (texts.withColumn("hash", F.xxhash64("text"))
            .mapInArrow(find, f"id {kind}, hash long, words long, seed long, places array<int>")
            .groupBy("id", "hash", "words", "seed", "places").agg(F.count("*").alias("copies")))


def _marks(seeds: DataFrame) -> np.ndarray:
    """A bit for each value of the seeds' first 26 bits: 8 MB, however many seeds there are."""
    slot = F.shiftrightunsigned("seed", int(SHIFT))
    found = (seeds.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    marks = np.zeros(1 << 20, np.uint64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                 text: str = "text", least: int = 5, coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``coverage``.

    Only runs of ``least`` or more words count.  Returns ``id_column``,
    ``item_column``, matched_words, item_words, coverage and spans (start and
    number of words of each run in the document).  Null and empty texts, and
    items of fewer than ``least`` words, match nothing.  Repeated rows of either
    table are reported each time.

    Documents and items meet by their runs of ``least`` words.  Neither table is
    collected, and a document sends only runs that an item may hold too.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    items = _seeds(benchmark.select(F.col(item_column).alias("id"), F.col(text).alias("text")), least)
    kinds = docs.schema["id"].dataType.simpleString(), items.schema["id"].dataType.simpleString()
    shared = _seeds(docs, least, _marks(items)).drop("words").join(
        items.select("seed", "words", F.col("id").alias("item"), F.col("hash").alias("item_hash"),
                     F.col("places").alias("item_places"), F.col("copies").alias("item_copies")), "seed")
    pairs = (shared.groupBy("id", "hash", "item", "item_hash", "words")
             .agg(F.max(F.col("copies") * F.col("item_copies")).alias("copies"), F.sum(F.size("item_places")).alias("runs"),
                  F.collect_list("places").alias("places"), F.collect_list("item_places").alias("item_places"))
             .where(F.col("runs") * least >= F.col("words") * coverage))  # else the item can't be covered

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, (places, item_places, size) in enumerate(zip(*(batch[c].to_pylist() for c in ("places", "item_places", "words")))):
                at = np.concatenate([np.repeat(a, len(b)) for a, b in zip(places, item_places)])
                item_at = np.concatenate([np.tile(b, len(a)) for a, b in zip(places, item_places)])
                found = tiles(at, item_at, least)
                total = sum(x[2] for x in found)
                if total >= coverage * size:
                    rows.append((k, total, size, total / size, [{"start": i, "words": n} for i, _, n in sorted(found)]))
            column = list(zip(*rows)) or [[]] * 5
            row = pa.array(column[0], pa.int64())
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].take(row), "item": batch["item"].take(row),
                "matched_words": pa.array(column[1], pa.int64()), "item_words": pa.array(column[2], pa.int64()),
                "coverage": pa.array(column[3], pa.float64()),
                "spans": pa.array(column[4], pa.list_(pa.struct({"start": pa.int64(), "words": pa.int64()}))),
                "copies": batch["copies"].take(row)})

    found = pairs.mapInArrow(match, (
        f"id {kinds[0]}, item {kinds[1]}, matched_words long, item_words long, coverage double, "
        "spans array<struct<start: long, words: long>>, copies long"))
    return (found.withColumn("copies", F.explode(F.expr("sequence(1L, copies)"))).drop("copies")
            .withColumnsRenamed({"id": id_column, "item": item_column}))


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
