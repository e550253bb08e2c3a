"""Draw the documents that resemble a target text collection most, with some chance for all.

The features of a text are its runs of one to three words, hashed into buckets.  A
bucket's gain is the log ratio of its frequency in the target to that in the
documents, and a document's weight is the sum of gains over its features.  Adding
Gumbel noise, fixed by the document's id, and taking the highest scores draws
documents without replacement in proportion to the exponential of their weights.

Texts repeat most of their features.  Within a batch each distinct one is interned
in an open-addressed table: its hash gives the slot where the search begins, and its
bytes decide whether a slot is its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.blocks import written
from riskweave.llm.words import in_slices, text_bytes
from riskweave.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 3
SLICE_BYTES = 1 << 20
PLACE = (1 << 33) - 1  # bits of a generated id that count rows within a partition

# Multipliers of the 64-bit xxHash.
PRIMES = tuple(map(np.uint64, (11400714785074694791, 14029467366897019727, 1609587929392839161,
                               9650029242287828579, 2870177450012600261)))

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_in_word = np.zeros(256, bool)
_in_word[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(words: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The 64-bit xxHash, with seed 0, of many byte strings at once.

    ``words`` has, for every place, the eight bytes from there as a
    little-endian number.
    """
    p1, p2, p3, p4, p5 = PRIMES
    at, left = start.copy(), size.copy()
    total = np.full(len(at), p5)

    def lane(k):
        return _turned(k * p2, 31) * p1

    long = np.flatnonzero(left >= 32)
    if len(long):
        zero = np.zeros(len(long), np.uint64)
        sums = [zero + p1 + p2, zero + p2, zero, zero - p1]
        going = np.arange(len(long))
        while len(going):
            for i in range(4):
                sums[i][going] = _turned(sums[i][going] + words[at[long[going]] + 8 * i] * p2, 31) * p1
            at[long[going]] += 32
            left[long[going]] -= 32
            going = going[left[long[going]] >= 32]
        mixed = sum((_turned(x, bits) for x, bits in zip(sums, (1, 7, 12, 18))), np.zeros(len(long), np.uint64))
        for x in sums:
            mixed = (mixed ^ lane(x)) * p1 + p4
        total[long] = mixed
    total += size.astype(np.uint64)
    going = np.flatnonzero(left >= 8)
    while len(going):
        total[going] = _turned(total[going] ^ lane(words[at[going]]), 27) * p1 + p4
        at[going] += 8
        left[going] -= 8
        going = going[left[going] >= 8]
    going = np.flatnonzero(left >= 4)
    total[going] = _turned(total[going] ^ ((words[at[going]] & np.uint64(0xFFFFFFFF)) * p1), 23) * p2 + p3
    at[going] += 4
    left[going] -= 4
    going = np.flatnonzero(left > 0)
    while len(going):
        total[going] = _turned(total[going] ^ ((words[at[going]] & np.uint64(0xFF)) * p5), 11) * p1
        at[going] += 1
        left[going] -= 1
        going = going[left[going] > 0]
    total = (total ^ (total >> np.uint64(33))) * p2
    total = (total ^ (total >> np.uint64(29))) * p3
    return total ^ (total >> np.uint64(32))


def _same_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from ``a`` equal those from ``b``."""
    same = np.ones(len(a), bool)
    going = np.arange(len(a))
    done = 0
    while len(going):
        spare = np.maximum(done + 8 - size[going], 0).astype(np.uint64) * np.uint64(8)
        same[going] = (words[a[going] + done] ^ words[b[going] + done]) << spare == 0
        done += 8
        going = going[same[going] & (size[going] > done)]
    return same


class FeatureTable:
    """The distinct features of a batch of texts, and the slot of every occurrence."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        in_word = _in_word[data]
        after = np.zeros(len(data), bool)
        after[1:] = in_word[:-1] & ~in_word[1:]
        begins = in_word.copy()
        begins[1:] &= ~in_word[:-1]
        self.first = np.searchsorted(np.flatnonzero(begins), offsets)  # text i has words first[i] to first[i + 1]
        keep = in_word | after  # a word and one blank after it
        plain = np.where(in_word, _lower[data], np.uint8(0x20))[keep]
        start = np.flatnonzero(begins[keep])
        stop = np.flatnonzero(after[keep])
        padded = np.append(plain, np.zeros(40, np.uint8))
        words = np.zeros(len(plain) + 32, np.uint64)
        for i in range(7, -1, -1):
            words = (words << np.uint64(8)) | padded[i:i + len(words)]

        text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        starts, stops, owners = [], [], []
        for n in range(LONGEST):
            inside = text[n:] == text[:len(text) - n]
            starts.append(start[:len(start) - n][inside] if n < len(start) else start[:0])
            stops.append(stop[n:][inside])
            owners.append(text[n:][inside])
        self.text = np.concatenate(owners)
        start = np.concatenate(starts)
        size = np.concatenate(stops) - start
        self._intern(xxhash64(words, start, size), words, start, size)

        used = np.flatnonzero(self.owner >= 0)
        view, owner = memoryview(plain.tobytes()), self.owner[used]
        self.bucket = np.zeros(len(self.owner), np.int64)
        self.bucket[used] = [crc32(view[a:b]) % BUCKETS
                             for a, b in zip(start[owner].tolist(), (start + size)[owner].tolist())]
        self.count = np.bincount(self.slot, minlength=len(self.owner))

    def _intern(self, keys: np.ndarray, words: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Find every feature's slot; ``owner`` is an occurrence of the one that a slot belongs to, or -1."""
        slots = 1 << max(2 * len(keys) - 1, 1).bit_length()
        self.owner = np.full(slots, -1, np.int64)
        self.slot = (keys & np.uint64(slots - 1)).astype(np.int64)
        looking = np.arange(len(keys))
        while len(looking):
            slot = self.slot[looking]
            free = self.owner[slot] < 0
            self.owner[slot[free]] = looking[free]
            owner = self.owner[slot]
            own = (keys[owner] == keys[looking]) & (size[owner] == size[looking])
            check = np.flatnonzero(own & (owner != looking))
            own[check] = _same_bytes(words, start[owner[check]], start[looking[check]], size[looking[check]])
            looking = looking[~own]
            self.slot[looking] = (self.slot[looking] + 1) & (slots - 1)

    def bucket_counts(self) -> np.ndarray:
        return np.bincount(self.bucket, self.count, BUCKETS).astype(np.int64)

    def sums(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features of each text, and the sum of their buckets' gains."""
        texts = len(self.first) - 1
        return (np.bincount(self.text, minlength=texts),
                np.bincount(self.text, gains[self.bucket][self.slot], texts).astype(np.int64))


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in in_slices(batches, most=SLICE_BYTES):
            total += FeatureTable(batch["text"]).bucket_counts()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = (texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket frequencies, rounded down."""
    ratio = ((target + 1.0) * (source.sum() + BUCKETS)) / ((source + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Weight of every document: ``id_column``, n_words, n_features, weight."""
    kind = docs.schema[id_column].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, most=SLICE_BYTES):
            table = FeatureTable(batch["text"])
            features, weight = table.sums(gains)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "n_words": np.diff(table.first), "n_features": features,
                                              "weight": weight})

    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(add, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_column))


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = 5,
             least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``least_words`` words.

    Returns for every document ``id_column``, n_features, weight, score and rank:
    1 for the highest score, ties to the smaller id, and null if it isn't drawn.
    A word is a run of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z count as lower case.  A null or empty text has no
    features and weight 0.  A row whose id is null has no score and isn't drawn.
    Rows that repeat an id have the same noise.  Other columns aren't read.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    scored = written(weigh(docs, gains, id_column, text).withColumn("score", F.col("weight") + noise), "resampling-scores")

    can_be_drawn = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    order = [F.desc("score"), F.asc(id_column)]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = written(scored.where(can_be_drawn).repartitionByRange(parts, *order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "resampling-order")
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).count().orderBy("part").collect()  # one row a partition
    before = np.append(0, np.cumsum([r["count"] for r in sizes])).tolist()
    ahead = docs.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part long, ahead long")
    rank = F.col("ahead") + F.col("place").bitwiseAND(F.lit(PLACE)) + 1
    ranked = (placed.join(F.broadcast(ahead), F.shiftright("place", 33) == F.col("part"))
              .withColumn("rank", F.when(rank <= before[-1] * percent // 100, rank)))
    others = scored.where(~F.coalesce(can_be_drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    columns = [id_column, "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(others.select(*columns))


def benchmark_like_documents(spark, data_dir: str) -> DataFrame:
    """Draw a twentieth of all documents, those that resemble the benchmark texts being likelier."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
