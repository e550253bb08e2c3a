"""Words and word n-grams of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than blanks, tabs and line breaks, with A-Z in
lower case.  Hashing every word through prefix sums costs a few nanoseconds a
byte, where splitting texts into Python strings costs a hundred.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WINDOW = 1 << 16
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)

_blank = np.zeros(256, bool)
_blank[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their high bits can choose a bucket."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mix((lower + np.uint64(1)) * FACTOR) | np.uint64(1)


BYTE_CODES = _byte_codes()
_powers: dict[str, np.ndarray] = {}


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """FACTOR**i and FACTOR**-i modulo 2**64 for i up to ``size``."""
    if len(_powers.get("up", ())) < size:
        inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
        for name, base in (("up", FACTOR), ("down", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each closed by a line break, and where each begins.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    end = pa.scalar("", pa.large_string())
    closed = pc.binary_join_element_wise(texts, end, pa.scalar("\n", pa.large_string()))
    if not len(closed):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = closed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[closed.offset:closed.offset + len(closed) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def in_slices(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in batches of about ``most`` bytes of text, or one row where that is longer.

    Batches from Spark have a fixed number of rows, however long these are.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = "_" + name
    return name


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions of the first byte of every word."""
    blank = _blank[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    return np.flatnonzero(begins)


def word_hashes(texts: pa.Array | pa.ChunkedArray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and ``first``: text i has words first[i] to first[i + 1].

    With ``longest``, only that many bytes count of a longer word, so that its forms are alike.
    """
    data, offsets = text_bytes(texts)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at = 0
    while at < len(data):
        size = WINDOW
        while True:  # end each window at a blank, so that no word is cut
            blank = _blank[data[at:at + size]]
            last = len(blank) - int(np.argmax(blank[::-1])) if blank.any() else 0
            if last:
                break
            size *= 2
        blank = blank[:last]
        up, down = power_tables(max(last, WINDOW))
        sums = np.zeros(last + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[at:at + last]] * up[:last], out=sums[1:])
        word = np.flatnonzero(np.diff(blank.view(np.int8), prepend=np.int8(1)))
        begin, end = word[::2], word[1::2]
        if longest is not None:
            end = np.minimum(end, begin + longest)
        starts.append(begin + at)
        hashes.append(mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)))
        at += last
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and where each text's runs begin."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    runs = len(words) - n + 1
    total = words[:runs].copy()
    for i in range(1, n):
        total = total * FACTOR + words[i:i + runs]
    counts = np.maximum(np.diff(first) - n + 1, 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    keep = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], counts)
    return mix(total[keep] + np.uint64(n)), begins


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and how often each occurs or the sum of its weights."""
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[..., order]
    begins = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    if weights is None:
        return keys[begins], np.diff(begins, append=len(keys))
    return keys[begins], np.add.reduceat(weights, begins, axis=-1) if len(begins) else weights[..., :0]
