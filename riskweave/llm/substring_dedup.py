"""Remove byte strings of a given length that occur more than once in the corpus.

Sorting all suffixes of a large corpus would move every byte many times, so text
that has no copy is set aside first.  Every string of ``length`` bytes contains an
anchor: of all its shorter grams, the one with the smallest hash.  Equal strings
have equal anchors, so a string whose anchor occurs nowhere else has no copy.

The strings around one anchor form a segment of text.  Where the whole segment
occurs again, all its strings do.  What is left are segments that share an anchor
but differ somewhere.  These meet in one task, which builds their suffix array by
two-stage sorting; a string has a copy if its common prefix with a neighbour in
the array is long enough.  An anchor with too many different segments for one task
has its strings counted by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.blocks import in_blocks, shared_totals, with_totals
from riskweave.llm.suffix_order import big_endian_words, common_prefixes, suffix_array
from riskweave.llm.words import FACTOR, counted, mix, power_tables, text_bytes
from riskweave.sources.tables import read_table

CHUNK = 1 << 18  # string starts handled at a time
PLACE_BITS = 20
CROWD = 20_000  # segments of one anchor that a single task compares
EXACT_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * FACTOR) | np.uint64(1)  # "A" and "a" differ
SENT = "part int, block int, key long, text binary, places binary"
FOUND = "block int, spans binary"


def _in_order(rows: pa.Table) -> pa.Table:
    """A block's rows in an order that doesn't depend on how they arrived."""
    return rows.combine_chunks().sort_by([("id", "ascending"), ("text", "ascending")])


def _hashes(data: np.ndarray, length: int, gram: int) -> Iterator[tuple]:
    """Running sums of hashed bytes, chunk by chunk: offset, sums, factors."""
    for begin in range(0, len(data), CHUNK):
        part = data[begin:begin + CHUNK + length - 1]
        up, down = power_tables(CHUNK + length)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(EXACT_CODES[part] * up[:len(part)], out=sums[1:])
        yield begin, sums, down


def _string_hashes(sums: np.ndarray, down: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def _starts(offsets: np.ndarray, length: int, begin: int) -> np.ndarray:
    """Where strings of ``length`` bytes begin within one text and this chunk, relative to the chunk."""
    low = np.searchsorted(offsets, begin, "right") - 1
    high = min(np.searchsorted(offsets, begin + CHUNK), len(offsets) - 1)
    first = np.maximum(offsets[low:high], begin)
    counts = np.maximum(np.minimum(offsets[low + 1:high + 1] - length, begin + CHUNK) - first, 0)  # texts end in a line break
    after = np.cumsum(counts)
    return np.arange(after[-1] if len(after) else 0) + np.repeat(first - begin - (after - counts), counts)


def segments(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """All anchors: first and last start of the strings around each, hash of the anchor, hash of the segment."""
    out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]]
    width = length - gram + 1
    for begin, sums, down in _hashes(data, length, gram):
        start = _starts(offsets, length, begin)
        if not len(start):
            continue
        grams = mix((sums[gram:] - sums[:-gram]) * down[:len(sums) - gram])
        # The smallest hash of each window, with its place in the low bits: minima up to and from block borders.
        ranked = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
        padded = np.append(ranked, np.full(-len(ranked) % width, ~np.uint64(0))).reshape(-1, width)
        upto = np.minimum.accumulate(padded, axis=1).ravel()
        since = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(since[start], upto[start + width - 1])
        anchor = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1))
        new = np.flatnonzero(new)
        low, high = start[new], start[np.append(new[1:], len(start)) - 1]
        for column, values in zip(out, (low + begin, high + begin, grams[anchor[new]],
                                        _string_hashes(sums, down, low, high + length))):
            column.append(values)
    return tuple(np.concatenate(x) for x in out)


def _keys(anchor: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Anchors have even keys, segments odd ones."""
    return np.concatenate([anchor & ~np.uint64(1), segment | np.uint64(1)])


def _pairs(start: np.ndarray, stop: np.ndarray) -> bytes:
    return np.stack([start, stop], 1).astype(np.int64).tobytes()


def _compare(length: int, gram: int, parts: int, crowd: int):
    """What each block sends: spans known to have copies, segments to compare, strings to count."""

    def compare(rows: pa.Table, told: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        data, offsets = text_bytes(_in_order(rows)["text"])
        low, high, anchor, segment = segments(data, offsets, length, gram)
        keys, own = counted(_keys(anchor, segment))
        totals = with_totals(own, told)[np.searchsorted(keys, _keys(anchor, segment))]
        of_anchor, of_segment = totals[:len(low)], totals[len(low):]
        copied = of_segment > 1
        out = [(block % parts, None, None, _pairs(low[copied], high[copied] + length))]
        # Copies of a segment are compared with other segments of their anchor once.
        once = np.zeros(len(low), bool)
        once[np.unique(segment, return_index=True)[1]] = True
        mixed = once & (of_anchor > of_segment)
        part = (anchor % np.uint64(parts)).astype(np.int64)
        for i in np.flatnonzero(mixed & (of_anchor <= crowd)):
            out.append((part[i], None, data[low[i]:high[i] + length].tobytes(), _pairs(low[i:i + 1], high[i:i + 1])))
        crowded = np.flatnonzero(mixed & (of_anchor > crowd))
        if len(crowded):
            found = []
            for i in crowded:
                text = data[low[i]:high[i] + length]
                up, down = power_tables(CHUNK + length)
                sums = np.append(np.uint64(0), np.cumsum(EXACT_CODES[text] * up[:len(text)], dtype=np.uint64))
                start = np.arange(high[i] - low[i] + 1)
                found.append((_string_hashes(sums, down, start, start + length), start + low[i]))
            strings, places = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(strings, kind="stable")
            strings, places = strings[order], places[order]
            cuts = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
            for key, a, b in zip(strings[cuts], cuts, np.append(cuts[1:], len(strings))):
                out.append((int(key % np.uint64(parts)), int(key.astype(np.int64)), None, _pairs(places[a:b], places[a:b] + length)))
        return pa.table({"part": pa.array([x[0] for x in out], pa.int32()), "block": pa.array([block] * len(out), pa.int32()),
                         "key": pa.array([x[1] for x in out], pa.int64()), "text": pa.array([x[2] for x in out], pa.binary()),
                         "places": pa.array([x[3] for x in out], pa.binary())})

    return compare


def copied_strings(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the places where a string of ``length`` bytes begins that occurs again in any of them."""
    sizes = np.array([len(x) for x in texts])
    first = np.append(0, np.cumsum(sizes))
    data = np.frombuffer(b"".join(texts), np.uint8)
    words = big_endian_words(data)
    starts = sizes - length + 1
    order = suffix_array(data, words, first, starts, length)
    text = np.searchsorted(first, order, "right") - 1
    order = order[order - first[text] < starts[text]]
    again = common_prefixes(words, order, length) >= length
    found = np.sort(order[np.append(again, False) | np.append(False, again)] if len(order) else order)
    cuts = np.searchsorted(found, first)
    return [found[a:b] - at for a, b, at in zip(cuts[:-1], cuts[1:], first)]


def _settle(length: int):
    """The spans of each block's text that have copies."""

    def settle(rows: pa.Table) -> pa.Table:
        blocks = rows["block"].to_numpy()
        places = [np.frombuffer(x, np.int64).reshape(-1, 2) for x in rows["places"].to_pylist()]
        keys, texts = rows["key"], rows["text"]
        whole = np.flatnonzero(keys.is_null().to_numpy() & texts.is_null().to_numpy())
        spans = [(blocks[i], places[i]) for i in whole]
        compared = np.flatnonzero(texts.is_valid().to_numpy())
        if len(compared):
            for i, start in zip(compared, copied_strings(texts.take(pa.array(compared)).to_pylist(), length)):
                edges = np.flatnonzero(np.diff(start) != 1)
                if len(start):
                    begin, end = start[np.append(0, edges + 1)], start[np.append(edges, len(start) - 1)]
                    spans.append((blocks[i], np.stack([begin, end + length], 1) + places[i][0, 0]))
        counted_rows = np.flatnonzero(keys.is_valid().to_numpy())
        if len(counted_rows):
            key = keys.take(pa.array(counted_rows)).to_numpy()
            _, which = np.unique(key, return_inverse=True)
            total = np.bincount(which, [len(places[i]) for i in counted_rows])
            spans += [(blocks[i], places[i]) for i in counted_rows[total[which] > 1]]
        by_block: dict[int, list] = {}
        for block, found in spans:
            by_block.setdefault(int(block), []).append(found)
        return pa.table({"block": pa.array(list(by_block), pa.int32()),
                         "spans": pa.array([np.concatenate(x).tobytes() for x in by_block.values()], pa.binary())})

    return settle


def _cut(rows: pa.Table, found: pa.Table) -> pa.Table:
    """Each text without its copied strings."""
    rows = _in_order(rows)
    data, offsets = text_bytes(rows["text"])
    edge = np.zeros(len(data) + 1, np.int32)
    for spans in found["spans"].to_pylist():
        start, stop = np.frombuffer(spans, np.int64).reshape(-1, 2).T
        np.add.at(edge, start, 1)
        np.add.at(edge, stop, -1)
    gone = np.cumsum(edge[:-1]) > 0
    begin = np.flatnonzero(gone & ~np.append(False, gone[:-1]))  # spans end before the line break after a text
    end = np.flatnonzero(gone & ~np.append(gone[1:], False)) + 1
    cuts = np.searchsorted(begin, offsets)
    text = np.repeat(np.arange(len(rows)), np.diff(cuts))
    spans = pa.StructArray.from_arrays([pa.array(begin - offsets[text], pa.int64()), pa.array(end - offsets[text], pa.int64())],
                                       ["start", "stop"])
    kept = [data[a:b - 1][~gone[a:b - 1]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
    return pa.table({"id": rows["id"], "kept": pa.array(kept, pa.binary()),
                     "removed": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans)})


def drop_copied_strings(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 200, gram: int = 64,
                        crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also begins anywhere else.

    Texts are taken as UTF-8, a null text as empty.  Strings don't cross texts,
    may overlap, and are judged on the input, so no copy stays.  Returns
    ``id_column``, kept (the bytes left, which may begin within a character)
    and removed (an array of start and stop, in bytes).  Rows that repeat an id
    are texts of their own; a null id stays null.  Other columns of ``docs``
    are neither read nor returned.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocked, blocks = in_blocks(rows)
    parts = 2 * blocks

    def count(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return counted(_keys(*segments(*text_bytes(_in_order(rows)["text"]), length, gram)[2:]))

    totals = shared_totals(blocked, blocks, count)
    sent = blocked.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_compare(length, gram, parts, crowd), SENT)
    found = sent.groupBy("part").applyInArrow(_settle(length), FOUND)
    return (blocked.groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(_cut, f"id {kind}, kept binary, removed array<struct<start: long, stop: long>>")
            .withColumnRenamed("id", id_column))


def distinct_text(spark, data_dir: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur more than once."""
    left = drop_copied_strings(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
