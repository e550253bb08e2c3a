"""Group near-duplicate texts by the Jaccard similarity of their word n-grams.

Every text becomes its set of distinct n-grams, in one global order: rarest in
the corpus first.  Two sets can only be similar if they share a gram among the
first few of each, so most texts, whose first grams occur nowhere else, drop out
before any comparison.  The others meet on their shared first grams.  Sets to be
compared with the same text are read as paths of a prefix tree: the overlap of a
common path is counted once, and a branch is left as soon as its remaining length
can't reach the overlap that the similarity asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.blocks import in_blocks, shared_totals, with_totals, written
from riskweave.llm.components import connected_components
from riskweave.llm.words import FACTOR, counted, mix, ngram_hashes, word_hashes
from riskweave.sources.tables import read_table

SKETCH_BITS = 512


def ngram_sets(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as sorted hashes, and where each text's begin.

    A text of fewer words has its whole sequence as the only gram, and one
    without words has none.
    """
    words, first = word_hashes(texts)
    grams, begins = ngram_hashes(words, first, n)
    length, counts = np.diff(first), np.diff(begins)
    counts[(length > 0) & (length < n)] = 1
    out, ends = np.empty(counts.sum(), np.uint64), np.cumsum(counts)
    out[np.repeat(length >= n, counts)] = grams
    for k in range(1, n):
        at = first[:-1][length == k]
        total = words[at].copy()
        for i in range(1, k):
            total = total * FACTOR + words[at + i]
        out[ends[length == k] - 1] = mix(total + np.uint64(k))
    for a, b in zip(ends - counts, ends):
        out[a:b].sort()
    keep = np.ones(len(out), bool)
    keep[1:] = out[1:] != out[:-1]
    keep[(ends - counts)[counts > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], kept[np.concatenate([[0], ends])]


def least_overlap(a, b, percent: int):
    """Grams that sets of ``a`` and ``b`` grams must share to reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def _profile(n: int, percent: int):
    """Per text: its number of grams and, if it may be similar to another, the grams found elsewhere too."""

    def profile(rows: pa.Table, told: pa.Table) -> pa.Table:
        grams, first = ngram_sets(rows["text"], n)
        keys, own = counted(grams)
        spread = with_totals(own, told)[np.searchsorted(keys, grams)]
        sizes = np.diff(first)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        shared = np.bincount(doc[spread > 1], minlength=len(sizes))
        tail = sizes - -(-percent * sizes // 100) + 1  # a partner shares one of so many first grams
        linkable = (sizes > 0) & (sizes - shared < tail) & rows["id"].is_valid().to_numpy()
        pick = linkable[doc] & (spread > 1)
        grams, spread, doc = grams[pick], spread[pick], doc[pick]
        grams = grams[np.lexsort((grams, spread, doc))]
        cuts = np.searchsorted(doc, np.arange(len(sizes) + 1))
        return pa.table({
            "id": rows["id"], "n": pa.array(sizes, pa.int64()),
            "grams": pa.array([grams[a:b].tobytes() if ok else None
                               for a, b, ok in zip(cuts[:-1], cuts[1:], linkable)], pa.binary())})

    return profile


def _first_grams(percent: int):
    """One row for each gram that a partner of the text could share first."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n"].to_numpy()
            sets = [np.frombuffer(x, np.int64) for x in batch["grams"].to_pylist()]
            lengths = np.array([len(x) for x in sets], np.int64)
            take = lengths - -(-percent * sizes // 100) + 1
            left = [np.arange(m, m - k, -1) for m, k in zip(lengths, take)]
            yield pa.RecordBatch.from_pydict({
                "gram": np.concatenate([x[:k] for x, k in zip(sets, take)] or [np.zeros(0, np.int64)]),
                "id": np.repeat(batch["id"].to_numpy(), take), "n": np.repeat(sizes, take),
                "left": np.concatenate(left or [np.zeros(0, np.int64)])})

    return rows


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's number of grams found elsewhere too, and a bitmap of them.

    A bit tells whether an odd number of grams fall on it, so two bitmaps
    differ in no more bits than the sets differ in grams.
    """
    for batch in batches:
        sets = [np.frombuffer(x, np.int64) for x in batch["grams"].to_pylist()]
        bits = [np.packbits((np.bincount(x & SKETCH_BITS - 1, minlength=SKETCH_BITS) & 1).astype(bool)) for x in sets]
        longs = np.concatenate([np.zeros(0, np.uint8), *bits]).view(np.int64).reshape(-1, SKETCH_BITS // 64)
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "own": np.array([len(x) for x in sets], np.int64),
            "sketch": pa.FixedSizeListArray.from_arrays(pa.array(longs.ravel()), SKETCH_BITS // 64)
            .cast(pa.list_(pa.int64()))})


def tree_matches(target: np.ndarray, sets: list[np.ndarray], needed: np.ndarray) -> list[bool]:
    """Which of the ordered ``sets`` share at least ``needed`` grams with ``target``.

    The sets are walked as paths of a prefix tree, commonest gram first, where
    similar sets agree longest.
    """
    target = np.sort(target)
    paths = [x[::-1] for x in sets]
    found = [False] * len(sets)
    above, hits = target[:0], np.zeros(1, np.int64)
    for i in sorted(range(len(sets)), key=lambda i: paths[i].astype(">u8").tobytes()):
        path = paths[i]
        m = min(len(above), len(path))
        differs = above[:m] != path[:m]
        depth = int(differs.argmax()) if differs.any() else m
        above, hits = path[:depth], hits[:depth + 1]
        if hits[-1] + len(path) - depth < needed[i]:
            continue
        rest = path[depth:]
        at = np.minimum(np.searchsorted(target, rest), len(target) - 1)
        above, hits = path, np.concatenate([hits, hits[-1] + np.cumsum(target[at] == rest)])
        found[i] = bool(hits[-1] >= needed[i])
    return found


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs of ids whose sets reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, n_a, n_b = (batch[c].to_numpy() for c in ("a", "n_a", "n_b"))
            needed, keep = least_overlap(n_a, n_b, percent), []
            cuts = np.flatnonzero(np.diff(a)) + 1
            for i, j in zip([0, *cuts], [*cuts, len(a)]):
                if j > i:
                    members = [np.frombuffer(x, np.uint64) for x in batch["grams_b"][i:j].to_pylist()]
                    keep += tree_matches(np.frombuffer(batch["grams_a"][i].as_py(), np.uint64), members, needed[i:j])
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs
    for side in "ba":
        both = both.join(sets.select(*(F.col(old).alias(new) for old, new in
                                       (("id", side), ("n", f"n_{side}"), ("grams", f"grams_{side}")))), side)
    both = both.sortWithinPartitions("a").select("a", "n_a", "grams_a", "b", "n_b", "grams_b")
    return written(both.mapInArrow(verify, "a long, b long"), "ngram-links")


def ngram_components(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5,
                     percent: int = 80) -> DataFrame:
    """Groups of texts that links of at least ``percent`` Jaccard similarity connect.

    Returns ``id_column``, n_shingles (size of the text's set of ``n``-word
    grams) and component_id (smallest id reachable by links, itself included).
    Ids are integers.  A null text, or one without words, has an empty set and
    is linked with nothing; so is a row whose id is null, and its component_id
    is null.  Rows that repeat an id count as one text.  Other columns of
    ``docs`` are neither read nor returned.
    """
    blocked, blocks = in_blocks(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")))
    totals = shared_totals(blocked, blocks, lambda rows: counted(ngram_sets(rows["text"], n)[0]))
    profiles = written(blocked.groupBy("block").cogroup(totals.groupBy("block"))
                       .applyInArrow(_profile(n, percent), "id long, n long, grams binary"), "ngram-profiles")

    # Equal sets are compared once: the smallest id stands for all of them.
    linkable = profiles.where("grams is not null")
    whole = linkable.where(F.octet_length("grams") == 8 * F.col("n"))
    digest = whole.select("id", F.xxhash64("grams").alias("d1"), F.xxhash64(F.lit(1), "grams").alias("d2"))
    copies = (digest.join(digest.groupBy("d1", "d2").agg(F.min("id").alias("b")), ["d1", "d2"])
              .where("id <> b").select(F.col("id").alias("a"), "b").distinct())
    copies = written(copies, "ngram-copies")
    sets = written(linkable.join(copies, linkable["id"] == copies["a"], "left_anti"), "ngram-sets")
    firsts = written(sets.mapInArrow(_first_grams(percent), "gram long, id long, n long, left long"), "ngram-firsts")

    may_link = ((F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
                & (F.least("left", "room") * (100 + percent) >= (F.col("n") + F.col("m")) * percent))
    lead = (firsts.groupBy("gram").agg(F.min(F.struct("id", "n", "left")).alias("x"), F.count("*").alias("texts"))
            .where("texts > 1").select("gram", F.col("x.id").alias("a"), F.col("x.n").alias("m"),
                                       F.col("x.left").alias("room")))
    pairs = written(firsts.join(lead, "gram").where((F.col("id") != F.col("a")) & may_link)
                    .select("a", F.col("id").alias("b")).distinct(), "ngram-pairs")
    links = _verified(pairs, sets, percent)

    # Where a gram's texts still lie in several components, those outside its largest one meet all others
    # whose bitmaps leave room for enough common grams.
    groups = connected_components(links)
    firsts = (firsts.join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    mixed = (firsts.groupBy("gram", "component").count().groupBy("gram")
             .agg(F.max_by("component", "count").alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    firsts = firsts.join(mixed.select("gram", "main"), "gram")
    firsts = written(firsts.join(sets.mapInArrow(_sketches, "id long, own long, sketch array<long>"), "id"), "ngram-mixed")
    others = firsts.select("gram", F.col("id").alias("a"), F.col("n").alias("m"), F.col("left").alias("room"),
                           F.col("component").alias("other"), F.col("own").alias("own_a"), F.col("sketch").alias("sketch_a"))
    differ = sum(F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("sketch_a", F.lit(i))))
                 for i in range(SKETCH_BITS // 64))
    may_agree = (F.col("own") + F.col("own_a") - differ) * (100 + percent) >= (F.col("n") + F.col("m")) * 2 * percent
    more = (firsts.where("component <> main").join(others, "gram")
            .where((F.col("component") != F.col("other")) & may_link & may_agree)
            .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
            .join(pairs.select("a", "b"), ["a", "b"], "left_anti"))
    links = links.union(_verified(more, sets, percent)).union(copies)

    groups = connected_components(links)
    return (profiles.join(groups, "id", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def document_components(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their five-word shingles."""
    return ngram_components(read_table(spark, data_dir, "documents"))
