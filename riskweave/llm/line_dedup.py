"""Delete passages of whole lines that occur earlier in the corpus.

The corpus is a sequence of line numbers, equal lines having equal ones, and a
suffix of it begins at every line.  Distributed prefix doubling ranks the suffixes
by their first 1, 2, 4, ... lines: a suffix's next rank follows from its own and
that of the suffix as many lines further on.  Suffixes whose first lines occur
nowhere else drop out, so each round has fewer.

Suffixes that share at least so many lines are an interval of the suffix array,
given by the rank of their first lines and that of their last ones.  For each line,
the shortest runs that reach the least number of words are looked up: the one that
begins there and the one that ends there.  A longer repeated run consists of such
runs, so together they find all of it.  The interval's first member stays, and the
run is deleted from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.blocks import written
from riskweave.llm.words import in_slices, text_bytes, unused_name, word_starts
from riskweave.sources.tables import read_table


def shortest_runs(texts: pa.Array, least: int) -> tuple[np.ndarray, ...]:
    """All lines of ``texts``: text, place in it, hash; and runs of ``least`` words: first line, length.

    Lines are numbered over all texts.  Runs ascend by their first line.
    """
    data, offsets = text_bytes(texts)
    edges = np.append(0, np.flatnonzero(data == 0x0A) + 1)
    lines = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    name = pd.util.hash_array(lines.to_numpy(zero_copy_only=False), categorize=False)
    words = np.searchsorted(word_starts(data), edges)  # words before each line
    first = np.searchsorted(edges, offsets)  # each text's first line
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    line = np.arange(len(lines))
    stop = np.searchsorted(words, words[:-1] + least)
    start = np.searchsorted(words, words[1:] - least, "right") - 1
    ahead, back = stop <= first[text + 1], start >= first[text]
    runs = np.unique(np.concatenate([np.stack([line, stop], 1)[ahead], np.stack([start, line + 1], 1)[back]]), axis=0)
    return text, line - first[text], name, runs[:, 0], runs[:, 1] - runs[:, 0]


def _ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` occur at several places, with ``rank``: numbers in the order of the keys."""
    place = F.struct("id", "line")
    again = rows.groupBy(*keys).agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select(*keys)
    ranks = again.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("rank_", F.monotonically_increasing_id())
    return written(rows.join(ranks, keys).select("id", "line", F.col("rank_").alias("rank"), "runs"), "line-ranks")


def repeated_runs(lines: DataFrame) -> DataFrame:
    """Later copies of runs of lines: id, start, stop.

    ``lines`` has id, line (its place), key, and runs (lengths of those that
    begin there and are long enough).  A copy that overlaps the first one is
    none.
    """
    suffixes, size, found = _ranked(lines, ["key"]), 1, []
    while True:
        due = (suffixes.select("id", "line", "rank", F.explode("runs").alias("length"))
               .where(F.col("length").between(size, 2 * size - 1)).withColumn("stop", F.col("line") + F.col("length")))
        last = suffixes.select("id", (F.col("line") + size).alias("stop"), F.col("rank").alias("last"))
        found.append(due.join(last, ["id", "stop"]))
        longest = suffixes.agg(F.max(F.array_max("runs"))).first()[0]
        if (longest or 0) < 2 * size:
            break
        further = Window.partitionBy("id").orderBy("line").rangeBetween(size, size)
        suffixes = _ranked(suffixes.withColumn("next", F.max("rank").over(further)).where("next is not null"), ["rank", "next"])
        size *= 2
    runs = found[0]
    for more in found[1:]:
        runs = runs.unionByName(more)
    interval = ["length", "rank", "last"]
    heads = runs.groupBy(*interval).agg(F.min(F.struct("id", "line")).alias("head"), F.max(F.struct("id", "line")).alias("tail"))
    return (runs.join(heads.where("head < tail").drop("tail"), interval)
            .where((F.col("id") != F.col("head.id")) | (F.col("line") >= F.col("head.line") + F.col("length")))
            .select("id", F.col("line").alias("start"), "stop"))


def drop_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text", least: int = 50,
                       removed: str = "lines_removed") -> DataFrame:
    """Delete every later copy of a run of lines that has at least ``least`` words.

    Copies are ordered by id and then by place; the first one stays, and so does
    what only overlaps it.  Returns the columns of ``docs`` with the shortened
    text, and the number of lines deleted in the column ``removed``, which
    replaces one of that name.  Lines must agree exactly.  A null text stays
    null, and a text of which every line is deleted becomes empty.  Rows whose
    id is null are neither searched nor changed; rows that repeat an id are
    copies of one document and are shortened alike.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            owner, line, name, start, length = shortest_runs(batch["text"], least)
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, np.arange(len(line) + 1)), pa.int32()),
                                            pa.array(length, pa.int32()))
            yield pa.RecordBatch.from_pydict({"id": batch["id"].take(pa.array(owner)), "line": line.astype(np.int32),
                                              "key": name.view(np.int64), "runs": runs})

    found = repeated_runs(docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text).alias("text"))
                          .mapInArrow(lines, f"id {kind}, line int, key long, runs array<int>"))
    # Runs that touch or overlap become one, so that each line is named once.
    by_id = Window.partitionBy("id").orderBy("start", "stop")
    apart = F.coalesce(F.col("start") > F.max("stop").over(by_id.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    merged = (found.distinct().withColumn("apart", apart).withColumn("part", F.count(F.when(F.col("apart"), 1)).over(by_id))
              .groupBy("id", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    owner, gone = unused_name(docs, "id"), unused_name(docs, "gone")
    spans = merged.groupBy(F.col("id").alias(owner)).agg(F.flatten(F.collect_list(F.sequence("start", F.col("stop") - 1))).alias(gone))
    split = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
    shorter = F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n")
    return (docs.join(spans, docs[id_column] == spans[owner], "left")
            .withColumn(text, F.when(F.col(gone).isNull(), F.col(text)).otherwise(shorter))
            .withColumn(removed, F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)))
            .drop(owner, gone))


def deduplicated_lines(spark, data_dir: str) -> DataFrame:
    """All documents without later copies of passages of 50 or more words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs)
