"""Score texts for toxicity with a sparse logistic regression over hashed word n-grams.

The features of a text are its distinct words, pairs of neighbouring words and
pairs with one word skipped, and the beginnings of its words, which forms of
one insult share.  FTRL-proximal learning gives each its own rate and
keeps only weights that the L1 penalty can't cancel, so the model is a short
table that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.samples import sample_by_class
from riskweave.llm.words import FACTOR, counted, in_slices, mix, word_hashes
from riskweave.sources.tables import read_table

BIAS = np.uint64(0)
STEM_BYTES = (4, 6)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all texts, with repeats, and the text that each belongs to."""
    words, first = word_hashes(texts)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, owner = [words], [text]
    for apart in (1, 2):
        same = text[apart:] == text[:-apart]
        keys.append(mix(words[:-apart] * FACTOR + words[apart:] + np.uint64(apart))[same])
        owner.append(text[apart:][same])
    for longest in STEM_BYTES:
        keys.append(mix(word_hashes(texts, longest)[0] + np.uint64(longest)))
        owner.append(text)
    return np.concatenate(keys), np.concatenate(owner)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, size: int, rounds: int = 4, rate: float = 1.0,
         smoothing: float = 1.0, l1: float = 1.0, chance: float = 4.0, l2: float = 1.0) -> np.ndarray:
    """Weights of ``size`` binary features, learned row by row; index 0 is in every row and isn't penalised.

    The L1 penalty of a feature is ``l1`` and ``chance`` standard deviations of
    what its rows would add up to if it had nothing to do with the label.  So a
    rare feature needs few rows to get a weight, and a common one many.
    """
    z, n = np.zeros(size), np.zeros(size)
    share = labels.mean() if len(labels) else 0.0
    found = np.bincount(np.concatenate([np.zeros(0, np.int64), *rows]), minlength=size)
    penalty = l1 + chance * np.sqrt(found * share * (1 - share))
    penalty[0] = 0

    def weights(i):
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty[i], 0) / ((smoothing + np.sqrt(n[i])) / rate + l2)

    for _ in range(rounds):
        for i, label in zip(rows, labels):
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / rate * w
            n[i] += g * g
    return weights(slice(None))


def learn(labelled: DataFrame, label: str = "toxic", text: str = "text", per_class: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes, sorted, and their weights, from about ``per_class`` rows of each label.

    Other rows aren't used: that many texts fit one task, where learning runs
    row by row in the order of a hash.  The bias then makes up for the different
    shares taken of the labels, so that scores are probabilities in the whole
    table, whatever its size.  Without rows the model is a bias of zero.
    """
    return learn_sample(sample_by_class(
        labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")), "label", per_class))


def learn_sample(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The same from a sample already drawn: columns text, label and share."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels, shares = [np.zeros(0, np.uint64)], [], {}
        for batch in in_slices(batches):
            keys, owner = features(batch["text"])
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(1, len(batch)))
            rows += [np.append(BIAS, x) for x in np.split(keys[order], cuts)]
            labels += batch["label"].to_pylist()
            shares.update(zip(batch["label"].to_pylist(), batch["share"].to_pylist()))
        keys, counts = counted(np.concatenate(rows))
        keys = keys[(counts > 1) | (keys == BIAS)]  # a feature of one row says nothing about others
        found = []
        for x in rows[1:]:
            at = np.minimum(np.searchsorted(keys, x), len(keys) - 1)
            found.append(counted(at[keys[at] == x])[0])
        weights = ftrl(found, np.array(labels), max(len(keys), 1))
        weights[0] += np.log(shares.get(0.0, 1.0) / shares.get(1.0, 1.0))
        used = np.flatnonzero(weights[:len(keys)])
        yield pa.RecordBatch.from_pydict({"key": keys[used].view(np.int64), "weight": weights[used]})

    model = (sample.orderBy(F.xxhash64("text"), "label").coalesce(1)
             .mapInArrow(fit, "key long, weight double").toPandas())
    keys = model["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], model["weight"].to_numpy(float)[order]


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Probability of toxicity for every row: columns ``id_column`` and score.

    A null text counts as empty; an empty text gets the share that the bias
    stands for.  Repeated rows are scored each time.
    """
    keys, weights = model
    bias = float(weights[keys == BIAS].sum())
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            total = np.full(len(batch), bias)
            if len(keys):
                found, owner = features(batch["text"])
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hit = (keys[at] == found) & (found != BIAS)
                pairs = counted(owner[hit] * len(keys) + at[hit])[0]
                total += np.bincount(pairs // len(keys), weights[pairs % len(keys)], len(batch))
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column))


def held_out(key: Column) -> Column:
    """True for a fixed quarter of all keys, chosen by checksum."""
    return F.crc32(key.cast("string")) % 4 == 2


def toxic_documents(spark, data_dir: str, threshold: float = 0.3, per_class: int = 4000) -> DataFrame:
    """Score all documents; labels of a fixed quarter, chosen by id, are kept from learning.

    Labels meet hashes of the texts, so that only the texts of the sample are moved.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    labelled = hashed.select("doc_id", "hash").join(labels.where(~held_out(F.col("doc_id"))), "doc_id")
    chosen = sample_by_class(labelled.select("hash", F.col("toxic").cast("double").alias("label")), "label", per_class)
    model = learn_sample(hashed.join(F.broadcast(chosen), "hash").select("text", "label", "share").distinct())
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
