"""Score texts with a word-pair language model smoothed by deleted interpolation.

P(word | previous) mixes two estimates, count(previous, word) / count(previous)
and a smoothed single-word frequency.  The share of the first depends on how
often the previous word occurs: contexts fall into buckets by the power of two
of their count, and each bucket's share is learned by expectation-maximisation.
For that, a fixed part of the training documents, chosen by id, is scored with
its own counts deleted from the corpus totals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.blocks import in_blocks, shared_totals, with_totals, written
from riskweave.llm.words import FACTOR, counted, mix, word_hashes
from riskweave.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2C)
CONTEXT_BUCKETS = 16
STEPS = 64  # a pair's likelihood ratio is kept to 1/64 of a factor of two
RATIOS = 4096
EM_ROUNDS = 100
DELETED_PART = 8  # one training document in so many serves as held-out text for the shares

_STATS = ("id {id}, training boolean, n_tokens long, n_known long, log_counts double, codes binary, "
          "own_tokens long, own_words double, held_codes array<int>, held_counts array<long>")


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word and pair keys of every token, where each text begins, and two rows: which tokens train, which of these are deleted.

    Each text is followed by one end token, which is also the context of a
    first word.  Word keys are even and pair keys odd.
    """
    words, first = word_hashes(rows["text"])
    n = len(first) - 1
    tokens = np.full(len(words) + n, END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(n), np.diff(first))] = words
    first = first + np.arange(n + 1)
    before = np.concatenate([[END], tokens[:-1]]) if n else tokens
    training = np.repeat([rows[c].to_numpy().astype(bool) for c in ("training", "deleted")], np.diff(first), axis=1)
    even = ~np.uint64(1)
    return tokens & even, mix(before * FACTOR + tokens) | np.uint64(1), first, training


def _count(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, pairs, _, training = _tokens(rows)
    return _own_counts(words, pairs, training)


def _own_counts(words: np.ndarray, pairs: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's keys, with how often each occurs in training texts and in those deleted from them."""
    both = training[0] + (training[1].astype(np.int64) << 32)  # a block has far fewer tokens than either half can hold
    keys, counts = counted(np.concatenate([words, pairs]), np.tile(both, 2))
    return keys, np.stack([counts & 0xFFFFFFFF, counts >> 32])


def _codes(pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Context bucket and rounded log ratio of the pair estimate to the word count.

    Within a bucket, 0 stands for a pair that was never seen.
    """
    bucket = np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64), CONTEXT_BUCKETS - 1)
    ratio = np.log2(np.maximum(pair, 1) / (np.maximum(context, 1) * (word + 0.5)))
    step = np.clip(RATIOS - 1 + np.rint((ratio - 1) * STEPS), 1, RATIOS - 1).astype(np.int64)
    return bucket * RATIOS + np.where(pair > 0, step, 0)


def _ratios(denominator: float) -> np.ndarray:
    """For every code, the pair estimate divided by the smoothed word frequency."""
    step = np.arange(RATIOS)
    ratio = np.exp2((step - RATIOS + 1) / STEPS + 1) * denominator
    return np.tile(np.where(step > 0, ratio, 0.0), CONTEXT_BUCKETS)


def _look_up(rows: pa.Table, told: pa.Table) -> pa.Table:
    """What each document's score needs from the corpus totals, whatever the shares are."""
    words, pairs, first, training = _tokens(rows)
    keys, own = _own_counts(words, pairs, training)
    totals, deleted = with_totals(own, told)
    word_at, pair_at = np.searchsorted(keys, words), np.searchsorted(keys, pairs)
    end_at = np.searchsorted(keys, END & ~np.uint64(1))
    context_at = np.concatenate([[end_at], word_at[:-1]])

    def codes(counts, where):
        known = where & (counts[context_at] > 0)
        return known, _codes(counts[pair_at[known]], counts[context_at[known]], counts[word_at[known]])

    n = len(first) - 1
    doc = np.repeat(np.arange(n), np.diff(first))
    known, code = codes(totals, np.ones(len(words), bool))
    code = np.sort((doc[known] << 16) + code)  # a sum doesn't depend on order, and sorted codes compress
    cuts = np.searchsorted(code, np.arange(n + 1) << 16)
    code = code.astype(np.uint16)
    held, n_held = counted(codes(totals - deleted, training[1])[1])
    seen = totals[word_at]
    is_word = (keys & np.uint64(1)) == 0
    # A word that several blocks hold counts as one over all of them.
    share = (own[0, is_word] / np.maximum(totals[is_word], 1)).sum()
    once = [[]] * (n - 1)
    return pa.table({
        "id": rows["id"], "training": rows["training"],
        "n_tokens": np.diff(first), "n_known": np.add.reduceat((seen > 0).astype(np.int64), first[:-1]),
        "log_counts": np.add.reduceat(np.log10(seen + 0.5), first[:-1]),
        "codes": pa.array([code[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        "own_tokens": np.diff(first) * rows["training"].to_numpy(),
        "own_words": np.concatenate([[share], np.zeros(n - 1)]),
        "held_codes": pa.array([held.tolist(), *once], pa.list_(pa.int32())),
        "held_counts": pa.array([n_held.tolist(), *once], pa.list_(pa.int64()))})


def mixture_shares(codes: np.ndarray, counts: np.ndarray, denominator: float) -> np.ndarray:
    """Each context bucket's share of the pair estimate, by expectation-maximisation.

    A bucket without held-out tokens keeps the initial share of one half.
    """
    ratio, bucket = _ratios(denominator)[codes], codes // RATIOS
    share = np.full(CONTEXT_BUCKETS, 0.5)
    total = np.bincount(bucket, counts, CONTEXT_BUCKETS)
    for _ in range(EM_ROUNDS):
        pair = share[bucket] * ratio
        due = np.bincount(bucket, counts * pair / (pair + 1 - share[bucket]), CONTEXT_BUCKETS)
        share = np.where(total > 0, np.clip(due / np.maximum(total, 1), 1e-6, 1 - 1e-6), share)
    return share


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of those rows where ``training`` is true.

    Returns ``id_column``, training, n_tokens (words and one end token),
    n_known (tokens seen in training), train_tokens, base_score (single-word
    frequencies with 0.5 added to each count) and score (the mixed model).  A
    null or empty text is a lone end token; a null ``training`` counts as
    false.  Repeated rows are scored, and counted, each time.  Other columns
    of ``docs`` are neither read nor returned.  Without training rows every
    count is zero and all scores are those of an empty vocabulary.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("deleted", F.col("training") & (F.pmod(F.xxhash64("id"), F.lit(DELETED_PART)) == 0))
    blocked, blocks = in_blocks(rows)
    totals = shared_totals(blocked, blocks, _count)
    schema = _STATS.format(id=rows.schema["id"].dataType.simpleString())
    stats = written(blocked.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_look_up, schema),
                    "language-model")
    tokens, vocabulary = stats.agg(F.sum("own_tokens"), F.sum("own_words")).first()
    tokens, vocabulary = tokens or 0, round(vocabulary or 0)
    denominator = tokens + 0.5 * (vocabulary + 1)
    held = (stats.where(F.size("held_codes") > 0)
            .select(F.explode(F.arrays_zip("held_codes", "held_counts")).alias("x"))
            .groupBy("x.held_codes").agg(F.sum("x.held_counts").alias("n")).toPandas())
    share = np.repeat(mixture_shares(held["held_codes"].to_numpy(np.int64), held["n"].to_numpy(float), denominator),
                      RATIOS)
    gains = np.log10(share * _ratios(denominator) + 1 - share)

    @F.pandas_udf("double")
    def gain(codes: pd.Series) -> pd.Series:
        return codes.map(lambda x: gains[np.frombuffer(x, np.uint16)].sum())

    base = F.col("log_counts") - F.col("n_tokens") * F.lit(float(np.log10(denominator)))
    return stats.select(F.col("id").alias(id_column), "training", "n_tokens", "n_known",
                        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                        (base + gain("codes")).alias("score"))


def score_documents(spark, data_dir: str) -> DataFrame:
    """Score all documents; a fixed fifth of them, chosen by id, is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
