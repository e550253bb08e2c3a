"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read again before the next one.  All but the last return the columns
of ``docs``, further ones included, whatever their names.  A null or empty text has
no language and goes in the first stage; the others would keep it.  Of an empty
table each stage makes an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.blocks import written
from riskweave.llm.decontamination import leaked_items
from riskweave.llm.language_id import UNKNOWN, language_of, learn
from riskweave.llm.line_dedup import drop_repeated_runs
from riskweave.llm.ngram_join import ngram_components
from riskweave.llm.packing import pack_texts
from riskweave.llm.tokens import read_vocabulary
from riskweave.llm.words import unused_name
from riskweave.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null and empty texts, and those without a letter.

    A missing language is filled in with the one identified.
    """
    found = unused_name(docs, "found")
    return (docs.withColumn(found, language_of(learn(docs))).where(F.col(found)["lang"] != UNKNOWN)
            .withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).select(*docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of passages of 50 words or more, and documents of which nothing is left."""
    removed = unused_name(docs, "removed")
    left = drop_repeated_runs(docs, removed=removed).where((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id.

    Rows that repeat an id stay or go together; rows without one stay.
    """
    others = ngram_components(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    leaks = leaked_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2,048; each piece has its ids, to train on."""
    return pack_texts(docs, read_vocabulary(), keep_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
