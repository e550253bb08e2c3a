"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A document's count enters the totals with +1, leaves them with -1, and a revised
count does both.  Sums of signed rows don't depend on their order, so batches
may be committed in any order, and only the changed documents are read.

Every commit writes its batch's sums to a new folder, which readers use once it
is complete.  Of a batch that was committed several times the newest commit
counts, so a reader sees the sums from before or after a repetition, and never
a mixture.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.config import run_dir
from riskweave.llm.tokens import Encoder, read_vocabulary
from riskweave.sources.tables import read_table
from riskweave.streaming.tables import committed_batches, is_folder

GROUPS = ["source", "lang", "tokenizer_version"]
SUMS = "source string, lang string, tokenizer_version string, documents long, tokens long, batch string, version long"


def count_tokens(docs: DataFrame, vocabulary: bytes, version: str, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokens of every document: ``id_column``, source, lang, tokenizer_version, tokens.

    A null or empty text has 0 tokens.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            tokens = pa.array([len(ids) for ids in encoder.encode(batch["text"])], pa.int64())
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("id", "source", "lang")} | {"tokens": tokens})

    counted = (docs.select(F.col(id_column).alias("id"), "source", "lang", F.col(text).alias("text"))
               .mapInArrow(count, f"id {kind}, source string, lang string, tokens long"))
    return counted.select(F.col("id").alias(id_column), "source", "lang", F.lit(version).alias("tokenizer_version"), "tokens")


def signed_changes(before: DataFrame | None, after: DataFrame | None, id_column: str = "doc_id") -> DataFrame:
    """Signed rows that turn the counts ``before`` into those ``after``.

    Pass only the documents that a batch touches: inserts have no row before,
    deletes none after, and revised counts one in each.  What is equal on both
    sides, repeated rows included, cancels out.  Without either side there are no changes.
    """
    sides = [side.select(id_column, *GROUPS, "tokens", F.lit(sign).alias("sign"))
             for side, sign in ((before, -1), (after, 1)) if side is not None]
    if not sides:
        return SparkSession.active().createDataFrame(
            [], f"`{id_column}` long, source string, lang string, tokenizer_version string, tokens long, sign int")
    if len(sides) == 1:
        return sides[0]
    return (sides[0].union(sides[1]).groupBy(id_column, *GROUPS, "tokens").agg(F.sum("sign").alias("sign"))
            .where("sign <> 0"))


def commit(changes: DataFrame, path: str, batch: str, merge_every: int = 50) -> None:
    """Add a batch's signed rows to the totals below ``path``.

    A batch that runs again, as after a failure, replaces its own sums and so
    counts once, also where it has no rows any more.  One writer commits at a
    time; readers may come at any time.  Every ``merge_every`` commits, the sums
    of all batches are written to one table, so that readers open few files.
    """
    spark = changes.sparkSession
    version = max(committed_batches(spark, path, "commit"), default=-1) + 1
    while is_folder(spark, f"{path}/commit={version}"):  # left unfinished by a run that failed
        version += 1
    sums = (changes.groupBy(*GROUPS)
            .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
            .withColumns({"batch": F.lit(batch), "version": F.lit(version).cast("long")}))
    present = spark.createDataFrame([(None, None, None, 0, 0, batch, version)], SUMS)  # names the batch even if it is empty
    sums.unionByName(present).coalesce(1).write.parquet(f"{path}/commit={version}")
    if (version + 1) % merge_every == 0:
        batch_sums(spark, path).coalesce(1).write.parquet(f"{path}/merged={version}")


def batch_sums(spark: SparkSession, path: str) -> DataFrame:
    """The sums that count of every batch: those of its newest complete commit."""
    merged = committed_batches(spark, path, "merged")[-1:]
    folders = [f"{path}/merged={v}" for v in merged]
    folders += [f"{path}/commit={v}" for v in committed_batches(spark, path, "commit") if not merged or v > merged[0]]
    if not folders:
        return spark.createDataFrame([], SUMS)
    newest = F.max("version").over(Window.partitionBy("batch"))
    return spark.read.schema(SUMS).parquet(*folders).withColumn("newest", newest).where("version = newest").drop("newest")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer version that has any; none before the first commit."""
    return (batch_sums(spark, path).groupBy(*GROUPS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0"))


def document_token_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Insert all documents into the totals as one batch, and return these."""
    path = out_dir or run_dir(spark, "token-totals")
    counts = count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir), "byte_bpe_50k")
    commit(signed_changes(None, counts), path, "documents")
    return totals(spark, path)
