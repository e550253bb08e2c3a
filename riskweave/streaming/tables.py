"""Result tables written by streaming jobs, one folder per micro-batch.

``foreachBatch`` writes batch N to ``{path}/batch=N`` with overwrite, so a
batch replayed after a restart rewrites the same folder instead of adding
to it.  Spark's commit protocol writes ``_SUCCESS`` last, so a folder
without it is an interrupted write and readers ignore it.

* A *snapshot* folder holds the whole result (complete output mode); the
  current table is the newest committed batch.
* A *change log* folder holds only the keys that changed (update output
  mode, which emits a key's full current value); the current table is, per
  key, the row of the newest batch that touched it.  Every tenth batch also
  merges the log into one table, ``{path}/merged=N``, from which readers and
  the next merge start, so neither reads all batches ever written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's rows."""
    return f"{path.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as a table of several part files is."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def committed_batches(spark: SparkSession, path: str, kind: str = "batch") -> list[int]:
    """Batch ids of the ``kind=N`` folders under ``path`` whose write completed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{kind}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest committed snapshot, or an empty table of ``schema`` when none exists."""
    ids = committed_batches(spark, path)
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"no committed batch in {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(batch_path(path, ids[-1]))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows of every committed batch (for append-only outputs)."""
    ids = committed_batches(spark, path)
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"no committed batch in {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[batch_path(path, i) for i in ids])


def write_changes(df: DataFrame, path: str, batch_id: int, keys: Sequence[str], merge_every: int = 10) -> None:
    """Write one batch of changed rows; every ``merge_every`` batches, merge the log into one table."""
    write_batch(df, path, batch_id)
    if (batch_id + 1) % merge_every == 0:
        current = read_changes(df.sparkSession, path, keys, before=batch_id)
        current.write.mode("overwrite").parquet(f"{path.rstrip('/')}/merged={batch_id}")


def read_changes(spark: SparkSession, path: str, keys: Sequence[str], schema=None,
                 before: int | None = None) -> DataFrame:
    """Current rows of a change log: per key, the row of the newest batch.

    Reads the newest merged table (older than batch ``before``, if given) and the batches after it.
    One hash aggregate keyed by ``keys`` (partial aggregation map-side).
    """
    ids = committed_batches(spark, path)
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"no committed batch in {path}")
        return spark.createDataFrame([], schema)
    merged = [i for i in committed_batches(spark, path, "merged") if before is None or i < before][-1:]
    folders = [f"{path.rstrip('/')}/merged={i}" for i in merged]
    folders += [batch_path(path, i) for i in ids if not merged or i > merged[0]]
    log = spark.read.parquet(*folders).withColumn(
        "_batch", F.regexp_extract(F.input_file_name(), r".*/(?:batch|merged)=(\d+)/", 1).cast("bigint"))
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
