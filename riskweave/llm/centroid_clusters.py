"""Cluster vectors of small integers around centroids, with exact distances from lookup tables.

Components are few distinct integers, so squared differences are tabulated: for each
dimension, every integer that occurs there and every centroid.  A vector's distances
are then sums of table rows, without a multiplication for each vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.blocks import written
from riskweave.sources.tables import read_table


def integer_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", size: int = 64,
                    scale: int = 64) -> DataFrame:
    """Columns id and values: floor(scale * x) for each component x.

    Vectors of another size, and those that are null or hold null or non-finite
    components, are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where((F.size(vector) == size) & finite).select(
        F.col(id_column).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("values"))


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid by squared distance, ties to the first, and that distance."""
    total = np.zeros((len(values), len(centroids)), np.int64)
    for column, centers in zip(values.T, centroids.T):
        occurring, place = np.unique(column, return_inverse=True)
        table = (occurring[:, None] - centers) ** 2
        total += table[place]
    best = total.argmin(axis=1)
    return best, total[np.arange(len(values)), best]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["values"].flatten().to_numpy().reshape(len(batch), -1)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            values = _matrix(batch)
            best = nearest(values, centroids)[0]
            np.add.at(sums, best, values)
            counts += np.bincount(best, minlength=len(centroids))
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(centroids)), pa.int32()), "n": counts,
                                          "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    sums = [F.sum(F.get("sums", F.lit(i))) for i in range(centroids.shape[1])]
    found = (rows.mapInArrow(add, "cluster int, n long, sums array<long>").groupBy("cluster")
             .agg(F.sum("n").alias("n"), F.array(*sums).alias("sums")).where("n > 0").collect())  # a row for each centroid
    centroids = centroids.copy()
    for r in found:
        centroids[r["cluster"]] = [x // r["n"] for x in r["sums"]]
    return centroids


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign integer vectors (id, values) to centroids that move ``rounds`` times.

    The first centroids are the vectors whose ids have the smallest hashes with
    ``seed``.  Returns id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all) and
    centroid_sha256 (of the centroid's components, joined by commas).  With
    fewer vectors than ``clusters`` each is a centroid, and without vectors the
    result is empty.  Rows that repeat an id are vectors of their own.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where(F.col("id").isNotNull()).orderBy(key, "values").limit(clusters).collect()
    schema = f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"
    centroids = np.array([r["values"] for r in first], np.int64)
    for _ in range(rounds if first else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest(_matrix(batch), centroids)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "cluster": best.astype(np.int32), "distance": distance})

    assigned = written((rows if first else rows.limit(0)).mapInArrow(assign, schema), "vector-clusters")
    names = [(i, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for i, x in enumerate(centroids.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance")).first()[0] or 0
    about = inertia.join(rows.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster")
    return (assigned.join(F.broadcast(about), "cluster")  # a row for each centroid
            .select("id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"))


def embedding_clusters(spark, data_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings."""
    return cluster_vectors(integer_vectors(read_table(spark, data_dir, "embeddings"))).withColumnRenamed("id", "vec_id")
