"""Group near-duplicate embeddings: random-hyperplane hashing, then exact cosines.

The signs of a vector's products with random hyperplanes give it a bucket in each
of several tables.  Similar vectors share one in some table with a probability
that the numbers of signs and tables set.  Within a bucket all cosines are
computed exactly, in blocks, however full it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.blocks import written
from riskweave.llm.components import connected_components
from riskweave.sources.tables import read_table

BLOCK = 4000  # vectors of one bucket in a block
CELLS = 1 << 20  # cosines that a task holds at a time
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])
ROWS = 20_000  # slots that one group handles at a time


def tables_needed(vectors: int, cosine: float, missed: float) -> tuple[int, int]:
    """Signs for buckets of a few vectors, and tables so that a pair at ``cosine`` is missed that rarely."""
    signs = max(4, math.ceil(math.log2(max(vectors, 1))) - 2)
    same = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(missed) / math.log(1 - same))


def _units(vectors: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """Vectors of one length, held as the bytes of their numbers, scaled to length 1 in double precision."""
    x = np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(len(vectors), -1).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _signatures(signs: int, tables: int, kind: str):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            numbers, sizes = batch["vector"].flatten().to_numpy().astype(kind, copy=False), pc.list_value_length(batch["vector"]).to_numpy()
            ends = np.cumsum(sizes)
            vectors = pa.array([numbers[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())
            codes = np.zeros((len(batch), tables), np.int64)
            for n in np.unique(sizes):
                if n not in planes:
                    planes[n] = np.random.default_rng(int(n)).standard_normal((n, signs * tables))
                rows = np.flatnonzero(sizes == n)
                bits = _units(vectors.take(pa.array(rows)), kind) @ planes[n] > 0
                codes[rows] = bits.reshape(-1, tables, signs) @ (1 << np.arange(signs))
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "label": batch["label"], "copies": batch["copies"], "vector": vectors,
                "codes": pa.array(codes.tolist(), pa.list_(pa.int64()))})

    return sign


def smallest_connected(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest of ``ids`` that it can reach, its own included."""
    root, seen = ids.copy(), ~linked.any(axis=1)
    for k in np.argsort(ids):
        front = [] if seen[k] else [k]
        while len(front):
            seen[front], root[front] = True, ids[k]
            front = np.flatnonzero(linked[front].any(axis=0) & ~seen)
    return root


def _links(cosine: float, kind: str):
    """Links found in each bucket of a group, counted once over all tables."""

    def find(rows: pa.Table) -> pa.Table:
        size = pc.binary_length(rows["vector"])  # a bucket holds vectors of one length
        found = [found_in(rows.filter(pc.equal(size, n))) for n in pc.unique(size)]
        return pa.concat_tables([pa.table({"a": [], "b": [], "links": []}, LINKS), *found])

    def found_in(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("bucket", "ascending"), ("one", "ascending"), ("other", "ascending")])
        bucket, one, other, part = (rows[c].to_numpy() for c in ("bucket", "one", "other", "part"))
        ids, copies, table = (rows[c].to_numpy() for c in ("id", "copies", "table"))
        units = _units(rows["vector"], kind)
        codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        edges = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(one) != 0) | (np.diff(other) != 0)) + 1
        out = [], [], []
        for a, b in zip(np.append(0, edges), np.append(edges, len(ids))):
            if b - a < 2:
                continue
            linked, links = np.zeros((b - a, b - a), bool), np.zeros(b - a, np.int64)
            step = max(CELLS // (b - a), 1)
            for c in range(a, b, step):
                d = min(c + step, b)
                near = units[c:d] @ units[a:b].T >= cosine
                if one[a] != other[a]:
                    near &= part[c:d, None] != part[None, a:b]
                near[np.arange(d - c), np.arange(c - a, d - a)] = False
                linked[c - a:d - a] = near
                i, j = np.nonzero(near)
                for t in range(table[a]):  # pairs that an earlier table has are counted there
                    new = codes[c + i, t] != codes[a + j, t]
                    i, j = i[new], j[new]
                links[c - a:d - a] = np.bincount(i, copies[a + j], d - c)
            own = np.flatnonzero(linked.any(axis=1))
            if len(own):
                linked |= linked.T  # products of a pair may round differently in different blocks
                out[0].append(ids[a + own])
                out[1].append(smallest_connected(linked, ids[a:b])[own])
                out[2].append(links[own])
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *x]) for name, x in zip(LINKS.names, out)}, LINKS)

    return find


def embedding_components(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                         cosine: float = 0.98, missed: float = 1e-4) -> DataFrame:
    """Groups of vectors of equal label that links of at least ``cosine`` connect.

    A pair right at ``cosine`` is overlooked with probability ``missed``, more
    similar ones more rarely, equal vectors never; no pair below it is linked.
    Returns ``id_column``, n_links (other vectors linked directly), component_id
    (smallest id reachable) and kept (whether that is the vector itself).  Ids
    are distinct integers.  Vectors that are null, empty or zero, or hold null
    or non-finite numbers, link with nothing, nor do those with a null label or
    another length.
    """
    every = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = every.where(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull())
    digest = ["label", F.xxhash64("vector").alias("d1"), F.xxhash64(F.lit(1), "vector").alias("d2")]
    same = usable.select("id", *digest)
    classes = same.groupBy("label", "d1", "d2").agg(F.min("id").alias("b"), F.count("*").alias("copies"))
    copies = written(same.join(classes, ["label", "d1", "d2"]).select(F.col("id").alias("a"), "b", "copies"), "vector-copies")

    heads = usable.join(copies.where("a = b").select(F.col("a").alias("id"), "copies"), "id")
    kind = "f4" if "array<float>" in dict(every.dtypes)["vector"] else "f8"
    signs, tables = tables_needed(copies.where("a = b").count(), cosine, missed)
    signed = written(heads.withColumn("label", F.xxhash64("label", F.size("vector"))).select("id", "label", "copies", "vector")
                     .mapInArrow(_signatures(signs, tables, kind), "id long, label long, copies long, vector binary, codes array<long>"),
                     "vector-signs")
    slots = (signed.select("id", "label", F.posexplode("codes").alias("table", "code"))
             .select("id", "table", F.xxhash64("label", "table", "code").alias("bucket")))
    full = slots.groupBy("bucket").count().where("count > 1")
    slots = written(slots.join(full, "bucket")
                    .withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int"))
                    .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")), "vector-slots")
    # Each two blocks of a bucket meet once.
    met = (slots.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("id", "table", "bucket", "part", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other")))
    groups = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), slots.count() // ROWS)
    found = written(met.join(signed.select("id", "copies", "vector", "codes"), "id")
                    .groupBy(F.pmod(F.xxhash64("bucket", "one", "other"), F.lit(groups)))
                    .applyInArrow(_links(cosine, kind), "a long, b long, links long"), "vector-links")

    components = connected_components(found.select("a", "b").union(copies.select("a", "b")))
    links = found.groupBy(F.col("a").alias("b")).agg(F.sum("links").alias("links"))
    counted = copies.join(links, "b", "left").select(
        F.col("a").alias("id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component", "id")
    return (every.select("id").join(counted, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def document_embeddings(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))
