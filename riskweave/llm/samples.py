"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` distinct rows of each value of ``label``, all of them where there are fewer.

    The column ``share`` is added: the part of the label's distinct rows that is
    taken.  Rows are chosen by a hash of all their columns, so the same table
    gives the same sample, and repeated rows count once.  Null labels are left out.
    """
    columns = rows.columns
    rows = rows.where(F.col(label).isNotNull()).withColumn("_hash", F.xxhash64(*columns))
    # Hashes stand for the rows while these are counted, so only the texts of the sample are moved.
    share = (rows.select(F.col(label).alias("_label"), "_hash").distinct().groupBy("_label").count()
             .select("_label", F.least(F.lit(1.0), F.lit(float(per_class)) / F.col("count")).alias("share")))
    chance = F.pmod("_hash", F.lit(1 << 30)) / (1 << 30)
    return (rows.join(F.broadcast(share), rows[label] == share["_label"]).where(chance < F.col("share"))
            .select(*columns, "share").distinct())
