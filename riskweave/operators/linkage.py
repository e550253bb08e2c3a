"""Find records of one incident under different ids, as merged collections hold them, and merge these.

Records are compared where they agree on a day, give or take one, and on where it
happened: the named place, or the coordinates to a tenth of a degree.  How much an
agreement counts depends on how rarely it comes by chance, which the frequencies of
values tell, and on how often records of one incident agree, which
expectation-maximisation learns from the compared pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.config import materialize
from riskweave.functions.parse import digits_int, label_or_unknown, strip_ws
from riskweave.operators.profiles import coordinate
from riskweave.schema import UNKNOWN

# What two records of one incident usually share; a missing value counts neither for nor against.
COMPARED = ("city", "provstate", "attacktype1", "targtype1", "weapsubtype1", "nwound", "nkill", "nperps", "target1", "gname",
            "property", "dbsource")
ROUNDS = 50


def _known(c: str) -> Column:
    """Text without surrounding blanks and case, or null where it says nothing."""
    text = F.lower(strip_ws(F.col(c).cast("string")))
    return F.when(~text.isin("", "-9", "-99", UNKNOWN.lower()), text)


def _keyed(records: DataFrame, id_column: str) -> DataFrame:
    """Each record's id, day number, place keys and hashed values.

    Texts are cleaned in a step of their own, since each is used several times.
    """
    year, month, day = (digits_int(F.col(c).cast("string"), strip=True) for c in ("iyear", "imonth", "iday"))
    known = records.select(
        F.col(id_column).alias("id"), (year.cast("long") * 372 + month * 31 + day).alias("day"),
        *[(F.round(coordinate(c, bound), 1) + 0.0).alias(c) for c, bound in (("latitude", 90.0), ("longitude", 180.0))],
        *[_known(c).alias(c) for c in COMPARED])

    def hashed(columns: tuple[str, ...], *first: Column) -> Column:
        return F.when(reduce(and_, [F.col(c).isNotNull() for c in columns]), F.xxhash64(*first, *columns))

    return known.select("id", "day", hashed(("provstate", "city")).alias("named"),
                        hashed(("latitude", "longitude"), F.lit(1)).alias("located"), *[hashed((c,)).alias(c) for c in COMPARED])


def _compared(keyed: DataFrame) -> DataFrame:
    """Pairs that agree on day and place: ids, and for each column whether they agree (null where one is missing)."""
    columns = ["located", *COMPARED]

    def pairs(key: str) -> DataFrame:
        a = keyed.where(F.col(key).isNotNull())
        b = a.withColumn("on", F.explode(F.array("day", F.col("day") - 1)))
        return (a.alias("a").join(b.alias("b"), (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a.day") == F.col("b.on")))
                .where((F.col("b.day") > F.col("a.day")) | (F.col("a.id") < F.col("b.id")))
                .where(F.col("a.id") != F.col("b.id"))
                .select(F.least("a.id", "b.id").alias("idA"), F.greatest("a.id", "b.id").alias("idB"),
                        *[(F.col(f"a.{c}") == F.col(f"b.{c}")).alias(c) for c in columns]))

    return pairs("named").union(pairs("located")).groupBy("idA", "idB").agg(*[F.max(c).alias(c) for c in columns])


def match_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, population: float) -> np.ndarray:
    """Probability of a match for each agreement pattern.

    ``patterns`` has 1 for agreement, 0 for disagreement and -1 where a value is
    missing; ``chance`` is how often two random records agree on each column, and
    ``population`` the number of pairs that could have been compared.
    """
    agree, differ = patterns == 1, patterns == 0
    often, share = np.full(patterns.shape[1], 0.9), 1 / np.sqrt(max(population, 1))
    for _ in range(ROUNDS):
        odds = (agree @ np.log(often / chance)) + (differ @ np.log((1 - often) / (1 - chance))) + np.log(share / (1 - share))
        match = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        due = counts * match
        often = np.clip((due @ agree + 0.9) / (due @ (agree | differ) + 1), 1e-3, 1 - 1e-3)
        share = np.clip(due.sum() / max(population, 1), 1e-15, 0.5)
    return match


def linked_records(records: DataFrame, id_column: str = "eventid", least: float = 0.5) -> DataFrame:
    """Pairs of records that probably describe one incident: ``{id}A`` before ``{id}B``, and probability.

    The ids and the arrival times take no part in the comparison.  Records
    without a day and a place are linked with nothing.
    """
    keyed = materialize(_keyed(records, id_column))
    columns = ["located", *COMPARED]
    compared = materialize(_compared(keyed))
    n = keyed.count()
    # How often two random records agree: the sum of squared shares of a column's values.
    values = keyed.select(F.posexplode(F.array(*columns)).alias("column", "value")).where("value is not null")
    shares = values.groupBy("column", "value").count().groupBy("column").agg(
        (F.sum(F.col("count").cast("double") ** 2) / F.sum("count") ** 2).alias("chance")).collect()
    chance = np.full(len(columns), 0.5)
    for r in shares:
        chance[r["column"]] = min(max(r["chance"], 1e-9), 1 - 1e-6)
    code = sum((F.coalesce(F.col(c).cast("long") + 1, F.lit(0)) * 3 ** i for i, c in enumerate(columns)), F.lit(0).cast("long"))
    coded = compared.select("idA", "idB", code.alias("code"))
    found = coded.groupBy("code").count().toPandas()  # one row for each pattern of agreement
    if found.empty:
        return records.sparkSession.createDataFrame([], f"{id_column}A string, {id_column}B string, probability double")
    codes = found["code"].to_numpy(np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(columns)) % 3 - 1
    match = match_weights(patterns, found["count"].to_numpy(float), chance, n * (n - 1) / 2)
    weights = records.sparkSession.createDataFrame(list(zip(codes.tolist(), match.tolist())), "code long, probability double")
    return (coded.join(weights.where(F.col("probability") >= least), "code")
            .select(F.col("idA").alias(f"{id_column}A"), F.col("idB").alias(f"{id_column}B"), "probability"))


def linked_groups(links: DataFrame, id_column: str = "eventid") -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``group``.

    Ids take the smallest group among their partners until none changes; one
    incident has few records, so this takes few rounds.
    """
    a, b = f"{id_column}A", f"{id_column}B"
    both = materialize(links.select(F.col(a).alias("id"), F.col(b).alias("other")).union(links.select(b, a)))
    groups = materialize(both.groupBy("id").agg(F.least("id", F.min("other")).alias("group")))
    while True:
        nearer = both.join(groups.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("group").alias("least"))
        moved = materialize(groups.join(nearer, "id").select("id", F.least("group", "least").alias("group"),
                                                             (F.col("least") < F.col("group")).alias("moved")))
        if moved.where("moved").isEmpty():
            return groups
        groups = moved.drop("moved")


def merged_records(records: DataFrame, links: DataFrame, id_column: str = "eventid") -> DataFrame:
    """The records with linked ones merged into one, under the smallest id of each group.

    Each column has the value of the first record, by id, that has any.
    """
    groups = linked_groups(links, id_column)
    grouped = records.join(groups.withColumnRenamed("id", id_column), id_column)
    others = [c for c in records.columns if c != id_column]
    filled = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(id_column))).alias(c) for c in others]
    merged = grouped.groupBy("group").agg(*filled).withColumnRenamed("group", id_column)
    alone = records.join(groups.select(F.col("id").alias(id_column)), id_column, "left_anti")
    return alone.unionByName(merged)
