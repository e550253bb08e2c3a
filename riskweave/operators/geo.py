"""Map codes for index rows from a country-name dictionary.

The lookup is exact (case, spaces and accents matter) and happens after
aggregation, so alias names keep their own rows.  The dictionary is a
dimension of a few hundred names; Spark broadcasts it while its size in bytes
allows that, and joins with a shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.schema import INDEX_COLUMNS, MAP_COLUMNS

def with_iso_codes(view: DataFrame, codes: DataFrame) -> DataFrame:
    """All index columns plus ``iso_alpha``: the dictionary code, else the country name."""
    dim = codes.select(F.col("country").alias("_name"), F.col("iso_alpha").alias("_code"))
    joined = view.join(dim, view["country"] == dim["_name"], "left")
    return joined.select(*[view[c] for c in INDEX_COLUMNS],
                         F.coalesce(F.col("_code"), view["country"]).alias("iso_alpha"))


def mark_mapped(view: DataFrame, codes: DataFrame) -> DataFrame:
    """Index rows with a boolean ``mapped``: whether the dictionary knows the name."""
    dim = codes.select(F.col("country").alias("_name")).distinct()
    joined = view.join(dim, view["country"] == dim["_name"], "left")
    return joined.select(*[view[c] for c in view.columns], F.col("_name").isNotNull().alias("mapped"))


def unmapped_countries(view: DataFrame, codes: DataFrame) -> DataFrame:
    """Countries of the view with no exact dictionary entry, in code-point order."""
    dim = codes.select(F.col("country").alias("_name"))
    return (view.join(dim, view["country"] == dim["_name"], "left_anti")
                .select("country").orderBy("country"))


def map_dataset(view: DataFrame, codes: DataFrame) -> DataFrame:
    """Choropleth input: map code, country, score, band and casualty figures."""
    return with_iso_codes(view, codes).select(*MAP_COLUMNS)


def map_coverage(view: DataFrame, codes: DataFrame) -> DataFrame:
    """Mapped, unmapped and all countries of a view."""
    m = mark_mapped(view, codes)
    return m.agg(
        F.sum(F.col("mapped").cast("bigint")).alias("mapped"),
        F.sum((~F.col("mapped")).cast("bigint")).alias("unmapped"),
        F.count(F.lit(1)).alias("countries"),
    ).select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("mapped", "unmapped", "countries")])
