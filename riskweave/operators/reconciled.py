"""The safety index over reconciled incidents: latest versions only, one row per real country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.config import materialize
from riskweave.functions.text import nfc_casefold_key
from riskweave.operators.canonical import canonical_columns, is_valid
from riskweave.operators.cleaning import cleaned_rows
from riskweave.operators.scoring import country_totals, ranked_index, score_totals
from riskweave.schema import INDEX_COLUMNS, TOTAL_COLUMNS

VERSION_ORDER = ("received_at", "year", "nkill", "nwound", "success", "suicide", "propertyDamage", "country")


def latest_valid_rows(raw: DataFrame) -> DataFrame:
    """Per incident id, the valid row received last; ties go to the largest values.

    A maximum ignores repeats, so no distinct is needed before it.
    """
    rows = cleaned_rows(raw).select("eventid", "received_at", *[
        e.alias(n) for n, e in canonical_columns().items() if n in VERSION_ORDER])
    return (rows.where(is_valid()).groupBy("eventid")
            .agg(F.max(F.struct(*VERSION_ORDER)).alias("row")).select("eventid", "row.*"))


def reconciled_safety_index(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Index in which case, padding, Unicode form or an alias never splits a country.

    Country texts are folded after the totals per text are known, so the
    comparison keys are computed for distinct names only.  A name that the
    ``codes`` dictionary lacks is its own country, under its folded form.
    """
    names = codes.withColumn("folded", nfc_casefold_key("country"))
    by_name = names.groupBy("folded").agg(F.min("iso_alpha").alias("iso_alpha"))
    labels = names.groupBy("iso_alpha").agg(F.min("country").alias("label"))
    texts = country_totals(latest_valid_rows(raw)).withColumn("folded", nfc_casefold_key("country"))
    totals = (texts.join(by_name, "folded", "left").join(labels, "iso_alpha", "left")
              .groupBy("iso_alpha", F.coalesce("label", "folded").alias("country"))
              .agg(F.count("*").alias("spellings"), *[F.sum(c).cast("bigint").alias(c) for c in TOTAL_COLUMNS]))
    totals = materialize(totals)
    scored = score_totals(totals).join(totals.select("country", "iso_alpha", "spellings"), "country")
    return ranked_index(scored).select("country", "iso_alpha", "spellings", *INDEX_COLUMNS[1:])
