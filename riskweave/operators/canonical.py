"""Canonical incident rows: the eleven columns the safety index counts.

Labels and counts are derived from cleaned rows the way a header-CSV round
trip leaves them: surrounding whitespace is stripped and empty text is
missing.  Only rows with a known country and a positive year are valid.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.parse import digits_int, label_or_unknown, row_digest, strip_ws
from riskweave.operators.cleaning import DIGEST, cleaned_rows
from riskweave.schema import DIGIT_COUNT_COLUMNS, UNKNOWN


def parse_counts(raw: DataFrame, cols: Iterable[str] = DIGIT_COUNT_COLUMNS) -> DataFrame:
    """Digits-only parse of raw text: plain digits (one trailing line break allowed) or 0."""
    return raw.select("eventid", *[digits_int(c).alias(c) for c in cols])


def _non_negative(c: str) -> Column:
    return F.when(F.col(c) >= 0, F.col(c)).otherwise(F.lit(0))


def damage_flag(c: str) -> Column:
    """1 when the parsed property code is 1, else 0 (null and -9 included)."""
    return F.when(F.col(c) == 1, F.lit(1)).otherwise(F.lit(0))


def canonical_columns() -> dict[str, Column]:
    """The eleven canonical columns as expressions over a cleaned row."""
    return {
        "country": label_or_unknown("country_txt"),
        "year": digits_int("iyear", strip=True),
        "nkill": _non_negative("nkill"),
        "nwound": _non_negative("nwound"),
        "success": digits_int("success", strip=True),
        "suicide": digits_int("suicide", strip=True),
        "attackType": label_or_unknown("attacktype1_txt"),
        "targetType": label_or_unknown("targtype1_txt"),
        "weaponType": label_or_unknown("weaptype1_txt"),
        "region": label_or_unknown("region_txt"),
        "propertyDamage": damage_flag("property"),
    }


def casualty_count() -> Column:
    """Killed and wounded of one row as BIGINT: two INT counts may exceed INT together."""
    return F.col("nkill").cast("bigint") + F.col("nwound")


def is_valid() -> Column:
    """A row counts when its country is known (case-sensitive) and its year positive."""
    return (F.col("country") != UNKNOWN) & (F.col("year") > 0)


def canonical_incidents(cleaned: DataFrame) -> DataFrame:
    """Project cleaned rows onto the eleven canonical columns (no filter)."""
    return cleaned.select(*[e.alias(n) for n, e in canonical_columns().items()])


def distinct_valid_rows(raw: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Canonical columns (plus ``extra``) of the distinct cleaned rows that are valid.

    The validity filter is a function of the row, so it runs before the
    distinct and shrinks the shuffle.  The distinct groups by the projected
    columns plus a fingerprint of the whole cleaned row (the projection is a
    function of the row, so this is a distinct on the row): a hash aggregate
    with map-side partial aggregation, and free text never crosses the network.
    """
    rows = cleaned_rows(raw)
    cols = {**canonical_columns(), **(extra or {})}
    projected = rows.select(*[e.alias(n) for n, e in cols.items()], row_digest(rows).alias(DIGEST))
    return projected.filter(is_valid()).dropDuplicates().drop(DIGEST)


def latest_valid(raw: DataFrame, columns: Mapping[str, Column], also: Column | None = None) -> DataFrame:
    """Per eventid, ``columns`` of the valid row received last; ties go to the largest of them, in their order.

    ``columns`` are expressions over a cleaned row, and rows where the condition
    ``also`` on them fails are left out before.  A maximum ignores repeats, so no
    distinct is needed, and each task sends one row per id.
    """
    canonical = canonical_columns()
    rows = cleaned_rows(raw).select("eventid", "received_at", *[
        e.alias(n) for n, e in {"country": canonical["country"], "year": canonical["year"], **columns}.items()])
    rows = rows.where(is_valid() if also is None else is_valid() & also)
    return (rows.groupBy("eventid").agg(F.max(F.struct("received_at", *columns)).alias("_row"))
            .select("eventid", *[F.col(f"_row.{c}").alias(c) for c in columns]))


def valid_incidents(raw: DataFrame) -> DataFrame:
    """The canonical rows the safety index counts, one per distinct cleaned row."""
    return distinct_valid_rows(raw)
