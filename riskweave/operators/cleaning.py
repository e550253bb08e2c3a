"""Cleaning of raw incident records.

The cleaning job trims every string value, parses ten count and code columns
leniently into INT, fills four of them with 0, keeps one row per distinct
whole row (nulls equal), then drops columns that hold no value and the
free-text columns.  The order matters: rows that differ only in free text are
distinct before that text is dropped, so both stay.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions.parse import lenient_int, row_digest, space_trim
from riskweave.schema import (
    FREE_TEXT_COLUMNS,
    INDEX_INPUT_COLUMNS,
    LENIENT_INT_COLUMNS,
    ZERO_FILL_COLUMNS,
)

DIGEST = "_rowDigest"
COPIES = "_copies"


def coerce_ints(df: DataFrame, cols: Iterable[str] = LENIENT_INT_COLUMNS) -> DataFrame:
    """Parse the listed columns leniently into INT; unparsable values become null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: lenient_int(c) for c in present})


def cleaned_rows(raw: DataFrame, lenient: Iterable[str] = LENIENT_INT_COLUMNS,
                 zero_fill: Iterable[str] = ZERO_FILL_COLUMNS) -> DataFrame:
    """Trim, parse and fill each raw row in one projection; repeats are still present.

    U+0020 spaces around every string value go; other types pass through.  The
    ``lenient`` columns are parsed as INT, with 0 for a null in ``zero_fill``.
    """
    lenient, zero_fill = set(lenient), set(zero_fill)
    out = []
    for f in raw.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in lenient:
            e = lenient_int(c)
            if f.name in zero_fill:
                e = F.coalesce(e, F.lit(0))
        elif isinstance(f.dataType, T.StringType):
            e = space_trim(c)
        else:
            e = c
        out.append(e.alias(f.name))
    return raw.select(*out)


def distinct_rows(rows: DataFrame, drop: Iterable[str] = (), copies: bool = False) -> DataFrame:
    """One row per distinct whole row, nulls comparing equal, without the columns ``drop``.

    Rows that differ only in dropped columns all stay.  Those columns enter the
    distinct as a fingerprint, so free text never crosses the network.  With
    ``copies``, the column ``COPIES`` tells how often each row occurs.
    """
    dropped = [c for c in rows.columns if c in set(drop)]
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in dropped]
    whole = [*kept, row_digest(rows, dropped).alias(DIGEST)]
    if copies:
        return rows.groupBy(*whole).agg(F.count(F.lit(1)).alias(COPIES)).drop(DIGEST)
    return rows.select(*whole).dropDuplicates().drop(DIGEST)


def non_null_counts(df: DataFrame, **totals: Column) -> DataFrame:
    """One row per column: non-null values, all rows and whether the column is empty.

    A single aggregation computes every count in one pass over the input.
    ``totals`` are further aggregates of that pass, repeated in every row.
    """
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{n}`")).alias(f"_c{i}") for i, n in enumerate(names)],
                 *[total.alias(name) for name, total in totals.items()])
    entries = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"_c{i}").alias("nonNull"))
        for i, n in enumerate(names)
    ])
    return (agg.select(F.col("_rows").alias("rows"), F.inline(entries), *totals)
               .select("column_name", "nonNull", "rows", (F.col("nonNull") == 0).alias("empty"), *totals))


def empty_columns(df: DataFrame) -> list[str]:
    """Names of columns with no non-null value (one aggregation; a tiny result)."""
    return [r["column_name"] for r in non_null_counts(df).filter("empty").collect()]


def clean_incidents(raw: DataFrame, drop: Iterable[str] = FREE_TEXT_COLUMNS,
                    keep: Iterable[str] = INDEX_INPUT_COLUMNS,
                    empty: Iterable[str] | None = None, copies: bool = False) -> DataFrame:
    """Raw incident rows to distinct cleaned rows without empty or free-text columns.

    ``empty`` lists the columns known to be empty; when omitted it is computed
    with one aggregation over the cleaned rows (deduplication cannot change
    whether a column is empty, so it runs before the distinct).  Columns in
    ``keep`` are never dropped as empty because the index reads them.  ``copies``
    is passed on to :func:`distinct_rows`.
    """
    rows = cleaned_rows(raw)
    if empty is None:
        empty = empty_columns(rows)
    return distinct_rows(rows, set(drop) | (set(empty) - set(keep)), copies)


def cleaning_audit(spark, raw_rows: int, raw_columns: int, cleaned_rows_: int) -> DataFrame:
    """One-row report of rows and columns before cleaning and rows after."""
    return spark.createDataFrame(
        [(raw_rows, raw_columns, cleaned_rows_)],
        "rawRows bigint, rawColumns int, cleanedRows bigint")


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names."""
    return df.toDF(*[c.strip() for c in df.columns])
