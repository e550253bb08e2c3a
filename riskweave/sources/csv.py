"""CSV sources and sinks of the cleaning job, the index job and the dashboard.

Writers keep values byte-exact: quotes are escaped by doubling, surrounding
whitespace is kept, timestamps carry microseconds and an empty string stays
distinct from null.  Readers take an explicit schema, so nothing is inferred
and no extra pass over the data is spent on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from riskweave.operators.cleaning import strip_headers
from riskweave.operators.scoring import rank_order, top_k
from riskweave.schema import INDEX_SCHEMA, RAW_TIMESTAMP_COLUMNS
from riskweave.sources.records import read_records

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A quoted empty field reads as this marker and is then turned back into ''.
_EMPTY_MARKER = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "emptyValue": _EMPTY_MARKER,
}


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_incidents(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                   infer: bool = False, **options) -> DataFrame:
    """Read a header CSV of raw incidents.

    Without a schema every column is a string: inference costs an extra pass
    and one decimal value would turn a whole count column into doubles, which
    the parsers then reject.  ``infer=True`` opts into it anyway.
    """
    reader = spark.read.options(**{"header": "true", "inferSchema": str(infer).lower(), **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_raw_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Read a standard header CSV of raw incidents, its columns in any order.

    Every column is text but the two timestamps; a timestamp that can't be
    read is null.  Empty fields are null.  Quoted fields may hold line breaks,
    and one large file is still read by several tasks.  Names in the header may
    have blanks around them.
    """
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    schema = T.StructType([T.StructField(name.removeprefix("\ufeff"), T.StringType()) for name in header])
    record = F.regexp_replace("record", "\r\\z", "")
    options = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "multiLine", "encoding")} | {"emptyValue": ""}
    rows = strip_headers(read_records(spark, path).where(record != "")
                         .select(F.from_csv(record, F.lit(schema.toDDL()), options).alias("row")).select("row.*"))
    return rows.select(*[
        F.col(f"`{c}`").try_cast("timestamp").alias(c) if c in RAW_TIMESTAMP_COLUMNS
        else F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def read_cleaned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every top-level part file of a cleaned-incidents folder as one table."""
    if schema is None:
        return _restore_empty(spark.read.options(**READ_OPTIONS).csv(f"{path.rstrip('/')}/*.csv"))
    return read_csv_folder(spark, path, schema)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write a header CSV folder, replacing earlier output; a file that may hold line breaks is read by one task."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the top-level ``*.csv`` part files of a folder written by :func:`write_csv`.

    Marker files (``_SUCCESS``), hidden files and nested folders are skipped.
    Raises ``FileNotFoundError`` when the folder holds no data file.
    """
    try:
        df = spark.read.options(**READ_OPTIONS).schema(schema).csv(f"{path.rstrip('/')}/*.csv")
    except AnalysisException as exc:
        raise FileNotFoundError(f"no CSV data file in {path}") from exc
    return _restore_empty(df)


def write_cleaned(cleaned: DataFrame, path: str) -> None:
    """Write cleaned incidents as a multi-part header CSV folder."""
    write_csv(cleaned, path)


def write_index(index: DataFrame, path: str) -> None:
    """Write the ranked index as one header CSV file (country-sized, so one task)."""
    write_csv(index.coalesce(1).sortWithinPartitions(*rank_order()), path)


def write_top_k(index: DataFrame, path: str, k: int = 15) -> str:
    """Write the k safest countries as one CSV file in ``{path}/top{k}``.

    Must follow :func:`write_index`, whose overwrite would delete the subfolder.
    """
    out = f"{path.rstrip('/')}/top{k}"
    write_csv(top_k(index, k).coalesce(1), out)
    return out


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved index folder with the 12-column schema.

    Every top-level data file is read; nested folders such as ``top15`` and
    marker files are not.  An empty folder is an error.
    """
    return read_csv_folder(spark, path, INDEX_SCHEMA)


def export_view(view: DataFrame, path: str) -> None:
    """Export a dashboard view: 12 columns, header, quotes doubled, no row number."""
    write_csv(view, path)
