"""Unicode text helpers that Spark has no built-in expression for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc_casefold_key(s: pd.Series) -> pd.Series:
    """Comparison key of a name: Unicode NFC, surrounding whitespace removed, lower-cased.

    Arrow-batched; applied only to distinct values, never per raw row.
    """
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())
