"""Scalar column expressions used by cleaning and scoring.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.schema import UNKNOWN

# Characters U+0000 to U+0020: the "surrounding whitespace" stripped before
# values are compared or parsed (tabs, line breaks, carriage returns, spaces).
CONTROL_WHITESPACE = "".join(chr(i) for i in range(0x21))

_DIGITS_WITH_LINE_BREAK = r"^([0-9]+)(?:\r\n|\n|\r)?\z"
_DIGITS = r"^([0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(_col(c), F.lit(CONTROL_WHITESPACE))


def lenient_int(c: str | Column) -> Column:
    """Lenient INT: optional sign and ASCII digits after stripping whitespace, else null.

    '7', ' 7 ', '+5', '-99' parse; '3.0', '1e2', '1,000', 'abc', '' and values
    outside the 32-bit range become null.
    """
    # After stripping, Spark's TRY cast accepts exactly an optional sign and
    # ASCII digits within range (no decimal point, exponent or separators),
    # which is the rule above, without a regular expression per value.
    # The cast also ignores a DEL character, which is neither sign nor digit.
    text = strip_ws(c)
    return F.when(~text.contains("\x7f"), text.try_cast(T.IntegerType()))


def digits_int(c: str | Column, strip: bool = False) -> Column:
    """Digits-only INT that never yields null: anything but plain digits is 0.

    Without ``strip`` a single trailing line break is tolerated and nothing
    else; with ``strip`` surrounding whitespace is removed first.  Values too
    large for INT also count as 0.
    """
    text = strip_ws(c) if strip else _col(c)
    pattern = _DIGITS if strip else _DIGITS_WITH_LINE_BREAK
    digits = F.regexp_extract(text, pattern, 1)
    return F.coalesce(digits.try_cast(T.IntegerType()), F.lit(0))


def label_or_unknown(c: str | Column) -> Column:
    """Strip surrounding whitespace; null or empty becomes 'Unknown'."""
    v = strip_ws(c)
    return F.when(v.isNull() | (v == ""), F.lit(UNKNOWN)).otherwise(v)


def row_digest(df, columns=None) -> Column:
    """128-bit fingerprint of the listed columns (all by default), nulls included.

    Two xxHash64 chains over the typed values and their null flags (one in
    column order, one in reverse) form the fingerprint; each value is hashed as a unit, so
    ('ab', 'c') and ('a', 'bc') differ.  A distinct on the fingerprint
    replaces a distinct on wide rows: a shuffle carries 16 bytes instead of
    long free-text values.  Two distinct rows share a fingerprint with
    probability about n^2 / 2^129 for n rows.
    """
    names = list(columns) if columns is not None else list(df.columns)
    if not names:
        return F.struct(F.lit(0).cast("bigint").alias("h1"), F.lit(0).cast("bigint").alias("h2"))
    cols = [F.col(f"`{n}`") for n in names]
    # Spark's hashes skip nulls, so each value's null flag is hashed too.
    flags = [c.isNull() for c in cols]
    return F.struct(F.xxhash64(F.lit(1), *flags, *cols).alias("h1"),
                    F.xxhash64(F.lit(2), *reversed(flags), *reversed(cols)).alias("h2"))
