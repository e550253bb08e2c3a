"""Column-expression helpers: parsing, trimming, labels and row digests."""

from riskweave.functions.parse import (
    digits_int,
    label_or_unknown,
    lenient_int,
    row_digest,
    space_trim,
    strip_ws,
)

__all__ = [
    "digits_int", "label_or_unknown", "lenient_int", "row_digest",
    "space_trim", "strip_ws",
]
