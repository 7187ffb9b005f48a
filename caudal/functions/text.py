"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that the landed CSV files use for a missing value (the default
# missing-value markers of common CSV readers), in the order they are listed.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Java's (?U)\s is the Unicode White_Space property: tab, line breaks,
# no-break space, the en/em spaces, ideographic space and the rest.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
_INNER_WHITESPACE = r"(?U)\s+"


def null_if_na_token(col: Column) -> Column:
    """Null when the value is exactly one of NA_TOKENS, else the value unchanged."""
    return F.when(col.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(col)


def null_if_empty(col: Column) -> Column:
    """Null for the empty string, else the value unchanged."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def strip_unicode(col: Column) -> Column:
    """Remove surrounding Unicode white space (wider than ``trim``, which keeps tabs)."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def squeeze_whitespace(col: Column) -> Column:
    """Strip surrounding white space and reduce inner runs to one space."""
    return F.regexp_replace(strip_unicode(col), _INNER_WHITESPACE, " ")


def char_length(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col)
