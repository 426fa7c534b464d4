"""Strict RFC 4180 parsing of single-line CSV records.

Spark's CSV reader silently repairs malformed quoting and requires the same column order in all
files, so it is unsuitable for ingestion that must report errors per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groveworks.functions.numbers import as_column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_WELL_QUOTED_LINE = rf"\A(?>{_FIELD})(?:,(?>{_FIELD}))*+\z"
_FIELD_CONTENT = r',"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+'
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_BIGINT = r"\A *+[+-]?+[0-9]{1,18}+ *+\z"


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one trailing carriage return, if present."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column | str) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null for malformed quoting.

    Embedded quotes stay escaped (doubled), which only affects string fields; see `field_text`.
    """
    line = as_column(line)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_CONTENT))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), fields
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def is_decimal(text: Column | str) -> Column:
    """Check for a decimal number with optional sign and exponent, ignoring surrounding spaces."""
    return as_column(text).rlike(_DECIMAL)


def is_bigint(text: Column | str) -> Column:
    """Check for an integer of up to 18 digits (safe as a bigint), ignoring surrounding spaces."""
    return as_column(text).rlike(_BIGINT)
