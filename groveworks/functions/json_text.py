"""Strict parsing of numeric JSON fields with a single `from_json` call.

`from_json` alone is too permissive for validation: it ignores content after the first value, and
cannot distinguish `"1.5"` from `1.5` or an explicit null from a missing field. Three text rewrites
address this without changing whether the JSON is valid:

* A space is inserted after every double quote, so all keys and strings in the input start with a
  space and numbers never do.
* `null` is replaced with `true`, which is also non-numeric but is reported as present.
* The input is wrapped in an array, followed by a sentinel whose key has no leading space and so
  cannot be forged. The sentinel is the second element only if the input is exactly one value.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from groveworks.functions.numbers import as_column

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Valid JSON can exceed Spark's default limits on nesting depth and number length.
    "maxNestingDepth": "1000000",
    "maxNumLen": "1000000",
    "columnNameOfCorruptRecord": "error",
}

# The parser rejects longer field names, and Spark has no option to raise the limit.
_MAX_NAME_BYTES = 49_000
_STRING_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'


def parse_object(text: Column | str, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields for use with `is_single_object` and `field_token`."""
    text = _truncate_long_strings(
        as_column(text), max(map(len, field_names), default=0) + 1
    )
    padded = F.replace(text, F.lit('"'), F.lit('" '))
    nulls_replaced = F.replace(padded, F.lit("null"), F.lit("true"))
    wrapped = F.concat(F.lit('{"items":['), nulls_replaced, F.lit(',{"end":0}]}'))
    item_fields = [*(f" {name}" for name in field_names), "end"]
    item = StructType([StructField(name, StringType()) for name in item_fields])
    schema = StructType(
        [StructField("items", ArrayType(item)), StructField("error", StringType())]
    )
    return F.from_json(wrapped, schema, _STRICT)


def is_single_object(parsed: Column) -> Column:
    """Check whether the input was exactly one valid JSON object. Never returns null."""
    return parsed["error"].isNull() & F.get(parsed["items"], 1)["end"].isNotNull()


def field_token(parsed: Column, name: str) -> Column:
    """Return the last value of a top-level field as a string; null only if the field is missing."""
    return F.get(parsed["items"], 0)[f" {name}"]


def token_to_number(token: Column) -> Column:
    """Cast a `field_token` to double if it is an unquoted number; otherwise return null."""
    return F.when(F.substring(token, 1, 1).between("-", "9"), token.try_cast("double"))


def json_literal(value: object, data_type: str) -> Column:
    """Build a literal of any size via JSON, avoiding the per-element JVM calls of `lit`."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _truncate_long_strings(text: Column, max_chars: int) -> Column:
    """Truncate strings in oversized JSON text to `max_chars`, preserving any invalid content."""
    pattern = f'("{_STRING_CHARACTER}{{0,{max_chars}}}+){_STRING_CHARACTER}*+("?)'
    truncated = F.regexp_replace(text, pattern, "$1$2")
    return F.when(F.octet_length(text) > _MAX_NAME_BYTES, truncated).otherwise(text)
