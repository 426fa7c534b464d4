"""Parsing of request bodies and CSV lines matches Python's standard library parsers.

All inputs are synthetic, and many are deliberately malformed.
"""

import csv
import io
import json
import math
import random

from pyspark.sql import functions as F

from groveworks.datasets import IRIS
from groveworks.functions import csv_text
from groveworks.sources.literal import create_literal_df
from tests.awkward_tables import body
from tests.comparing import assert_rows_equal

VALID_BODY = body(5.1, 3, -1.5e-3, 0)
EDGE_CASE_BODIES = [
    VALID_BODY,
    body(1, 2, 3, 4, note='say "null"\n\\', deep={"a": [None, {"petal_width": "x"}]}),
    body(1, 2, 3, None),
    body(1, 2, 3, "4"),
    body(1, 2, 3, 10**400),
    VALID_BODY.replace("sepal_width", "sepal\\u005fwidth"),
    VALID_BODY.replace("sepal_width", " sepal_width"),
    VALID_BODY.replace("}", ', "sepal_width": 9, "end": 0, "error": "x"}'),
    VALID_BODY.replace("}", ', "x": "\\null"}'),
    VALID_BODY + ',{"end":0}]}',
    VALID_BODY + '],"items":[' + VALID_BODY,
    VALID_BODY + " // comment",
]
JSON_FRAGMENTS = [*'{}[]",:\\ \n\t-+.e019', "null", "true", '""', "NaN", "\\u0041", "é"]


def compute_expected_parse_result(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "not_object", None, None, None, None
    if not all(name in parsed for name in IRIS.numeric):
        return "missing_field", None, None, None, None
    values = [parsed[name] for name in IRIS.numeric]
    if not all(isinstance(value, float) and math.isfinite(value) for value in values):
        return "not_number", None, None, None, None
    return "ok", *values


def corrupt_text(rng, text):
    for _ in range(rng.randint(1, 2)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", *JSON_FRAGMENTS])
            + text[pos + rng.randrange(3) :]
        )
    return text


def split_lines(spark, lines):
    fields = F.transform(csv_text.split_fields("line"), csv_text.field_text)
    return create_literal_df(spark, zip(lines), "line string").select("line", fields)


def test_csv_fields_round_trip(spark):
    rng = random.Random(5)
    fields_by_line = {}
    for _ in range(3000):
        lengths = [rng.randrange(5) for _ in range(rng.randint(1, 5))]
        fields = ["".join(rng.choices('a é",\\', k=length)) for length in lengths]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        fields_by_line[buffer.getvalue().removesuffix("\r\n")] = fields
    assert_rows_equal(split_lines(spark, fields_by_line), fields_by_line.items())


def test_malformed_quoting_returns_null(spark):
    lines = ['"', '"a', 'a"', 'a"b"', '"a"b', ' "a"', '"a" ,b', '"""', 'a,"b,c']
    assert_rows_equal(split_lines(spark, lines), [(line, None) for line in lines])


def test_very_long_lines_are_split_without_truncation(spark):
    many_fields = ['a"b'] * 100_000
    long_field = ['x"' * 500_000]
    lines = [",".join(['"a""b"'] * 100_000), '"' + 'x""' * 500_000 + '"']
    assert_rows_equal(split_lines(spark, lines), zip(lines, [many_fields, long_field]))
