"""Small synthetic test corpora, including deliberately malformed text."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groveworks.llm.encoding import FOLDER_VARIABLE

requires_vocabularies = pytest.mark.skipif(
    FOLDER_VARIABLE not in os.environ,
    reason=f"set {FOLDER_VARIABLE} to the vocabulary folder",
)

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "row",
        "_salt",
        "_row",
        "lines",
        "line_numbers",
        "others",
        "measured",
        "failures",
    ),
    *(
        "n_words",
        "n_tokens",
        "n_removed_lines",
        "held_out",
        "root",
        "block",
        "start",
        "spans",
    ),
    *("host", "path", "rule", "part", "variant", "with.dot"),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences from random syllables. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = "ka to mi ré ßu an or ñe li vu sa pe".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, unusual whitespace and long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\r\n "),
        (903, "x"),
        (None, generate_text(904, 60)),
        (None, generate_text(905, 60)),
        (None, None),
        (906, generate_text(906, 70)),
        (906, generate_text(906, 70)),
        (907, generate_text(907, 50)),
        (907, generate_text(908, 50)),
        (
            -909,
            "Ünï\u00a0 cödé\u2003\n\n 🙂\x00 \x1c x\x85 y\x0bz <|endoftext|> it 's  A\r\nB\n",
        ),
        (910, generate_text(910, 160_000)),
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")
