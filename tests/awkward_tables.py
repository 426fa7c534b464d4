"""Small synthetic test tables consisting mostly of edge cases."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groveworks.datasets import FRAUD, IRIS
from groveworks.sources.schemas import TABLES

FRAUD_HEADER = ",".join(FRAUD.csv_schema.names)
IRIS_HEADER = ",".join(map(IRIS.csv_header, IRIS.csv_schema.names))

_MISSING_VALUES = [None, nan, inf, -inf]
_CATEGORIES = [
    "online",
    "online",
    "Online",
    " online",
    "",
    "missing",
    None,
    "～",
    "\U0001f600",
]


def at(minutes: int) -> datetime:
    """Return the timestamp `minutes` after 2025-04-01 00:00 UTC."""
    return datetime(2025, 4, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def body(*measurements: object, **extra_fields: object) -> str:
    return json.dumps(dict(zip(IRIS.numeric, measurements)) | extra_fields)


def write_rows(path: Path, schema: StructType, rows: Sequence[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write(data_dir: Path, **overrides: Sequence[Sequence]) -> str:
    """Write all tables to `data_dir` and return its path. `overrides` replaces rows by table name."""
    for name, rows in (build_tables() | overrides).items():
        write_rows(data_dir / f"{name}.parquet", TABLES[name], rows)
    return str(data_dir)


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "card_txns": _card_txns(rng),
        "incoming_txns": _incoming_txns(rng),
        "iris_samples": _iris_samples(rng),
        "iris_requests": _iris_requests(rng),
        "csv_lines": _csv_lines(rng),
        "embeddings": _embeddings(),
        "saved_models": _saved_models(),
        "experiments": _experiments(),
        "runs": _runs(rng),
        "run_logs": _run_logs(rng),
        "model_versions": _model_version_rows(),
        "model_aliases": _model_alias_rows(rng),
        "run_predictions": _run_prediction_rows(rng),
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Shuffle the rows after adding some duplicates and many copies of the first row for skew."""
    rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _transaction(rng: random.Random, categories: Sequence[str | None]) -> tuple:
    return (
        rng.choice([1, 1, 1, 2, 3, None]),
        rng.choice(
            [None, at(-1), at(0), at(59), at(60), at(rng.randrange(-3000, 3000))]
        ),
        rng.choice(
            [
                *_MISSING_VALUES,
                -5.0,
                0.0,
                1e9,
                100.0,
                *(rng.uniform(1, 400) for _ in range(8)),
            ]
        ),
        rng.choice([None, *range(24)]),
        rng.choice([0.1, 0.1, None]),
        rng.choice([nan, 1.0, 2.0, 300.0]),
        rng.choice(_MISSING_VALUES),
        rng.choice(categories),
        rng.choice(["credit", "debit", None]),
        rng.choice(["domestic", "foreign"]),
    )


def _card_txns(rng: random.Random) -> list[tuple]:
    """Build transactions with one constant feature and one that has no finite values.

    Merchant 9 has no label or amount.
    """
    rows = [
        (key, *_transaction(rng, _CATEGORIES), rng.choice([0, 0, 0, 1, 1, -1, None]))
        for key in range(-20, 161)
    ]
    return [*rows, (2**62, 9, *[None] * 10)]


def _incoming_txns(rng: random.Random) -> list[tuple]:
    categories = [*_CATEGORIES, "café", "café"]
    rows = [(key, at(key), *_transaction(rng, categories)) for key in range(60)]
    return _shuffle_with_duplicates(rng, [*rows, (60, at(0), *[None] * 10)])


def _iris_samples(rng: random.Random) -> list[tuple]:
    valid_rows = [
        (
            key,
            rng.uniform(4, 8),
            0.3,
            2.0 * (key % 3) + rng.random(),
            1.0,
            key % 3,
            None,
            None,
        )
        for key in range(88)
    ]
    missing_value_rows = [
        (100 + n, 5.0, 0.3, value, 1.0, 1, "a", "b")
        for n, value in enumerate(_MISSING_VALUES)
    ]
    invalid_label_rows = [
        (200 + n, 5.0, 0.3, 1.0, 1.0, label, "", "")
        for n, label in enumerate([9, -1, None])
    ]
    return valid_rows + missing_value_rows + invalid_label_rows


def _iris_requests(rng: random.Random) -> list[tuple]:
    valid = body(5.1, 3, 1.5, -0.2)
    bodies = [
        *(body(5, 3, rng.uniform(0, 6), rng.uniform(0, 3)) for _ in range(30)),
        *(
            None,
            "",
            " ",
            "null",
            "7",
            "{}",
            f"[{valid}]",
            valid[:-1],
            valid.replace('"', "'"),
        ),
        *(
            f"{valid} x",
            f"{valid}{valid}",
            f"{valid},{valid}",
            f"{valid[:-1]},}}",
            f"\n {valid}\t",
        ),
        *(
            body(1, 2, 3, invalid)
            for invalid in (None, "4", "NaN", True, [4], {"x": 4}, nan, inf)
        ),
        body(1, 2, 3),
        body(1, 2, None),
        body(1, 2, 3, Petal_Width=4),
        body(1, 2, 3, nested={"petal_width": 4}),
        body(1, 2, 10**30, 4, note='null, "NaN" ,}', nested={"petal_width": [None]}),
        valid.replace("1.5", "25E-1"),
        valid.replace("1.5", "1e999"),
        valid.replace("1.5", "01.5"),
        valid.replace("}", ', "petal_length": 5.5}'),
        valid.replace("}", ', "petal_length": null}'),
        valid.replace("{", '{"petal_length": "x", '),
    ]
    rows = [
        (key, at(rng.randrange(-8, 8) * 10), text) for key, text in enumerate(bodies)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _csv_lines(rng: random.Random) -> list[tuple]:
    valid = "1.5,3,2,40,33,online,credit,foreign,1"
    numbers = [
        "",
        '""',
        '" -1e2 "',
        " ",
        "+.5",
        "5.",
        "1e999",
        "NaN",
        "1d",
        "0x1p3",
        "٣",
    ]
    hours = ["3.0", "3e0", "3.5", "2147483647", "2147483648"]
    texts = ['"a, ""b"""', '""""', " Gas ", '"open', 'mid"dle', '"a"b', "a,b"]
    files = {
        "fraud/values.csv": [
            FRAUD_HEADER,
            *(
                valid,
                valid,
                f"{valid}\r",
                f"{valid}\r\r",
                "",
                "\r",
                ",,,,,,,,",
                "1,2",
                FRAUD_HEADER,
            ),
            *(valid.replace("1.5", number) for number in numbers),
            *(valid.replace(",3,", f",{hour},") for hour in hours),
            *(valid.replace("online", text) for text in texts),
        ],
        "fraud/reordered.csv": [f'"is_fraud",extra,{FRAUD_HEADER}\r', f"0,x,{valid}\r"],
        "fraud/header_only.csv": [FRAUD_HEADER],
        "fraud/blank_header.csv": ["", valid],
        "fraud/broken_header.csv": [f'"{FRAUD_HEADER}', valid],
        "fraud/lacking.csv": [FRAUD_HEADER.replace("age", "Age"), valid],
        "iris/plain.csv": [
            IRIS_HEADER,
            "5.1,3,1.4,0.2,0",
            "5,,1,2,",
            "a,1,1,1,1",
            "1,1,1,1,1.5",
        ],
        "other/types.csv": [
            'a,"b ""c""",a,,e',
            "1,1,,x,1234567890123456789",
            " -2 ,,,1,1",
        ],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows.append(("fraud/no_header.csv", 2, valid))
    return rng.sample(rows, len(rows))


def _embeddings() -> list[tuple]:
    vectors = [[1.0, 0.1, nan], [3.0, 0.1, None, 7.0], [inf, 0.1], [-2.5], [], None]
    return [(key, vector, None) for key, vector in enumerate(vectors)]


def _leaf(*probabilities: float) -> dict:
    return {"shares": list(probabilities)}


def _split_node(slot: int, threshold: float, low: int, high: int) -> dict:
    return {"slot": slot, "threshold": threshold, "low": low, "high": high}


def _saved_models() -> list[tuple]:
    """Build forests with tied votes, a single-leaf tree, and children indexed before parents."""
    iris_slots = [{"feature": "petal_length", "mean": 2.0, "scale": 0.5}]
    petal_tree = [
        _split_node(0, 0, 1, 4),
        _leaf(1, 0, 0),
        _leaf(0, 1, 0),
        _leaf(0, 0, 1),
    ]
    petal_tree.append(_split_node(0, 4, 2, 3))
    fraud_slots = [
        {"feature": "merchant_category", "level": "missing"},
        {"feature": "amount", "fill": 100.0, "mean": 100.0, "scale": 50.0},
        {"feature": "merchant_category", "level": "online"},
        {"feature": "merchant_category", "level": ""},
    ]
    amount_tree = [_split_node(1, 0.0, 1, 2), _leaf(0.75, 0.25), _leaf(0.25, 0.75)]
    category_tree = [
        _split_node(2, 0.5, 2, 1),
        _leaf(0.25, 0.75),
        _split_node(0, 0.5, 3, 4),
    ]
    category_tree += [_leaf(1, 0), _leaf(0.5, 0.5)]
    return [
        ("iris-a", "iris", iris_slots, [petal_tree, [_leaf(0.25, 0.25, 0.5)]]),
        ("iris-b", "iris", iris_slots, [[_leaf(0, 0.5, 0.5)]]),
        ("fraud-a", "fraud", fraud_slots, [amount_tree, category_tree]),
        ("fraud-b", "fraud", fraud_slots, [amount_tree]),
        ("fraud-c", "fraud", fraud_slots, [amount_tree]),
    ]


def _experiments() -> list[tuple]:
    extra_experiments = [
        (name, f"{name}_model")
        for name in ("tied", "Tied", "single", "failed", "unused")
    ]
    return [
        (IRIS.experiment, IRIS.model_name),
        (FRAUD.experiment, FRAUD.model_name),
        *extra_experiments,
    ]


def _runs(rng: random.Random) -> list[tuple]:
    results = [
        ("iris-b", IRIS.experiment, 0.99),
        ("iris-a", IRIS.experiment, 0.99),
        ("fraud-a", FRAUD.experiment, 0.9),
        ("fraud-b", FRAUD.experiment, 0.8),
        ("only", "single", 0.5),
        *((f"failed-{n}", "failed", value) for n, value in enumerate(_MISSING_VALUES)),
    ]
    experiments = [IRIS.experiment, IRIS.experiment, "tied", "Tied", "unlisted"]
    results += [
        (
            f"run-{n}",
            rng.choice(experiments),
            rng.choice([0.5, 0.7, 0.9, -0.0, 0.0, nan, None]),
        )
        for n in range(60)
    ]
    rows = [
        (
            *(run_id, 3 * seq, experiment, rng.choice(["name", None]), at(-seq)),
            *(rng.choice([50, 100, None]), rng.choice([2, None]), 2, None),
            *(accuracy, rng.choice([1.0, 0.9, nan, None])),
        )
        for seq, (run_id, experiment, accuracy) in enumerate(results)
    ]
    return rng.sample(rows, len(rows))


def _run_logs(rng: random.Random) -> list[tuple]:
    fields = [
        "n_estimators",
        "max_depth",
        "accuracy",
        "Accuracy",
        "train_acc",
        "comment",
    ]
    values = ["50", "007", "None", " 5", "5\n", "-5", "1234567890", "٣", None]
    rows = [
        (
            *(seq, f"run-{rng.randrange(45, 75)}", rng.choice(["tied", "renamed"])),
            *(at(rng.randrange(99)), rng.choice(fields), rng.choice(values)),
            rng.choice([*_MISSING_VALUES, 0.25, 0.5, 0.75, 1.0]),
        )
        for seq in range(200)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _model_version_rows() -> list[tuple]:
    registry = {
        IRIS.model_name: {
            2: "iris-b",
            3: "iris-a",
            4: "iris-b",
            6: None,
            7: "fraud-a",
            9: "run-1",
        },
        FRAUD.model_name: {1: "fraud-a", 2: "fraud-b", 3: "gone"},
        "tied_model": {5: "only"},
    }
    entries = [
        (name, version, run_id)
        for name in registry
        for version, run_id in registry[name].items()
    ]
    return [
        (seq, *entry, f"runs:/{entry[2]}/model") for seq, entry in enumerate(entries)
    ]


def _model_alias_rows(rng: random.Random) -> list[tuple]:
    """Build the alias history.

    Targets of the iris production alias include a deleted version, a version without a run
    and a fraud model.
    """
    iris_updates = [
        (2, -60),
        (5, -50),
        (6, -40),
        (7, -30),
        (9, 0),
        (4, 0),
        (4, 20),
        (2, 50),
    ]
    updates = [
        *(
            (IRIS.model_name, "production", *update)
            for update in [*iris_updates, (3, 30)]
        ),
        (IRIS.model_name, "staging", 4, 0),
        (IRIS.model_name, "Production", 3, 0),
        (IRIS.model_name, "deleted", 5, 0),
        (IRIS.model_name, "imported", 6, 0),
        (FRAUD.model_name, "production", 2, 0),
        (FRAUD.model_name, "production", 1, 0),
        (FRAUD.model_name, "staging", 2, 0),
        ("tied_model", "production", 5, 0),
        ("single_model", "production", 1, 0),
    ]
    return _shuffle_with_duplicates(
        rng, [(seq, *update[:3], at(update[3])) for seq, update in enumerate(updates)]
    )


def _run_prediction_rows(rng: random.Random) -> list[tuple]:
    def make_prediction_row(run_id: str, row_id: int) -> tuple:
        score = rng.choice([0.0, 0.5, 0.5, 1.0, rng.random(), rng.random()])
        edge_cases = [
            None,
            [],
            [0.5],
            [0.5, nan],
            [0.5, None],
            [nan, score],
            [0.2, 0.3, 0.5],
        ]
        return (
            *(run_id, row_id, rng.choice([*["test"] * 5, "train", "Test", None])),
            *(rng.choice([0, 0, 1, 1, 2, None]), rng.choice([0, 0, 1, 1, -7, None])),
            *(
                rng.choice([[1 - score, score]] * 14 + edge_cases),
                at(rng.randrange(99)),
            ),
        )

    row_counts = {"iris-a": 200, "iris-b": 60, "failed-1": 9, "unknown": 9, "only": 2}
    row_counts |= {f"run-{n}": 12 for n in range(12)}
    rows = [
        make_prediction_row(run_id, row_id)
        for run_id, count in row_counts.items()
        for row_id in range(count)
    ]
    single_class_rows = [
        (f"fraud-{x}", ord(x), "test", 1, 1, [0.0, 1.0], at(0)) for x in "ab"
    ]
    return _shuffle_with_duplicates(
        rng, [*single_class_rows, *rows, ("run-20", 1, "train", 0, 0, None, at(0))]
    )
