"""Test that a new classification problem only requires its own `Dataset` definition."""

import json

from groveworks.datasets import Dataset, ForestParams
from groveworks.jobs.lifecycle import train_and_promote
from groveworks.jobs.serving import serve_requests
from groveworks.registry import Registry
from groveworks.sources import schemas
from groveworks.sources.literal import create_literal_df
from groveworks.sources.synthetic import generate_synthetic_rows
from tests.awkward_tables import at
from tests.comparing import assert_rows_equal

QUADRANTS = Dataset(
    name="quadrants",
    table="points",
    schema=schemas.struct(
        id=schemas.BIGINT, x=schemas.DOUBLE, y=schemas.DOUBLE, label=schemas.INT
    ),
    key="id",
    label="label",
    numeric=("x", "y"),
    categorical=(),
    class_names=("south-west", "south-east", "north-west", "north-east"),
    fills_gaps=True,
    experiment="quadrant_finding",
    model_name="quadrant_finder",
    settings=(ForestParams(8, 5),),
)


def test_train_promote_and_serve_four_classes(spark, output):
    label_expr = "int(x > 50) + 2 * int(y > 50) AS label"
    points_df = generate_synthetic_rows(spark, QUADRANTS).selectExpr(
        "id", "x", "y", label_expr
    )
    registry = Registry(spark, f"{output}/registry")
    assert (
        train_and_promote(points_df, QUADRANTS, registry, output).sweep.best.accuracy
        > 0.9
    )

    payloads = [json.dumps({"x": x, "y": y}) for y in (20, 80) for x in (20, 80)]
    request_rows = [
        (request_id, at(0), payload) for request_id, payload in enumerate(payloads)
    ]
    requests_df = create_literal_df(spark, request_rows, schemas.IRIS_REQUESTS)
    responses_df = serve_requests(requests_df, QUADRANTS, registry, output)
    assert_rows_equal(
        responses_df["request_id", "class_name"], enumerate(QUADRANTS.class_names)
    )
