"""Tests for training, saving and scoring random forests."""

import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from groveworks.datasets import BALANCED, BALANCED_SUBSAMPLE, FRAUD, ForestParams
from groveworks.operators.scoring import score
from groveworks.session import configure_shared_dir
from groveworks.sources.synthetic import generate_synthetic_rows
from groveworks.sources.tables import read_table
from tests.comparing import collect_rows

SETTINGS = {
    "deep": ForestParams(12),
    "stumps": ForestParams(7, max_depth=1, class_weight=BALANCED),
    "coarse": ForestParams(12, min_samples_split=400),
    "balanced": ForestParams(12, 3, class_weight=BALANCED),
    "subsample": ForestParams(12, 3, class_weight=BALANCED_SUBSAMPLE),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic transactions, about 10% labelled as fraud based on amount and country."""
    is_fraud = (F.col("amount") > 70) & (F.col("country") == "type_B")
    return generate_synthetic_rows(spark, FRAUD, 2000).withColumn(
        "is_fraud", is_fraud.cast("int")
    )


def collect_probabilities(scored_df):
    return dict(collect_rows(scored_df.select("txn_id", "probability")))


def get_max_depth(model):
    depths = {}
    for tree, node, left, right in sorted(
        collect_rows(model.nodes["tree", "node", "low", "high"])
    ):
        depths[tree, left] = depths[tree, right] = depths.get((tree, node), 0) + (
            left is not None
        )
    return max(depths.values())


@pytest.mark.parametrize(
    "fields", [(0,), (10, 0), (10, None, 1), (10, None, 2, "heavy")], ids=repr
)
def test_rejects_invalid_forest_params(fields):
    with pytest.raises(ValueError):
        ForestParams(*fields)
