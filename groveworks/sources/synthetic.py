"""Generate synthetic labelled data for testing jobs before real data is available."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.datasets import SEED, Dataset
from groveworks.functions.hashing import seeded_uniform

# Default row count, upper bound of numeric features, and levels of categorical features.
ROW_COUNT = 500
NUMBER_RANGE = 100.0
LEVELS = ["type_A", "type_B", "type_C"]


def generate_synthetic_rows(
    spark: SparkSession, dataset: Dataset, row_count: int = ROW_COUNT, seed: int = SEED
) -> DataFrame:
    """Generate deterministic rows with uniformly distributed features and independent labels."""

    def sample_uniform(column: str) -> Column:
        return seeded_uniform(seed, F.lit(column), "id")

    def sample_index(column: str, choice_count: int) -> Column:
        return F.floor(sample_uniform(column) * choice_count).cast("int")

    return spark.range(1, row_count + 1).select(
        F.col("id").alias(dataset.key),
        *(
            (sample_uniform(name) * NUMBER_RANGE).alias(name)
            for name in dataset.numeric
        ),
        *(
            F.lit(LEVELS)[sample_index(name, len(LEVELS))].alias(name)
            for name in dataset.categorical
        ),
        sample_index(dataset.label, dataset.class_count).alias(dataset.label),
    )
