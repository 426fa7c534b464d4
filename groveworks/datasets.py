"""Dataset definitions: feature columns, labels and random forest hyperparameters.

Operators and jobs take a `Dataset`, so adding a classification problem only requires a new
instance.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groveworks.errors import InvalidInputError
from groveworks.functions.numbers import all_finite
from groveworks.sources import schemas

SEED = 42

BALANCED = "balanced"
BALANCED_SUBSAMPLE = "balanced_subsample"


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters.

    Attributes:
        n_estimators: number of trees.
        max_depth: maximum tree depth (at most 30), or None for no limit.
        min_samples_split: minimum number of rows required to split a node.
        class_weight: None, `BALANCED` (inverse class frequencies in the training set) or
            `BALANCED_SUBSAMPLE` (inverse class frequencies in each tree's bootstrap sample).
    """

    n_estimators: int
    max_depth: int | None = None
    min_samples_split: int = 2
    class_weight: str | None = None

    def __post_init__(self) -> None:
        if self.n_estimators < 1:
            raise ValueError("a forest needs at least one tree")
        if self.max_depth is not None and self.max_depth < 1:
            raise ValueError("max_depth must be positive, or None for no limit")
        if self.min_samples_split < 2:
            raise ValueError("min_samples_split must be at least 2")
        if self.class_weight not in (None, BALANCED, BALANCED_SUBSAMPLE):
            raise ValueError(f"unknown class_weight {self.class_weight!r}")

    @property
    def name(self) -> str:
        """The run name for these hyperparameters, e.g. `n200_d10` or `n100_dNone`."""
        return f"n{self.n_estimators}_d{self.max_depth}"

    @property
    def is_weighted(self) -> bool:
        return self.class_weight is not None


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the cost of training a forest on a dataset, saved with every model.

    Attributes:
        max_training_rows: larger training sets are downsampled to this size by key hash,
            stratified by class; None to use all rows. Preprocessing, evaluation and scoring
            are never downsampled.
        max_bins: number of quantiles used as candidate split thresholds per numeric feature.
        trees_per_sample: number of trees that share a bootstrap sample under `BALANCED_SUBSAMPLE`,
            each with its own random features. Each sample needs a separate fit; 1 disables sharing.
    """

    max_training_rows: int | None = 2_000_000
    max_bins: int = 64
    trees_per_sample: int = 25

    def __post_init__(self) -> None:
        if self.max_training_rows is not None and self.max_training_rows < 1:
            raise ValueError("max_training_rows must be positive, or None for all rows")
        if self.max_bins < 2 or self.trees_per_sample < 1:
            raise ValueError(
                "max_bins must be at least 2 and trees_per_sample at least 1"
            )


@dataclass(frozen=True)
class Dataset:
    """Column roles and training configuration for a classification problem.

    Attributes:
        name: short name, saved with every model.
        table: name of the labelled table in a data directory.
        schema: declared schema of that table.
        key: unique row ID column, used to derive splits.
        label: column with the zero-based class index.
        numeric: features that are standardized.
        categorical: features that are one-hot encoded.
        class_names: display name of each class.
        fills_gaps: whether to impute missing numeric values; otherwise those rows are dropped.
        experiment: experiment that training runs are logged under.
        model_name: name that models are registered under.
        settings: hyperparameter sets that a sweep compares.
        csv_headers: mapping from column name to CSV header, where the two differ.
        learner: training limits applied to every forest.
    """

    name: str
    table: str
    schema: StructType
    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    class_names: tuple[str, ...]
    fills_gaps: bool
    experiment: str
    model_name: str
    settings: tuple[ForestParams, ...]
    csv_headers: Mapping[str, str] = field(default_factory=dict)
    learner: TrainingLimits = TrainingLimits()

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def class_count(self) -> int:
        return len(self.class_names)

    @property
    def csv_schema(self) -> StructType:
        """The schema of the required CSV columns: the features and the label."""
        return StructType([self.schema[name] for name in (*self.features, self.label)])

    def csv_header(self, column: str) -> str:
        return self.csv_headers.get(column, column)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Filter to rows that are valid for training or evaluation."""
        df = df.filter(F.col(self.label).between(0, self.class_count - 1))
        return df if self.fills_gaps else df.filter(all_finite(self.numeric))

    def setting(self, name: str) -> ForestParams:
        """Look up one of the sweep's hyperparameter sets by run name."""
        by_name = {params.name: params for params in self.settings}
        if name not in by_name:
            raise InvalidInputError(
                f"{self.name} has the settings {list(by_name)}, not {name!r}"
            )
        return by_name[name]


FRAUD = Dataset(
    name="fraud",
    table="card_txns",
    schema=schemas.CARD_TXNS,
    key="txn_id",
    label="is_fraud",
    numeric=("amount", "hour", "transaction_count_1h", "distance_from_home_km", "age"),
    categorical=("merchant_category", "card_type", "country"),
    class_names=("normal", "fraud"),
    fills_gaps=True,
    experiment="fraud_detection",
    model_name="fraud_classifier",
    # Fraud sweep: n_estimators, max_depth, min_samples_split, class_weight.
    settings=(
        ForestParams(100, None, 2, BALANCED),
        ForestParams(200, 10, 5, BALANCED),
        ForestParams(50, 5, 10, None),
        ForestParams(300, 20, 2, BALANCED_SUBSAMPLE),
        ForestParams(150, 8, 4, BALANCED),
    ),
)

IRIS = Dataset(
    name="iris",
    table="iris_samples",
    schema=schemas.IRIS_SAMPLES,
    key="sample_id",
    label="target",
    numeric=("sepal_length", "sepal_width", "petal_length", "petal_width"),
    categorical=(),
    class_names=("setosa", "versicolor", "virginica"),
    fills_gaps=False,
    experiment="iris_classification",
    model_name="iris_classifier",
    # Iris sweep: n_estimators, max_depth.
    settings=(
        ForestParams(50, 2),
        ForestParams(100, 3),
        ForestParams(200, 5),
        ForestParams(300, 4),
    ),
    # Headers of the measurement columns in iris CSV exports.
    csv_headers={
        "sepal_length": "sepal length (cm)",
        "sepal_width": "sepal width (cm)",
        "petal_length": "petal length (cm)",
        "petal_width": "petal width (cm)",
    },
)

DATASETS = {dataset.name: dataset for dataset in (FRAUD, IRIS)}

# Hand-written transactions for smoke-testing a new fraud model, in FRAUD.features order:
# a large foreign purchase at night, an everyday purchase, and the first with an unknown category.
SUSPICIOUS_EXAMPLE = (500.0, 3, 8.0, 300.0, 25.0, "online", "credit", "foreign")
NORMAL_EXAMPLE = (12.5, 14, 1.0, 2.0, 45.0, "grocery", "debit", "domestic")
UNKNOWN_CATEGORY_EXAMPLE = (500.0, 3, 8.0, 300.0, 25.0, "type_Z", "credit", "foreign")
