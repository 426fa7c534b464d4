"""Score batch and streaming DataFrames with forest models.

Scoring is a single map step with no shuffle, regardless of the number and size of the forests.
Trees are broadcast only if they fit a fixed size budget shared by all of a scorer's models, which
is checked against the manifests before fetching anything. Tasks read the remaining trees directly
from the model files, a few at a time, so Arrow must be able to access the file system.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.errors import InvalidInputError
from groveworks.functions.json_text import json_literal
from groveworks.functions.numbers import finite_or_null, argmax_class
from groveworks.operators import trees, voting
from groveworks.operators.model import ForestModel
from groveworks.operators.preparation import impute_categorical
from groveworks.session import JobPool, resolve_output_dir

BROADCAST_BYTES = 16 << 20
_FETCH_THREADS = 8

_FOREST = "_forest_no"
_VOTES = "_votes"


class Scorer:
    """Scores rows with a single model, multiple models, or a model selected per row.

    Reuse a scorer for as long as its models are in use: it broadcasts once, on construction.
    """

    def __init__(
        self, *models: ForestModel, broadcast_bytes: int | None = None
    ) -> None:
        if len({model.class_count for model in models}) > 1:
            raise ValueError("the models of one scorer must have the same classes")
        self._class_count = models[0].class_count if models else 1
        self._tree_counts = [len(model.tree_sizes) for model in models]
        inputs = {
            (s.feature, s.level is not None)
            for m in models
            for s in m.preparation.slots
        }
        self._inputs = {key: index for index, key in enumerate(sorted(inputs))}

        budget_bytes = BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
        predictors, broadcast = _build_predictors(models, self._inputs, budget_bytes)
        self._by_one = _make_vote_count_udf(
            predictors, broadcast, self._class_count, by_all=False
        )
        self._by_all = _make_vote_count_udf(
            predictors, broadcast, self._class_count, by_all=True
        )

    def votes(self, rows: DataFrame, model_idx: Column | None = None) -> Column:
        """Sum per-tree class probabilities for the model at `model_idx`, by default the first."""
        return self._by_one(
            self._features(rows, F.lit(0) if model_idx is None else model_idx)
        )[0]

    def score(self, rows: DataFrame, model_idx: Column | None = None) -> DataFrame:
        """Add `probability`, the class probabilities averaged over the trees, and `prediction`.

        `model_idx` selects each row's model by index and defaults to the first. Both outputs are
        null for rows with a null index.
        """
        indexed_df = rows.withColumn(
            _FOREST, F.lit(0) if model_idx is None else model_idx.cast("int")
        )
        votes_df = indexed_df.withColumn(_VOTES, self.votes(rows, F.col(_FOREST)))
        return self._decided(votes_df).drop(_FOREST)

    def score_with_each(self, rows: DataFrame, model_idx_col: str) -> DataFrame:
        """Like `score`, but repeat each row per model, with the model index in `model_idx_col`."""
        votes = self._by_all(self._features(rows, F.lit(0)))
        exploded_df = rows.select("*", F.posexplode_outer(votes).alias(_FOREST, _VOTES))
        return self._decided(exploded_df).withColumnRenamed(_FOREST, model_idx_col)

    def score_side_by_side(self, rows: DataFrame, names: list[str]) -> DataFrame:
        """Add `<name>_probability` and `<name>_prediction` for every model."""
        scored_df = rows.withColumn(
            _VOTES, self._by_all(self._features(rows, F.lit(0)))
        )
        for model_idx, name in enumerate(names):
            probs = self._mean(
                F.col(_VOTES)[model_idx], F.lit(self._tree_counts[model_idx])
            )
            scored_df = scored_df.withColumns(
                {
                    f"{name}_probability": probs,
                    f"{name}_prediction": argmax_class(probs),
                }
            )
        return scored_df.drop(_VOTES)

    def _features(self, rows: DataFrame, model_idx: Column) -> Column:
        if missing_cols := sorted(
            {feature for feature, _ in self._inputs} - set(rows.columns)
        ):
            raise InvalidInputError(f"the model needs the columns {missing_cols}")
        values = [
            impute_categorical(feature) if is_categorical else finite_or_null(feature)
            for feature, is_categorical in self._inputs
        ]
        values.append(model_idx.cast("int"))
        return F.struct(
            *(value.alias(f"c{index}") for index, value in enumerate(values))
        )

    def _decided(self, votes_df: DataFrame) -> DataFrame:
        tree_count = F.get(
            json_literal(self._tree_counts, "array<int>"), F.col(_FOREST)
        )
        probs = F.when(tree_count.isNotNull(), self._mean(F.col(_VOTES), tree_count))
        scored_df = votes_df.withColumn("probability", probs).drop(_VOTES)
        return scored_df.withColumn("prediction", argmax_class("probability"))

    def _mean(self, votes: Column, tree_count: Column) -> Column:
        return F.array(
            *(votes[label] / tree_count for label in range(self._class_count))
        )


def score(rows: DataFrame, model: ForestModel) -> DataFrame:
    """Score rows with `model`, adding `probability` and `prediction`."""
    return Scorer(model).score(rows)


def score_by_name(
    rows: DataFrame, models: Mapping[str, ForestModel], name: str
) -> DataFrame:
    """Score each row with the model named in column `name`; outputs are null if none matches."""
    names = json_literal(list(models), "array<string>")
    model_idx = F.nullif(F.array_position(names, F.col(name)), F.lit(0)) - 1
    return Scorer(*models.values()).score(rows, model_idx)


def score_side_by_side(rows: DataFrame, models: Mapping[str, ForestModel]) -> DataFrame:
    """Add `<name>_probability` and `<name>_prediction` for each of a few named models."""
    return Scorer(*models.values()).score_side_by_side(rows, list(models))


def score_with_each(
    rows: DataFrame, models: Mapping[str, ForestModel], name: str
) -> DataFrame:
    """Repeat each row per model, adding `probability`, `prediction` and the model name in `name`.

    All models share one scan, and aggregating by `name` combines the repeated rows map-side.
    """
    scored_df = Scorer(*models.values()).score_with_each(rows, name)
    return scored_df.withColumn(
        name, F.get(json_literal(list(models), "array<string>"), name)
    )


def _build_predictors(
    models: Sequence[ForestModel],
    inputs: Mapping[tuple[str, bool], int],
    budget_bytes: int,
) -> tuple[list[voting.ForestPredictor], Broadcast | None]:
    """Build a predictor per model and broadcast the packed forests that fit in `budget_bytes`."""
    predictors, broadcast_indices = [], []
    for model_idx, model in enumerate(models):
        spark, shards = model.nodes.sparkSession, []
        if (
            size := sum(model.tree_sizes) * trees.node_bytes(model.class_count)
        ) <= budget_bytes:
            broadcast_indices.append(model_idx)
            budget_bytes -= size
        else:
            saved_model = (
                model if model.location else model.save(resolve_output_dir(spark))
            )
            shards = sorted(saved_model.nodes.inputFiles())
        predictors.append(
            voting.ForestPredictor(model.preparation.to_records(), inputs, shards)
        )
    if not broadcast_indices:
        return predictors, None
    with JobPool(spark, _FETCH_THREADS) as pool:
        forests = pool.map(
            lambda i: predictors[i].pack(models[i].nodes.toArrow()), broadcast_indices
        )
        return predictors, spark.sparkContext.broadcast(
            dict(zip(broadcast_indices, forests))
        )


def _make_vote_count_udf(
    predictors: Sequence[voting.ForestPredictor],
    broadcast: Broadcast | None,
    class_count: int,
    by_all: bool,
) -> Callable[[Column], Column]:
    @F.arrow_udf("array<array<double>>")
    def count_votes(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = map(pa.RecordBatch.from_struct_array, rows)
        packed_forests = broadcast.value if broadcast else {}
        return voting.count_votes(
            batches, predictors, packed_forests, class_count, by_all
        )

    return count_votes
