"""The fitted random forest model, including its preprocessing and persistence."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.datasets import ForestParams
from groveworks.errors import MissingInputError
from groveworks.operators.preparation import Preparation
from groveworks.session import collect_bounded
from groveworks.sources import files, schemas
from groveworks.sources.sinks import latest_snapshot_path

MAX_OPEN_MODELS = 10_000

_TREES_PER_SHARD = 50


@dataclass(frozen=True)
class ForestModel:
    """A random forest that takes raw feature columns.

    The trees stay in a DataFrame, so even a large model uses very little driver memory.

    Attributes:
        dataset: name of the dataset that defines the input features.
        preparation: preprocessing that maps those features to indexed slots.
        class_count: number of classes.
        tree_sizes: number of nodes in each tree.
        nodes: one row per `tree` and `node`, both zero-indexed; node 0 is the root. An internal
            node routes to `low` if its `slot` value is at most `threshold`, otherwise to `high`.
            A leaf stores its class probabilities in `shares`.
        setting: training hyperparameters; None for an imported model.
        learner: the dataset's `TrainingLimits` at training time, the `seed`, and the number of
            training `rows`; None for an imported model.
        location: the directory the model was loaded from, if any.
    """

    dataset: str
    preparation: Preparation
    class_count: int
    tree_sizes: tuple[int, ...]
    nodes: DataFrame
    setting: ForestParams | None = None
    learner: Mapping[str, int | None] | None = None
    location: str | None = None

    def save(self, path: str) -> ForestModel:
        """Write the model to a new directory and return the saved copy."""
        metadata = (
            self.dataset,
            self.class_count,
            self.preparation,
            self.setting,
            self.learner,
        )
        return write_model(path, self.nodes, len(self.tree_sizes), *metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        """Load a model from a directory, using the latest snapshot if there is one."""
        path = latest_snapshot_path(spark, path)
        if not files.exists(spark, f"{path}/model.json"):
            raise MissingInputError(f"no model at {path}")
        manifest = files.read_json(spark, f"{path}/model.json")
        return cls(
            dataset=manifest["dataset"],
            preparation=Preparation.from_records(manifest["slots"]),
            class_count=manifest["class_count"],
            tree_sizes=tuple(manifest["tree_sizes"]),
            nodes=spark.read.schema(schemas.FOREST_NODES).parquet(f"{path}/nodes"),
            setting=(
                ForestParams(**manifest["setting"]) if manifest["setting"] else None
            ),
            learner=manifest.get("learner"),
            location=path,
        )


def write_model(
    path: str,
    nodes_df: DataFrame,
    tree_count: int,
    dataset: str,
    class_count: int,
    preparation: Preparation,
    params: ForestParams | None,
    training_metadata: Mapping[str, int | None] | None,
) -> ForestModel:
    """Atomically write a new directory containing `model.json` and a `nodes` Parquet table.

    Each Parquet file is a shard of complete trees. Rows are globally sorted by tree and node.
    """
    spark = nodes_df.sparkSession
    shard_id = (F.col("tree") / _TREES_PER_SHARD).cast("int")
    sharded_df = nodes_df.repartitionById(
        math.ceil(tree_count / _TREES_PER_SHARD), shard_id
    )
    with files.staging(spark, path) as staging_path:
        sharded_df.sortWithinPartitions("tree", "node").write.parquet(
            f"{staging_path}/nodes"
        )
        staged_df = spark.read.schema(schemas.FOREST_NODES).parquet(
            f"{staging_path}/nodes"
        )
        manifest = {
            "dataset": dataset,
            "class_count": class_count,
            "setting": asdict(params) if params else None,
            "learner": training_metadata,
            "slots": preparation.to_records(),
            "tree_sizes": [
                size for _, size in sorted(staged_df.groupBy("tree").count().collect())
            ],
        }
        files.write_json(spark, f"{staging_path}/model.json", manifest)
        files.move(spark, staging_path, path)
    return ForestModel.load(spark, path)


def open_saved_models(models_df: DataFrame) -> dict[str, ForestModel]:
    """Load models, keyed by run id, from a table with one forest per row.

    Only metadata, such as slots and tree sizes, is collected to the driver.
    """
    first_leaf = F.filter(F.col("trees")[0], lambda node: node["low"].isNull())[0]
    metadata_df = models_df.select(
        "run_id",
        "dataset",
        "slots",
        F.size(first_leaf["shares"]).alias("class_count"),
        F.transform("trees", lambda tree: F.size(tree)).alias("tree_sizes"),
    )
    return {
        metadata.run_id: ForestModel(
            dataset=metadata.dataset,
            preparation=Preparation.from_records(
                slot.asDict() for slot in metadata.slots
            ),
            class_count=metadata.class_count,
            tree_sizes=tuple(metadata.tree_sizes),
            nodes=_explode_nodes(models_df.filter(F.col("run_id") == metadata.run_id)),
        )
        for metadata in collect_bounded(
            metadata_df, MAX_OPEN_MODELS, "models to open at once"
        )
    }


def _explode_nodes(model_df: DataFrame) -> DataFrame:
    trees_df = model_df.select(F.posexplode("trees").alias("tree", "nodes"))
    nodes_df = trees_df.select("tree", F.posexplode("nodes").alias("node", "fields"))
    return nodes_df.select("tree", "node", "fields.*")
