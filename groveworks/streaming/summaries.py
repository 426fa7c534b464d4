"""Maintain keyed streaming aggregates: model aliases, top runs, accuracy and scaler statistics.

None of them uses a watermark. Their results do not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import Dataset
from groveworks.functions.numbers import finite_or_null, ratio
from groveworks.operators.aliases import ALIAS_KEY, get_current_aliases
from groveworks.operators.logged import get_test_predictions
from groveworks.operators.medians import unpivot_features
from groveworks.operators.metrics import is_correct
from groveworks.operators.preparation import moments
from groveworks.operators.runs import get_top_runs, valid_runs
from groveworks.sources.sinks import UpsertTable
from groveworks.streaming.runner import RunningStream, start_query

_TOP_RUNS_SCHEMA = "experiment string, rank_no int, run_id string, accuracy double, valid_runs bigint, seq bigint"


def upsert_aggregates(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    table_name: str,
    trigger_interval: str | None = None,
    large_state: bool = False,
) -> RunningStream:
    """Upsert the changed rows of a streaming aggregation into `<output_dir>/<table_name>`."""
    table = UpsertTable(
        aggregated_df.sparkSession,
        f"{output_dir}/{table_name}",
        aggregated_df.schema,
        keys,
    )
    query = start_query(
        aggregated_df, table.upsert, output_dir, trigger_interval, "update", large_state
    )
    return RunningStream(query, table.read)


def track_aliases(
    alias_updates_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> RunningStream:
    """Maintain `aliases`. A late or duplicate update never overwrites one with a higher `seq`."""
    return upsert_aggregates(
        get_current_aliases(alias_updates_df),
        ALIAS_KEY,
        output_dir,
        "aliases",
        trigger_interval,
    )


def track_accuracy(
    predictions_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> RunningStream:
    """Maintain `run_accuracy` from logged test predictions, deduplicated within each run."""
    correct_count = F.count_if(is_correct())
    accuracy_df = (
        get_test_predictions(predictions_df, "logged_at")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("test_rows"),
            correct_count.alias("correct_rows"),
            ratio(correct_count, F.count("*")).alias("accuracy"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    return upsert_aggregates(
        accuracy_df,
        ["run_id"],
        output_dir,
        "run_accuracy",
        trigger_interval,
        large_state=True,
    )


def track_scaler(
    df: DataFrame,
    dataset: Dataset,
    output_dir: str,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Maintain `scaler`: each numeric feature's count, mean and dispersion over all valid rows."""
    numeric_features = {name: finite_or_null(name) for name in dataset.numeric}
    values_df = unpivot_features(dataset.labelled(df), numeric_features)
    stats_df = values_df.groupBy("feature").agg(moments(F.col("value")).alias("fit"))
    return upsert_aggregates(
        stats_df.select("feature", "fit.*"),
        ["feature"],
        output_dir,
        "scaler",
        trigger_interval,
    )


def track_top_runs(
    runs_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    top_n: int = 2,
) -> RunningStream:
    """Maintain `leaders`: the best `top_n` runs and the valid run count for each experiment.

    The output table serves as the state. Each micro-batch is ranked with the stored top runs of
    its experiments, so a skewed experiment is pruned in each task instead of shuffled to one.
    """
    keys = ["experiment", "rank_no"]
    top_runs = UpsertTable(
        runs_df.sparkSession, f"{output_dir}/leaders", _TOP_RUNS_SCHEMA, keys
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> bool:
        experiments_df = batch_df.select("experiment").distinct()
        stored_df = top_runs.read().join(experiments_df, "experiment", "left_semi")
        prior_run_count = F.when(F.col("rank_no") == 1, F.col("valid_runs")).otherwise(
            0
        )
        candidates_df = batch_df.withColumn("runs", F.lit(1)).union(
            stored_df.select(*batch_df.columns, prior_run_count)
        )
        counts_df = candidates_df.groupBy("experiment").agg(
            F.sum("runs").alias("valid_runs")
        )
        return top_runs.upsert(
            get_top_runs(candidates_df, top_n).join(counts_df, "experiment"), batch_id
        )

    valid_runs_df = valid_runs(runs_df).select(
        "experiment", "run_id", "accuracy", "seq"
    )
    return RunningStream(
        start_query(valid_runs_df, merge_batch, output_dir, trigger_interval),
        top_runs.read,
    )
