"""Rank, compare and update training run records.

A run is valid if its accuracy is finite. Valid runs are ranked within their experiment by
accuracy, with ties broken by earliest start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.functions.names import run_uri, setting_name
from groveworks.functions.numbers import finite_or_null, is_finite
from groveworks.operators import metrics
from groveworks.operators.joins import join_lookup
from groveworks.operators.ordered import top_n_per_group, with_rank
from groveworks.session import checkpoint

_INTEGER_PARAMETERS = ("n_estimators", "max_depth")
_METRICS = ("accuracy", "train_acc")


def valid_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs with a finite accuracy."""
    return runs_df.filter(is_finite("accuracy"))


def _rank_order() -> list[Column]:
    return [F.desc("accuracy"), F.asc("seq"), F.asc("run_id")]


def ranked_runs(runs_df: DataFrame) -> DataFrame:
    """Return all valid runs with their `rank_no` within the experiment."""
    ranked_df = with_rank(valid_runs(runs_df), ["experiment"], _rank_order())
    return ranked_df.withColumn("rank_no", F.col("rank_no").cast("int"))


def get_top_runs(runs_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` valid runs of each experiment with their `rank_no`."""
    return top_n_per_group(valid_runs(runs_df), ["experiment"], _rank_order(), n)


def build_leaderboard(
    runs_df: DataFrame, experiments_df: DataFrame | None = None
) -> DataFrame:
    """Rank runs, optionally filtered to `experiments_df`, and add each run's model URI."""
    valid_df = valid_runs(runs_df).select(
        "experiment", "run_id", "run_name", "accuracy", "seq"
    )
    if experiments_df is not None:
        keys_df = experiments_df.select("experiment")
        valid_df = join_lookup(
            valid_df, keys_df, "experiment", "left_semi", spread_by="run_id"
        )
    return ranked_runs(valid_df).select(
        "experiment",
        "rank_no",
        "run_id",
        "run_name",
        "accuracy",
        run_uri("run_id").alias("model_uri"),
    )


def summarize_top_two_runs(experiments_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the run counts and top two runs for every experiment in `experiments_df`."""
    counts_df = runs_df.groupBy("experiment").agg(
        F.count("*").alias("run_count"),
        F.count_if(is_finite("accuracy")).alias("valid_runs"),
    )
    return (
        experiments_df.select("experiment")
        .join(counts_df, "experiment", "left")
        .join(_pivot_top_runs(get_top_runs(runs_df, 2)), "experiment", "left")
        .fillna(0, ["run_count", "valid_runs"])
    )


def _pivot_top_runs(top_df: DataFrame) -> DataFrame:
    return top_df.groupBy("experiment").agg(
        *(
            F.max(F.when(F.col("rank_no") == rank, F.col(name))).alias(
                f"{prefix}_{name}"
            )
            for rank, prefix in ((1, "best"), (2, "second"))
            for name in ("run_id", "accuracy")
        )
    )


def compare_hyperparameters(runs_df: DataFrame) -> DataFrame:
    """Aggregate valid runs, mean accuracies and experiment wins by tree count and maximum depth."""
    name = F.when(
        F.col("n_estimators").isNotNull(), setting_name("n_estimators", "max_depth")
    )
    params = ["n_estimators", "max_depth"]
    stats_df = (
        valid_runs(runs_df)
        .groupBy(*params)
        .agg(
            F.count("*").alias("run_count"),
            F.avg("accuracy").alias("mean_accuracy"),
            F.avg(finite_or_null("train_acc")).alias("mean_train_acc"),
        )
    )
    wins_df = (
        get_top_runs(runs_df, 1)
        .groupBy(name.alias("setting_name"))
        .agg(F.count("*").alias("wins"))
    )
    named_df = (
        stats_df.withColumn("setting_name", name)
        .drop(*params)
        .dropna(subset="setting_name")
    )
    return named_df.join(wins_df, "setting_name", "left").fillna(0, ["wins"])


def rank_by_predictions(runs_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Rank runs that have predictions by recomputed accuracy, and include the recorded accuracy."""
    recorded_df = runs_df.select(
        "run_id",
        "experiment",
        "seq",
        finite_or_null("accuracy").alias("recorded_accuracy"),
    )
    evaluated_df = metrics.accuracy(predictions_df, ["run_id"]).join(
        recorded_df, "run_id"
    )
    return ranked_runs(evaluated_df).select(
        "run_id",
        "experiment",
        "rank_no",
        F.col("row_count").alias("test_rows"),
        "accuracy",
        "recorded_accuracy",
    )


def compare_top_two_runs(runs_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Compare each experiment's top two runs that have predictions, on the rows both scored.

    Grouping by experiment and `row_id` pairs the two runs' outcomes for each row and also
    deduplicates the predictions.
    """
    scored_df = runs_df.join(
        predictions_df.select("run_id").distinct(), "run_id", "left_semi"
    )
    top_df = checkpoint(
        get_top_runs(scored_df, 2).select("experiment", "rank_no", "run_id", "accuracy")
    )
    outcomes_df = join_lookup(
        predictions_df.select("run_id", "row_id", metrics.is_correct().alias("right")),
        top_df.drop("accuracy"),
        "run_id",
        "inner",
        spread_by="row_id",
    )
    paired_df = outcomes_df.groupBy("experiment", "row_id").agg(
        F.max(F.when(F.col("rank_no") == 1, F.col("right"))).alias("best"),
        F.max(F.when(F.col("rank_no") == 2, F.col("right"))).alias("second"),
    )
    best_correct = F.col("best")
    second_correct = F.col("second")
    conditions = {
        "shared_rows": F.lit(True),
        "both_right": best_correct & second_correct,
        "only_best_right": best_correct & ~second_correct,
        "only_second_right": ~best_correct & second_correct,
        "both_wrong": ~best_correct & ~second_correct,
    }
    grouped = paired_df.dropna(subset=["best", "second"]).groupBy("experiment")
    counts_df = grouped.agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    ids_df = (
        _pivot_top_runs(top_df)
        .select("experiment", "best_run_id", "second_run_id")
        .dropna()
    )
    return ids_df.join(counts_df, "experiment", "left").fillna(0, list(conditions))


def aggregate_run_logs(run_logs_df: DataFrame) -> DataFrame:
    """Aggregate log events into one typed record per run.

    Each field uses its latest event. An invalid value yields null rather than an earlier value.
    """

    def get_latest(field: str, value: Column) -> Column:
        return F.max_by(value, F.when(F.col("field") == field, F.col("seq"))).alias(
            field
        )

    raw_value = F.col("param_value")
    int_value = F.when(raw_value.rlike(r"\A[0-9]{1,9}\z"), raw_value.try_cast("int"))
    return run_logs_df.groupBy("run_id").agg(
        F.max_by("experiment", "seq").alias("experiment"),
        *(get_latest(name, int_value) for name in _INTEGER_PARAMETERS),
        *(get_latest(name, finite_or_null("metric_value")) for name in _METRICS),
        F.max("logged_at").alias("last_logged_at"),
    )


def merge_accuracies(runs_df: DataFrame, run_logs_df: DataFrame) -> DataFrame:
    """Upsert each run's latest finite logged accuracy into `runs_df`, adding the `action` taken.

    Existing runs keep their other columns. New runs take their start time from their first log
    event and get sequence numbers after all existing runs, in the order of those events.
    """
    is_accuracy = (F.col("field") == "accuracy") & is_finite("metric_value")
    updates_df = run_logs_df.groupBy("run_id").agg(
        F.max_by("experiment", "seq").alias("logged_experiment"),
        F.max_by("metric_value", F.when(is_accuracy, F.col("seq"))).alias(
            "logged_accuracy"
        ),
        F.min("seq").alias("first_call"),
        F.min("logged_at").alias("first_logged_at"),
    )
    max_seq = runs_df.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    seq_offset = F.col("first_call") - run_logs_df.agg(F.min("seq")).scalar() + 1
    action = (
        F.when(F.col("is_stored").isNull(), "inserted")
        .when(F.col("logged_accuracy").isNotNull(), "updated")
        .otherwise("kept")
    )
    merged_df = runs_df.withColumn("is_stored", F.lit(True)).join(
        updates_df, "run_id", "full"
    )
    return merged_df.withColumns(
        {
            "seq": F.coalesce("seq", max_seq + seq_offset),
            "experiment": F.coalesce("experiment", "logged_experiment"),
            "started_at": F.coalesce("started_at", "first_logged_at"),
            "accuracy": F.coalesce("logged_accuracy", finite_or_null("accuracy")),
            "action": action,
        }
    ).select(*runs_df.columns, "action")
