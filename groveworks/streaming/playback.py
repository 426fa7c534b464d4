"""Replay historical tables through the streaming jobs to backtest a change.

Rows are appended unchanged, in stages, to a landing directory that the regular jobs read. Each
stage is written once, so an interrupted replay resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import Dataset
from groveworks.operators.aliases import PRODUCTION, STAGING
from groveworks.registry import Registry
from groveworks.session import coalesce_for_sketches
from groveworks.sources import files
from groveworks.sources.sinks import AppendOnlyTable
from groveworks.sources.tables import stream_parquet
from groveworks.streaming.retraining import retrain_on_arrival
from groveworks.streaming.serving import serve_requests

_POLL_INTERVAL = "500 milliseconds"


def replay_with_promotion(
    requests_df: DataFrame,
    dataset: Dataset,
    registry: Registry,
    promotion_time: datetime,
    output_dir: str,
) -> DataFrame:
    """Serve requests before `promotion_time`, stop, promote staging, restart and serve the rest.

    Return all responses. Both aliases are validated before the first request is served.
    """

    def serve_stage(stage: int, condition: Column) -> DataFrame:
        stream_df = _append_and_stream(
            requests_df.filter(condition), f"{output_dir}/inbox/requests", stage
        )
        return serve_requests(
            stream_df, dataset, registry, f"{output_dir}/serving"
        ).result()

    staging_version = registry.load_alias(dataset.model_name, STAGING).version
    job_id = files.get_or_create_job_id(registry.spark, output_dir)
    is_before_promotion = F.col("received_at") < F.lit(promotion_time)
    serve_stage(0, is_before_promotion)
    registry.set_alias(dataset.model_name, PRODUCTION, staging_version, job_id)
    return serve_stage(1, ~is_before_promotion)


def replay_with_retraining(
    samples_df: DataFrame,
    requests_df: DataFrame,
    dataset: Dataset,
    registry: Registry,
    output_dir: str,
    stages: int = 3,
) -> DataFrame:
    """Replay samples and requests in `stages` of similar size, retraining in between.

    Samples are replayed in key order and requests in time order. A single serving query runs from
    the first stage onward. Return all its responses, each produced by the model version that was
    in production when the request arrived.
    """
    spark = registry.spark
    sample_sort_key = F.col(dataset.key)
    request_sort_key = F.unix_seconds("received_at")
    boundaries = [
        _compute_stage_boundaries(samples_df, sample_sort_key, stages),
        _compute_stage_boundaries(requests_df, request_sort_key, stages),
    ]
    sample_boundaries, request_boundaries = files.get_or_create_json(
        spark, f"{output_dir}/borders.json", boundaries
    )
    with ExitStack() as stack:
        for stage in range(stages):
            new_samples_df = samples_df.filter(
                _assign_stage(sample_sort_key, sample_boundaries) == stage
            )
            stream_df = _append_and_stream(
                new_samples_df, f"{output_dir}/inbox/samples", stage
            )
            training_dir, has_more_stages = f"{output_dir}/training", stage < stages - 1
            retrain_on_arrival(
                stream_df, dataset, registry, training_dir, more_to_come=has_more_stages
            ).result()

            new_requests_df = requests_df.filter(
                _assign_stage(request_sort_key, request_boundaries) == stage
            )
            stream_df = _append_and_stream(
                new_requests_df, f"{output_dir}/inbox/requests", stage
            )
            if stage == 0:
                serving_stream = serve_requests(
                    stream_df,
                    dataset,
                    registry,
                    f"{output_dir}/serving",
                    _POLL_INTERVAL,
                    follow=True,
                )
                stack.enter_context(serving_stream)
            serving_stream.catch_up()
    return serving_stream.read()


def _append_and_stream(df: DataFrame, landing_dir: str, stage: int) -> DataFrame:
    """Append `df` to `landing_dir` and return a stream over that directory."""
    AppendOnlyTable(df.sparkSession, landing_dir, df.schema).append(
        df, f"stage-{stage}"
    )
    return stream_parquet(df.sparkSession, landing_dir, df.schema)


def _compute_stage_boundaries(
    df: DataFrame, sort_key: Column, stages: int
) -> list[int]:
    quantiles = [stage / stages for stage in range(1, stages + 1)]
    return (
        coalesce_for_sketches(df)
        .agg(F.percentile_approx(sort_key, quantiles))
        .first()[0]
        or []
    )[:-1]


def _assign_stage(sort_key: Column, boundaries: Sequence[int]) -> Column:
    return sum(((sort_key > boundary).cast("int") for boundary in boundaries), F.lit(0))
