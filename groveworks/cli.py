"""Command-line interface with one subcommand per job, taking input, registry and output paths."""

from __future__ import annotations

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groveworks.datasets import DATASETS, FRAUD, IRIS, Dataset, TrainingLimits
from groveworks.errors import GroveworksError
from groveworks.jobs import ingest, lifecycle, serving, sweeps
from groveworks.operators.aliases import PRODUCTION
from groveworks.operators.evaluation import model_report
from groveworks.operators.scoring import score
from groveworks.plans.catalog import PLANS, writes_tables
from groveworks.registry import ModelVersion, Registry
from groveworks.session import build_session, repartition_if_small
from groveworks.sources import schemas, text_files
from groveworks.sources.csv_files import read_csv
from groveworks.sources.labelled import (
    FORMATS,
    is_csv,
    read_labelled,
    with_inferred_numeric_features,
)
from groveworks.sources.literal import create_literal_df
from groveworks.sources.sinks import write_table
from groveworks.sources.tables import read_parquet, stream_parquet
from groveworks.streaming import ingest as stream_ingest
from groveworks.streaming import serving as stream_serving
from groveworks.streaming.retraining import MIN_GROWTH, retrain_on_arrival

log = logging.getLogger("groveworks")

SHOWN_DECIMALS = 4

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_OPTIONS = {
    "dataset": {"choices": list(DATASETS), "help": "the classification problem"},
    "plan": {
        "choices": list(PLANS),
        "metavar": "PLAN",
        "help": "a name that `plans` lists",
    },
    "--input": {"required": True, "help": "file or folder to read"},
    "--data": {
        "required": True,
        "help": "folder that holds the tables as <name>.parquet",
    },
    "--registry": {
        "required": True,
        "help": "folder with the runs, versions, aliases and models",
    },
    "--output": {
        "required": True,
        "help": "folder for the results; give it again to resume",
    },
    "--format": {
        "choices": FORMATS,
        "help": "input format, if its ending does not tell",
    },
    "--synthetic-if-missing": {
        "action": "store_true",
        "help": "make rows up if there is no input",
    },
    "--infer-features": {
        "action": "store_true",
        "help": "learn from all numeric input columns",
    },
    "--max-training-rows": {
        "type": int,
        "default": TrainingLimits.max_training_rows,
        "help": "the most rows that trees learn from; 0 for all (default: %(default)s)",
    },
    "--max-bins": {
        "type": int,
        "default": TrainingLimits.max_bins,
        "help": "candidate thresholds per number (default: %(default)s)",
    },
    "--trees-per-sample": {
        "type": int,
        "default": TrainingLimits.trees_per_sample,
        "help": "trees per bootstrap sample under balanced_subsample (default: %(default)s)",
    },
    "--min-growth": {
        "type": float,
        "default": MIN_GROWTH,
        "help": "retrain once the rows have grown by this share (default: %(default)s)",
    },
    "--param": {
        "action": "append",
        "default": [],
        "metavar": "NAME=TEXT",
        "help": "a parameter",
    },
    "--metric": {
        "action": "append",
        "default": [],
        "metavar": "NAME=NUMBER",
        "help": "a metric",
    },
    "--setting": {
        "required": True,
        "help": "one of the dataset's run names, like n200_d10",
    },
    "--experiment": {"help": "by default the dataset's own"},
    "--model-name": {"help": "by default the dataset's own"},
    "--alias": {
        "default": PRODUCTION,
        "help": "the alias to use (default: %(default)s)",
    },
    "--run-id": {"required": True, "help": "the id of a run"},
    "--version": {"required": True, "type": int, "help": "a registered version"},
    "--model": {
        "required": True,
        "help": "models:/<name>@<alias>, models:/<name>/<version>, runs:/<run_id>/model or a path",
    },
    "--json-lines": {
        "action": "store_true",
        "help": "read one JSON body per line, not Parquet",
    },
    "--every": {"help": "keep running with a batch this often, like '1 minute'"},
    "--follow": {
        "action": "store_true",
        "help": "pick up a moved alias without a restart",
    },
    "--show": {"type": int, "default": 20, "help": "number of result rows to print"},
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting that overrides the library's defaults",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return decorator


_LABELLED_INPUT = ("dataset", "--input", "--format", "--infer-features")
_LEARNER = ("--max-training-rows", "--max-bins", "--trees-per-sample")
_SCORING = ("--input", "--registry", "--output", "--alias")


@_register_command("ingest", "dataset", "--input", "--output")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a typed table and quarantine invalid lines."""
    lines_df = text_files.read_lines(spark, args.input)
    loaded_df = ingest.load_csv_lines(lines_df, DATASETS[args.dataset], args.output)
    return loaded_df.groupBy("status").count()


@_register_command("ingest-stream", "dataset", "--input", "--output", "--every")
def _ingest_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest CSV exports exactly once as they arrive in a directory."""
    lines_df = text_files.stream_lines(spark, args.input)
    dataset = DATASETS[args.dataset]
    return stream_ingest.ingest_csv_files(
        lines_df, dataset, args.output, args.every
    ).result()


@_register_command(
    "sweep", *_LABELLED_INPUT, *_LEARNER, "--synthetic-if-missing", "--output"
)
def _sweep(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, save and evaluate one forest per hyperparameter set, and report on the best."""
    dataset = _resolve_dataset(spark, args)
    df = read_labelled(
        spark, args.input, dataset, args.format, args.synthetic_if_missing
    )
    if dataset.name == FRAUD.name:
        return sweeps.run_fraud_sweep(df, args.output, dataset).summary
    return sweeps.run_sweep_with_preview(df, dataset, args.output)


@_register_command("promote", *_LABELLED_INPUT, *_LEARNER, "--registry", "--output")
def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Log a sweep's runs to the registry and promote the best model to production."""
    dataset = _resolve_dataset(spark, args)
    registry = Registry(spark, args.registry)
    df = read_labelled(spark, args.input, dataset, args.format)
    return lifecycle.train_and_promote(df, dataset, registry, args.output).summary()


@_register_command(
    "promote-stream",
    *(
        "dataset",
        "--input",
        *_LEARNER,
        "--min-growth",
        "--registry",
        "--output",
        "--every",
    ),
)
def _promote_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain as labelled Parquet files arrive; promote unless the production model is better."""
    dataset = _resolve_dataset(spark, args)
    registry = Registry(spark, args.registry)
    df = stream_parquet(spark, args.input, dataset.schema)
    stream = retrain_on_arrival(
        df, dataset, registry, args.output, args.every, args.min_growth
    )
    return stream.result()


@_register_command(
    "challenge", *_LABELLED_INPUT, *_LEARNER, "--setting", "--registry", "--output"
)
def _challenge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a challenger and promote it only if it beats production on the same test set."""
    dataset = _resolve_dataset(spark, args)
    registry = Registry.existing(spark, args.registry)
    params = dataset.setting(args.setting)
    df = read_labelled(spark, args.input, dataset, args.format)
    return lifecycle.challenge_production(df, dataset, params, registry, args.output)


@_register_command(
    "rollback",
    *_LABELLED_INPUT,
    "--experiment",
    "--model-name",
    "--registry",
    "--output",
)
def _rollback(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate the production model, promote the second-best run, then roll back to the best."""
    dataset = _resolve_dataset(spark, args)
    return lifecycle.run_rollback_drill(
        read_labelled(spark, args.input, dataset, args.format),
        dataset,
        args.experiment or dataset.experiment,
        _model_name(args),
        Registry.existing(spark, args.registry),
        args.output,
        must_roll_back=True,
    )


@_register_command("runs", "dataset", "--experiment", "--registry")
def _list_runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List an experiment's runs by descending accuracy."""
    experiment = args.experiment or DATASETS[args.dataset].experiment
    return (
        Registry.existing(spark, args.registry)
        .ranked_runs(experiment)
        .orderBy("rank_no")
    )


@_register_command(
    "log", "dataset", "--experiment", "--run-id", "--param", "--metric", "--registry"
)
def _log_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Log named parameters and metrics for a run."""
    registry = Registry(spark, args.registry)
    experiment = DATASETS[args.dataset].experiment
    values = (_parse_key_value_pairs(args.param), _parse_key_value_pairs(args.metric))
    registry.log_values(
        args.run_id, args.experiment or experiment, uuid.uuid4().hex, *values
    )
    return (
        registry.table("run_logs").filter(F.col("run_id") == args.run_id).orderBy("seq")
    )


@_register_command("register", "dataset", "--model-name", "--run-id", "--registry")
def _register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register a run as the model's next version."""
    registry = Registry.existing(spark, args.registry)
    model_name = _model_name(args)
    model = registry.load_run(args.run_id)
    version = registry.register(model_name, args.run_id, operation=uuid.uuid4().hex)
    return _describe_model_version(
        spark, model_name, ModelVersion(version, args.run_id, model)
    )


@_register_command(
    "alias", "dataset", "--model-name", "--alias", "--version", "--registry"
)
def _alias(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Point an alias at a version after verifying that its model loads."""
    registry = Registry.existing(spark, args.registry)
    model_name = _model_name(args)
    target = registry.load_version(model_name, args.version)
    registry.set_alias(
        model_name, args.alias, target.version, operation=uuid.uuid4().hex
    )
    return _describe_model_version(spark, model_name, target)


@_register_command("status", "dataset", "--model-name", "--alias", "--registry")
def _check_status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check that an alias resolves to a loadable model."""
    registry = Registry.existing(spark, args.registry)
    model_name = _model_name(args)
    return _describe_model_version(
        spark, model_name, registry.load_alias(model_name, args.alias)
    )


@_register_command("evaluate", *_LABELLED_INPUT, "--model", "--registry")
def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report per-class metrics for a saved model on labelled data."""
    dataset = _resolve_dataset(spark, args)
    registry = Registry.existing(spark, args.registry)
    df = dataset.labelled(read_labelled(spark, args.input, dataset, args.format))
    return model_report(
        score(repartition_if_small(df), registry.load_uri(args.model)), dataset
    )


@_register_command("serve", *_SCORING, "--json-lines")
def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score iris requests with the aliased model, rejecting invalid requests."""
    registry = Registry.existing(spark, args.registry)
    if args.json_lines:
        requests_df = text_files.read_json_requests(spark, args.input)
    else:
        requests_df = read_parquet(spark, args.input, schemas.IRIS_REQUESTS)
    return serving.serve_requests(requests_df, IRIS, registry, args.output, args.alias)


@_register_command("serve-stream", *_SCORING, "--json-lines", "--every", "--follow")
def _serve_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process iris scoring requests exactly once as they arrive in a directory."""
    registry = Registry.existing(spark, args.registry)
    if args.json_lines:
        requests_df = text_files.stream_json_requests(spark, args.input)
    else:
        requests_df = stream_parquet(spark, args.input, schemas.IRIS_REQUESTS)
    return stream_serving.serve_requests(
        requests_df, IRIS, registry, args.output, args.every, args.alias, args.follow
    ).result()


@_register_command("score", *_SCORING, "--format")
def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify new transactions as fraud or normal with the aliased model."""
    registry = Registry.existing(spark, args.registry)
    if is_csv(args.input, args.format):
        transactions_df = read_csv(spark, args.input, FRAUD, labelled=False)
    else:
        transactions_df = read_parquet(spark, args.input, schemas.INCOMING_TXNS)
    return serving.score_transactions(
        transactions_df, registry, args.output, args.alias
    )


@_register_command("score-stream", *_SCORING, "--every")
def _score_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score transactions as they arrive in a directory, keeping one prediction for each."""
    registry = Registry.existing(spark, args.registry)
    transactions_df = stream_parquet(spark, args.input, schemas.INCOMING_TXNS)
    return stream_serving.score_transactions(
        transactions_df, registry, args.output, args.every, args.alias
    ).result()


@_register_command("run", "plan", "--data", "--output")
def _run_plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in plan on a data directory and write its `result` table."""
    plan_kwargs = {"output": args.output} if writes_tables(args.plan) else {}
    return write_table(
        PLANS[args.plan](spark, args.data, **plan_kwargs), f"{args.output}/result"
    )


def _resolve_dataset(spark: SparkSession, args: argparse.Namespace) -> Dataset:
    """Return the named dataset with command-line overrides applied."""
    dataset = DATASETS[args.dataset]
    if getattr(args, "infer_features", False):
        dataset = with_inferred_numeric_features(
            spark, args.input, dataset, args.format
        )
    if "max_bins" in args:
        limits = TrainingLimits(
            args.max_training_rows or None, args.max_bins, args.trees_per_sample
        )
        dataset = replace(dataset, learner=limits)
    return dataset


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return {name: value for name, _, value in (pair.partition("=") for pair in pairs)}


def _model_name(args: argparse.Namespace) -> str:
    return args.model_name or DATASETS[args.dataset].model_name


def _describe_model_version(
    spark: SparkSession, model_name: str, held: ModelVersion
) -> DataFrame:
    row = (model_name, held.version, held.run_id, len(held.model.tree_sizes))
    return create_literal_df(
        spark, [row], "model_name string, version bigint, run_id string, trees int"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="groveworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "--show", "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)
    subparsers.add_parser("plans", help="List the ready-made plans.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark_conf = _parse_key_value_pairs(args.conf)
    try:
        result_df = args.run(
            build_session(f"groveworks {args.command}", settings=spark_conf), args
        )
    except GroveworksError as error:
        log.error("%s", error)
        return 1
    double_cols = [name for name, dtype in result_df.dtypes if dtype == "double"]
    rounded_df = result_df.withColumns(
        {col: F.round(col, SHOWN_DECIMALS) for col in double_cols}
    )
    rounded_df.show(args.show, truncate=False)
    return 0
