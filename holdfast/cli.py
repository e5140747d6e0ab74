"""Run retention jobs from the command line. Each command prints a JSON summary of what it did."""

from __future__ import annotations

import importlib
import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from holdfast import queries
from holdfast.models.candidates import DEFAULT_CANDIDATES, Candidates
from holdfast.models.registry import ModelRegistry
from holdfast.operators.encoding import Recipe
from holdfast.operators.run_history import ARCHIVED, PRODUCTION, STAGING
from holdfast.operators.stability import PSI_THRESHOLD
from holdfast.plans import lifecycle
from holdfast.plans.preprocessing import FeatureTable, ingest_export
from holdfast.plans.promotion import promote_if_better
from holdfast.plans.reports import Reporter
from holdfast.plans.requests import predict_batches
from holdfast.plans.training import (
    COMBINED,
    FEATURES_ONLY,
    TrainingJob,
    evaluate_production,
    retraining_table,
    train_classes,
    train_from_csv,
)
from holdfast.session import build_session
from holdfast.sources.billing_export import read_lines
from holdfast.sources.datasets import read_dataset, try_read_dataset, write_dataset
from holdfast.sources.version_store import VersionStore
from holdfast.telecom import KEY, LABEL

_CANDIDATES = {candidate.name: candidate for candidate in DEFAULT_CANDIDATES}

# Options for all commands. Those without a default are required unless marked with "?" in _COMMANDS.
_OPTIONS = {
    "data": {"help": "the folder that holds the service's tables"},
    "export": {
        "nargs": "+",
        "help": "places to look for billing CSV files; the first that exists is read",
    },
    "raw": {"help": "the raw subscriber table, as Parquet or CSV"},
    "baseline": {"help": "the feature table that the model was trained on"},
    "production": {"help": "the table of served records"},
    "dataset": {"help": "any Parquet or CSV table"},
    "payloads": {"help": "the table of raw request bodies"},
    "test": {"help": "a labelled table of features"},
    "store": {"help": "the folder of dataset versions"},
    "digest": {"help": "the digest of a stored dataset version"},
    "registry": {"help": "the folder of runs, models and versions"},
    "output": {"help": "the folder to write into"},
    "version": {"type": int, "help": "a registered version"},
    "name": {"default": "dataset", "help": "the name to record it under"},
    "format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "mode": {"choices": [FEATURES_ONLY, COMBINED], "default": FEATURES_ONLY},
    "stage": {"choices": [STAGING, PRODUCTION, ARCHIVED], "default": STAGING},
    "candidates": {
        "nargs": "+",
        "choices": list(_CANDIDATES),
        "default": list(_CANDIDATES),
    },
    "threshold": {
        "type": float,
        "default": PSI_THRESHOLD,
        "help": "the stability index that counts as drift",
    },
    "features": {"nargs": "+", "help": "the numeric columns to predict from"},
    "key": {"default": KEY, "help": "a column that tells the rows apart"},
    "sparse": {
        "action": "store_true",
        "default": False,
        "help": "store the indicators as one vector",
    },
    "target": {"default": LABEL, "help": "the label column"},
}


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``holdfast.queries``, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{queries.__name__}.{module_name}")
        for module_name in module_names
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def run(spark: SparkSession, args: Namespace) -> dict:
    """Run a built-in job over the service's tables and write its result."""
    job = get_available_jobs()[args.job]
    path = f"{args.output}/result"
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    return {
        "result": path,
        "rows": write_dataset(job(spark, args.data, **job_kwargs), path).count(),
    }


def ingest(spark: SparkSession, args: Namespace) -> dict:
    """Parse billing CSV files into a typed subscriber table."""
    return {
        "rows": ingest_export(read_lines(spark, args.export), args.output, KEY).count()
    }


def features(spark: SparkSession, args: Namespace) -> dict:
    """Write the encoded table and the feature table."""
    table = FeatureTable.build(
        read_dataset(spark, args.raw),
        args.output,
        file_format=args.format,
        sparse=args.sparse,
    )
    return {"features": table.features}


def snapshot(spark: SparkSession, args: Namespace) -> dict:
    """Store a version of a dataset."""
    return asdict(
        VersionStore(spark, args.store).store(
            args.name, read_dataset(spark, args.dataset)
        )
    )


def train(spark: SparkSession, args: Namespace) -> dict:
    """Compare the classifiers on a raw table and register the best."""
    job = TrainingJob(
        ModelRegistry(spark, args.registry),
        args.output,
        candidates=_get_selected_candidates(args),
    )
    table = FeatureTable.build(
        read_dataset(spark, args.raw), args.output, sparse=args.sparse
    )
    return asdict(job.run(table).registration)


def train_label(spark: SparkSession, args: Namespace) -> dict:
    """Compare the classifiers on a binary or multiclass label and register the best. Boosting is binary only."""
    job = TrainingJob(
        ModelRegistry(spark, args.registry),
        args.output,
        candidates=_get_selected_candidates(args),
    )
    summary_df = train_classes(
        job, read_dataset(spark, args.dataset), args.target, args.features, args.key
    )
    return {"classes": [row.asDict() for row in summary_df.collect()]}


def train_csv(spark: SparkSession, args: Namespace) -> dict:
    """Train one classifier from a plain CSV with an inferred schema. No key column is required."""
    summary_df = train_from_csv(spark, args.raw, args.output, Recipe(label=args.target))
    return {"features": [row.asDict() for row in summary_df.collect()]}


def retrain(spark: SparkSession, args: Namespace) -> dict:
    """Retrain the classifiers, with or without production records, and register the best in a stage."""
    job = TrainingJob(
        ModelRegistry(spark, args.registry),
        args.output,
        args.stage,
        _get_selected_candidates(args),
    )
    mode, table = retraining_table(
        job, args.mode, args.raw, args.baseline, args.production
    )
    return {"mode": mode, **asdict(job.run(table).registration)}


def first_model(spark: SparkSession, args: Namespace) -> dict:
    """Restore a stored raw table, preprocess it, train, register and evaluate. Reuse the output folder to resume."""
    store = VersionStore(spark, args.store)
    registry = ModelRegistry(spark, args.registry)
    return lifecycle.first_model(
        store, args.digest, registry, args.output, _get_selected_candidates(args)
    )


def weekly(spark: SparkSession, args: Namespace) -> dict:
    """Check for drift, write the reports, retrain and stage the best model. Reuse the output folder to resume."""
    registry = ModelRegistry(spark, args.registry)
    return lifecycle.weekly_retraining(
        args.raw,
        args.production,
        registry,
        args.output,
        args.threshold,
        args.stage,
        _get_selected_candidates(args),
    )


def evaluate(spark: SparkSession, args: Namespace) -> dict:
    """Evaluate the Production model on a test set."""
    registry = ModelRegistry(spark, args.registry)
    test_df = read_dataset(spark, args.test)
    metrics_df = evaluate_production(registry, test_df, args.target, args.output)
    return {"classes": [row.asDict() for row in metrics_df.collect()]}


def promote(spark: SparkSession, args: Namespace) -> dict:
    """Promote a registered model version to Production."""
    return asdict(ModelRegistry(spark, args.registry).promote(args.version))


def challenge(spark: SparkSession, args: Namespace) -> dict:
    """Score a test set with Production and Staging, and promote Staging if it is more accurate."""
    comparison_df = promote_if_better(
        ModelRegistry(spark, args.registry), read_dataset(spark, args.test), args.target
    )
    return {"versions": [row.asDict() for row in comparison_df.collect()]}


def predict(spark: SparkSession, args: Namespace) -> dict:
    """Score batch requests with the Production model."""
    payloads_df = read_dataset(spark, args.payloads).distinct()
    responses_df = predict_batches(
        payloads_df, ModelRegistry(spark, args.registry), args.output
    )
    return dict(responses_df.groupBy("status").count().collect())


def monitor(spark: SparkSession, args: Namespace) -> dict:
    """Write the drift, quality and summary reports."""
    reporter = Reporter(spark, args.output, args.target)
    return reporter.summary(
        try_read_dataset(spark, args.baseline), try_read_dataset(spark, args.production)
    )


def quality(spark: SparkSession, args: Namespace) -> dict:
    """Write a data quality report for any table."""
    return Reporter(spark, args.output).quality(
        try_read_dataset(spark, args.dataset), args.name
    )


_COMMANDS = {
    run: "data output",
    ingest: "export output",
    features: "raw output format sparse",
    snapshot: "dataset store name",
    train: "raw registry output candidates sparse",
    train_label: "dataset target features key registry output candidates",
    train_csv: "raw output target",
    retrain: "mode raw baseline? production? registry output stage candidates",
    first_model: "store digest registry output candidates",
    weekly: "raw production registry output threshold stage candidates",
    evaluate: "test registry output target",
    promote: "registry version",
    challenge: "test registry target",
    predict: "payloads registry output",
    monitor: "baseline production output target",
    quality: "dataset output name",
}


def _get_selected_candidates(args: Namespace) -> Candidates:
    return [_CANDIDATES[name] for name in dict.fromkeys(args.candidates)]


def _add_job_argument(subparser: ArgumentParser) -> None:
    jobs = get_available_jobs()
    subparser.add_argument(
        "job", choices=list(jobs), metavar="JOB", help="one of the jobs below"
    )
    subparser.formatter_class = RawDescriptionHelpFormatter
    subparser.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in jobs.items()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="holdfast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, options in _COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if action is run:
            _add_job_argument(subparser)
        for option in options.split():
            option_kwargs = _OPTIONS[option.rstrip("?")]
            is_required = "default" not in option_kwargs and not option.endswith("?")
            subparser.add_argument(
                f"--{option.rstrip('?')}", required=is_required, **option_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    print(json.dumps(args.action(build_session(), args), indent=2))
