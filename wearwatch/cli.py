"""Command-line interface: ``python -m wearwatch <job> ...``. Options are derived from each job's function signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wearwatch.parameters import AutoencoderParams, ForestParams
from wearwatch.plans import (
    deployment,
    detection,
    fitting,
    ingest,
    scoring,
    tuning,
    updates,
)
from wearwatch.session import build_session
from wearwatch.streaming import alarms, monitoring, refresh
from wearwatch.streaming import ingest as stream_ingest
from wearwatch.streaming.job import StreamJob

JOBS: dict[str, Callable] = {
    "ingest-telemetry": ingest.ingest_telemetry,
    "ingest-labels": ingest.ingest_labels,
    "ingest": ingest.ingest_files,
    "prepare": ingest.prepare_model_input,
    "fit-scaler": ingest.save_scaler,
    "training-windows": ingest.save_training_windows,
    "forest-train": partial(detection.train_and_report, params=ForestParams()),
    "forest-holdout": partial(detection.evaluate_on_holdout, params=ForestParams()),
    "forest-study": partial(detection.study_files, params=ForestParams()),
    "forest-search": tuning.search_forests,
    "forest-tuned-holdout": tuning.tune_forest_and_evaluate,
    "forest-cross-validate": tuning.cross_validate_forest,
    "forest-fit": fitting.fit_forest,
    "forest-deploy": deployment.deploy_forest,
    "forest-per-fleet": fitting.fit_fleet_forests,
    "forest-baselines": scoring.save_baselines,
    "forest-predict": scoring.predict_with_forest,
    "forest-rescore": updates.rescore_forest,
    "autoencoder-train": partial(
        detection.train_and_report, params=AutoencoderParams()
    ),
    "autoencoder-holdout": partial(
        detection.evaluate_on_holdout, params=AutoencoderParams()
    ),
    "autoencoder-study": partial(
        detection.study_files, params=AutoencoderParams(patience=None)
    ),
    "autoencoder-search": tuning.search_autoencoders,
    "autoencoder-fit": fitting.fit_autoencoder,
    "autoencoder-deploy": deployment.deploy_autoencoder,
    "autoencoder-fine-tune": fitting.fine_tune_autoencoder,
    "autoencoder-per-fleet": fitting.fit_fleet_autoencoders,
    "autoencoder-predict": scoring.predict_with_autoencoder,
    "predict": detection.predict,
    "predict-per-fleet": deployment.predict_per_fleet,
    "compare-training": detection.compare_on_training,
    "compare-holdout": detection.compare_on_holdout,
    "watchlist": scoring.save_watchlist,
    "upsert-telemetry": updates.upsert_telemetry,
    "update-scaler": updates.update_scaler,
    "stream-files": stream_ingest.load_files,
    "stream-feed": stream_ingest.load_feed,
    "stream-forest-alarms": alarms.forest_alarms,
    "stream-autoencoder-alarms": alarms.autoencoder_alarms,
    "stream-first-alarms": alarms.first_alarm_notices,
    "stream-unit-status": monitoring.track_units,
    "stream-drift": monitoring.track_drift,
    "stream-outlier-rate": monitoring.track_outlier_rate,
    "stream-refresh": refresh.refreshing_detectors,
}

HELP = {
    "files": "folder of train_<fleet>.txt, test_<fleet>.txt and RUL_<fleet>.txt",
    "listing": 'JSON list of {"path": ..., "fleet_id": ..., "kind": "train", "test" or "labels"}',
    "train": "Parquet telemetry of units that ran to failure, or ingested readings",
    "test": "Parquet telemetry of held-out units, or ingested readings",
    "telemetry": "Parquet telemetry to score, or ingested readings, whose test files are scored",
    "forests": "the output folder of forest-per-fleet",
    "autoencoders": "the output folder of autoencoder-per-fleet",
    "stored": "Parquet telemetry that the table starts from",
    "labels": "Parquet table of unit_id and rul",
    "readings": "the readings table that ingest-telemetry writes",
    "feed": "Parquet table of messages",
    "inbox": "folder in which new files land",
    "model": "the model folder that forest-fit or autoencoder-fit writes",
    "forest": "tree table, such as model/trees of forest-fit",
    "baselines": "baseline table, such as model/baselines of forest-fit",
    "autoencoder": "tensor table, such as model/tensors of autoencoder-fit",
    "scaler": "the scaler table that fit-scaler writes",
    "offset": "raw score below which a reading is an outlier",
    "grid": "JSON object with a list of values for each parameter to search",
    "output": "folder for the job's tables",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearwatch", description="Early warning of machine failure, on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(getattr(job, "func", job)).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, allow_abbrev=False
        )
        for option, (annotation, default) in _get_job_options(job).items():
            required = default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=_make_converter(annotation),
                required=required,
                default=default,
                help=HELP.get(option, "default: %(default)s"),
            )
        if inspect.signature(job).return_annotation == "StreamJob":
            subparser.add_argument(
                "--every",
                help="keep running with this trigger interval, such as '1 minute'",
            )
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and show the first rows of its main output table."""
    job, arg_values = JOBS[args.job], vars(args)
    kwargs = {}
    for name, parameter in _get_job_parameters(job).items():
        if is_dataclass(parameter.default):
            kwargs[name] = replace(
                parameter.default,
                **{f.name: arg_values[f.name] for f in fields(parameter.default)},
            )
        else:
            kwargs[name] = arg_values[name]
    result = job(spark, **kwargs)
    if isinstance(result, StreamJob):
        result.run(
            **({"processingTime": args.every} if args.every else {"availableNow": True})
        )
        result = result.result()
    result.show(10)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wearwatch").setLevel(logging.INFO)
    try:
        run(
            build_session(
                args.master, dict(setting.split("=", 1) for setting in args.conf)
            ),
            args,
        )
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"wearwatch {args.job}: {error}\n")


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _get_job_options(job: Callable) -> dict[str, tuple[str, object]]:
    """Return each option's type annotation and default. Dataclass parameters expand to one option per field."""
    options = {}
    for name, parameter in _get_job_parameters(job).items():
        if is_dataclass(parameter.default):
            options |= {
                f.name: (f.type, getattr(parameter.default, f.name))
                for f in fields(parameter.default)
            }
        else:
            options[name] = (parameter.annotation, parameter.default)
    return options


def _make_converter(annotation: str) -> Callable[[str], object]:
    type_name, _, optional = annotation.partition(" | ")
    convert = {
        "str": str,
        "int": int,
        "float": float,
        "Grid": json.loads,
        "Listing": json.loads,
    }[type_name]
    return (
        (lambda text: None if text.lower() == "none" else convert(text))
        if optional
        else convert
    )
