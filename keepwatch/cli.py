"""Command-line interface. Run ``python -m keepwatch``, or pass the package's ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keepwatch import catalog
from keepwatch.errors import KeepwatchError
from keepwatch.outputs import USER_SCORES
from keepwatch.plans import serving, streams
from keepwatch.plans.csv_intake import load_exports
from keepwatch.plans.load import run_load
from keepwatch.plans.recurring import run_update
from keepwatch.plans.training import run_training
from keepwatch.sources.exports import read_export_files
from keepwatch.sources.inputs import Inputs
from keepwatch.sources.store import Store


def _load(options: argparse.Namespace, store: Store) -> dict:
    inputs = Inputs(store.spark, options.data, options.rules)
    load_kwargs = {"strict": options.strict, "keep_extras": options.keep_extras}
    if not options.csv:
        return run_load(inputs, store, **load_kwargs)
    lines = read_export_files(store.spark, options.csv, multiline=options.multiline)
    return load_exports(lines, inputs, store, **load_kwargs)


def _train(options: argparse.Namespace, store: Store) -> dict:
    return run_training(store, options.sample)


def _refresh(options: argparse.Namespace, store: Store) -> dict:
    return _load(options, store) | run_training(store)


def _update(options: argparse.Namespace, store: Store) -> dict:
    return run_update(Inputs(store.spark, options.data), store)


def _score(_: argparse.Namespace, store: Store) -> dict:
    serving.publish_scores(store)
    return {USER_SCORES: store.path("tables", USER_SCORES)}


def _show(options: argparse.Namespace, store: Store) -> list:
    return [
        row.asDict(recursive=True)
        for row in store.read_table(options.table).take(options.rows)
    ]


def _status(_: argparse.Namespace, store: Store) -> dict:
    return serving.health(store)


def _predict(options: argparse.Namespace, store: Store) -> dict:
    user = serving.user(store, options.user)
    predictions = {
        "churn": serving.churn_scores(store, user),
        "watch_time": serving.watch_time_scores(store, user),
    }
    return {
        name: prediction_df.first().asDict()
        for name, prediction_df in predictions.items()
    }


def _follow(options: argparse.Namespace, store: Store) -> dict:
    inputs = Inputs(store.spark, options.data)
    streams.follow(options.job, inputs, store, options.landing, options.every)
    return {options.job: store.path("batched", options.job)}


def _run(options: argparse.Namespace, store: Store) -> dict:
    job = catalog.find_job(options.job)
    job_kwargs = (
        {"output_dir": store.root}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    output_path = store.path("results", options.job)
    job(store.spark, options.data, **job_kwargs).write.mode("overwrite").parquet(
        output_path
    )
    return {options.job: output_path}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keepwatch", description="Churn analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, help_text: str, *, reads_data: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=handler)
        if reads_data:
            subparser.add_argument(
                "--data", required=True, help="the folder of input tables"
            )
        subparser.add_argument("--store", required=True, help="the output location")
        return subparser

    load = add_command(
        "load", _load, "publish the clean users and the summary tables", reads_data=True
    )
    refresh = add_command("refresh", _refresh, "load, then train", reads_data=True)
    for command in (load, refresh):
        command.add_argument(
            "--csv",
            help="a CSV export, or a folder of them, to read instead of the subscribers",
        )
        command.add_argument(
            "--rules", help="a file or HTTP address to ask for the business rules first"
        )
        command.add_argument(
            "--multiline",
            action="store_true",
            help="quoted CSV fields may hold line breaks",
        )
        command.add_argument(
            "--keep-extras", action="store_true", help="carry unknown columns through"
        )
        command.add_argument(
            "--strict",
            action="store_true",
            help="refuse the load if any subscriber is invalid",
        )
    add_command(
        "update",
        _update,
        "merge the update feed and republish the load's outputs",
        reads_data=True,
    )
    add_command(
        "score",
        _score,
        "score all stored users with the saved models, without training",
    )
    show = add_command("show", _show, "print the first rows of a stored table")
    show.add_argument("table")
    show.add_argument("--rows", type=int, default=100, help="how many rows to print")
    train = add_command(
        "train", _train, "train the three models on the stored clean users"
    )
    train.add_argument(
        "--sample",
        type=int,
        help="fit the churn classifiers on a sample of this many users",
    )
    add_command("status", _status, "say whether the store and the models are there")
    add_command(
        "predict", _predict, "predict churn and watch time for one user"
    ).add_argument("user", type=int)
    follow = add_command(
        "follow",
        _follow,
        "run a streaming job on the files that land in a folder",
        reads_data=True,
    )
    follow.add_argument("job", choices=list(streams.STREAM_JOBS))
    follow.add_argument(
        "--landing", required=True, help="the folder of update files, or of CSV exports"
    )
    follow.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    run = add_command("run", _run, "run any job and store its result", reads_data=True)
    run.add_argument("job", choices=sorted(catalog.jobs()), metavar="job")
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code. The SparkSession uses the cluster's configuration."""
    options = _parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(catalog.jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keepwatch").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"keepwatch {options.command}").getOrCreate()
    try:
        result = options.action(options, Store(spark, options.store))
    except KeepwatchError as error:
        print(error, file=sys.stderr)
        return 1
    print(json.dumps(result, indent=2, ensure_ascii=False, default=str))
    return 0
