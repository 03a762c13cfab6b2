"""Command-line interface to list jobs, run a job, analyse a raw archive, or evaluate a candidate model."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.promotion import PromotionRegistry
from halfstar.models.tuning import SWEEP_LAMBDAS
from halfstar.operators.sampling import Sampling
from halfstar.plans import (
    archive,
    evaluation,
    exploration,
    learning,
    maintenance,
    modelling,
    preparation,
    recommendations,
    replays,
    trends,
)
from halfstar.session import get_or_create_session
from halfstar.sources.archive import TextFiles
from halfstar.sources.outputs import Output

_MODULES = (
    archive,
    preparation,
    exploration,
    trends,
    modelling,
    evaluation,
    recommendations,
    learning,
    maintenance,
    replays,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:26}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = get_or_create_session(options.master, dict(options.conf))
    options.action(spark, options).show(options.show, truncate=40)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    overrides = {"sampling": _build_sampling(options), "model_dir": options.model}
    overrides |= {
        name: getattr(options, name) for name in ("seeds", "coverage", "exact")
    }
    job_kwargs = {name: value for name, value in overrides.items() if value}
    if unsupported := sorted(job_kwargs.keys() - job_params.keys()):
        raise SystemExit(f"{options.job} takes no {' and no '.join(unsupported)}")
    if "out_dir" in job_params:
        job_kwargs["out_dir"] = options.out
    result = job(spark, options.data, **job_kwargs)
    return Output(spark, options.out).write("result", result) if options.out else result


def _analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = TextFiles(options.ratings), TextFiles(options.movies)
    sampling = _build_sampling(options) or Sampling()
    return archive.analyse_archive(
        *inputs, Output(spark, options.out), options.lambdas, options.prune, sampling
    )


def _promote(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    events = spark.read.parquet(options.events)
    movies = spark.read.parquet(options.movies)
    return PromotionRegistry(Output(spark, options.out)).judge(
        options.current, options.candidate, events, movies
    )


def _build_sampling(options: argparse.Namespace) -> Sampling | None:
    overrides = {
        field.name: value
        for field in fields(Sampling)
        if (value := getattr(options, field.name)) is not None
    }
    return Sampling(**overrides) if overrides else None


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    common.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    splits = argparse.ArgumentParser(add_help=False)
    splits.add_argument("--seed", type=int, help="seed of all holdouts; 1 by default")
    splits.add_argument(
        "--holdout-share",
        dest="share",
        type=Fraction,
        help="share held out; 1/10 by default",
    )
    splits.add_argument(
        "--holdouts",
        dest="n_holdouts",
        type=int,
        help="holdouts to tune on; 5 by default",
    )

    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser(
        "run", parents=[common, splits], help="run one job over the input tables"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument("--out", help="folder for the job's outputs and its result")
    run.add_argument(
        "--model", help="folder of a saved model to score with, instead of fitting one"
    )
    run.add_argument(
        "--seeds", type=int, nargs="+", help="seeds under which to repeat the training"
    )
    run.add_argument(
        "--coverage",
        type=Fraction,
        help="share of ratings that a range should hold; 9/10 by default",
    )
    run.add_argument(
        "--exact",
        action="store_true",
        help="search exactly where the default is approximate",
    )
    run.set_defaults(action=_run)

    analyse = subparsers.add_parser(
        "analyse",
        parents=[common, splits],
        help="run the whole analysis on raw text files",
    )
    analyse.add_argument(
        "--ratings",
        required=True,
        help="file or folder of user::movie::rating::time lines",
    )
    analyse.add_argument(
        "--movies", required=True, help="file or folder of movie::title::genres lines"
    )
    analyse.add_argument(
        "--out", required=True, help="output folder; a rerun resumes from it"
    )
    analyse.add_argument(
        "--lambdas",
        type=float,
        nargs="+",
        default=SWEEP_LAMBDAS,
        help="shrinkages to try",
    )
    analyse.add_argument(
        "--no-prune",
        dest="prune",
        action="store_false",
        help="train on all users and movies",
    )
    analyse.set_defaults(action=_analyse)

    promote = subparsers.add_parser(
        "promote", parents=[common], help="judge a saved model against the live one"
    )
    promote.add_argument(
        "--current", required=True, help="folder of the saved model that is live"
    )
    promote.add_argument(
        "--candidate",
        required=True,
        help="folder of the saved model that may replace it",
    )
    promote.add_argument(
        "--events",
        required=True,
        help="Parquet feed events that neither model was fitted on",
    )
    promote.add_argument("--movies", required=True, help="Parquet catalogue")
    promote.add_argument(
        "--out", required=True, help="folder that records the trials and the live model"
    )
    promote.set_defaults(action=_promote)
    return parser
