"""Command-line interface: ``halfstar <job> <input folder> <output folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from fractions import Fraction
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from halfstar.model.settings import DEFAULT_SETTINGS, Settings
from halfstar.model.terms import make_grid
from halfstar.operators.sampling import Sample
from halfstar.operators.staging import staging_scope
from halfstar.plans import (
    any_table,
    consolidation,
    evaluation,
    graph,
    ingest,
    learning,
    merges,
    profiles,
    quality,
    recommending,
    reports,
    selection,
    serving,
    splits,
    study,
    training,
    updates,
    validation,
)
from halfstar.session import build_session
from halfstar.sources.results import Results
from halfstar.streaming import effects, personal, ratings, requests

Job = Callable[..., DataFrame]

JOB_MODULES = (
    study,
    ingest,
    quality,
    merges,
    splits,
    training,
    consolidation,
    updates,
    selection,
    validation,
    evaluation,
    reports,
    profiles,
    serving,
    recommending,
    learning,
    graph,
    any_table,
    ratings,
    effects,
    requests,
    personal,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
# These jobs already publish the rows they return, so writing them again would be redundant.
_SELF_PUBLISHING_JOBS = {
    study.prepare_datasets,
    ingest.read_archive_members,
    ingest.ingest_rating_files,
    ingest.ingest_movie_files,
    ingest.import_csv_table,
    ingest.export_joined_csv,
    any_table.study_any_table,
    any_table.study_line_prices,
    merges.merge_catalogue_lines,
    merges.merge_rating_feed,
    splits.split_holdout,
    splits.split_tuning,
    training.fit_final_model,
    training.export_training_table,
    evaluation.score_holdout,
    serving.predict_requests,
    requests.stream_predict_requests,
}


def run_job(
    spark: SparkSession, job: Job, input_dir: str, out_dir: str, **options
) -> DataFrame:
    """Run a job and publish its result as ``returned/<job>``, unless the job publishes it itself."""
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    result = job(spark, input_dir, **options)
    if job in _SELF_PUBLISHING_JOBS:
        return result
    return Results(spark, out_dir).write(f"returned/{job.__name__}", result)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse arguments, run the job, show the first result rows and clean up staged data."""
    args = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    parameters = inspect.signature(job).parameters
    options = {
        name: args[name] for name in _get_job_options(job) if args[name] is not None
    }
    if "settings" in parameters and any(
        args[name] is not None for name in _STUDY_OPTIONS
    ):
        options["settings"] = _build_study_settings(args)
    spark = build_session(args["master"], dict(args["conf"]))
    with staging_scope():
        result = run_job(spark, job, args["input_dir"], args["out_dir"], **options)
        result.show(args["show"], truncate=60)


def _build_study_settings(args: Mapping[str, Any]) -> Settings:
    def build_sample_spec(name: str) -> Sample:
        overrides = {field: args[f"{name}_{field}"] for field in ("seed", "share")}
        return replace(
            getattr(DEFAULT_SETTINGS, name),
            **{k: v for k, v in overrides.items() if v is not None},
        )

    lambdas = {term: float(text) for term, text in args["lam"] or ()}
    grids = {
        term: make_grid(*map(float, text.split(":")))
        for term, text in args["grid"] or ()
    }
    return Settings(
        build_sample_spec("holdout"), build_sample_spec("tuning"), lambdas, grids
    )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        parameters = list(inspect.signature(job).parameters)
        subparser.add_argument(
            "input_dir", metavar=parameters[1], help="the folder to read"
        )
        subparser.add_argument(
            "out_dir", help="the folder in which results are published"
        )
        option_specs = _get_job_options(job)
        if "settings" in parameters:
            option_specs |= _STUDY_OPTIONS
        for option, spec in option_specs.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **spec)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting; may be repeated",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
    return parser


def _get_job_options(job: Job) -> dict[str, dict[str, Any]]:
    """Build an argparse option spec for each job-specific parameter from its type annotation."""
    type_hints, options = get_type_hints(job), {}
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name in ("out_dir", "settings"):
            continue
        arg_type = type_hints[name]
        required = parameter.default is parameter.empty
        if get_origin(arg_type) is UnionType:
            arg_type = get_args(arg_type)[0]
        default = (
            None if required or parameter.default in (None, ()) else parameter.default
        )
        spec = {
            "required": required,
            "help": _OPTION_HELP.get(name, default and f"usually {default}"),
        }
        if get_origin(arg_type) is Sequence:
            arg_type, spec["nargs"] = get_args(arg_type)[0], "+"
        if arg_type is bool:
            spec["action"] = argparse.BooleanOptionalAction
        else:
            spec["type"] = (
                date.fromisoformat
                if arg_type is date
                else getattr(arg_type, "parse", arg_type)
            )
        options[name] = spec
    return options


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


_OPTION_HELP = {
    "every": "keep running at this interval, e.g. '1 minute'",
    "cut_off": "the first day to predict, e.g. 2024-01-01",
}
_PER_TERM_OPTION = {"type": _setting, "action": "append"}
_STUDY_OPTIONS = {
    "holdout_seed": {"type": int, "help": "the seed of the hold-out draw"},
    "holdout_share": {
        "type": Fraction,
        "help": "the share that is held out, e.g. 1/10",
    },
    "tuning_seed": {"type": int, "help": "the seed of the tuning draw"},
    "tuning_share": {
        "type": Fraction,
        "help": "the share of the rest that tuning tests on",
    },
    "lam": {
        **_PER_TERM_OPTION,
        "metavar": "TERM=LAMBDA",
        "help": "fix a lambda; may be repeated",
    },
    "grid": {
        **_PER_TERM_OPTION,
        "metavar": "TERM=FIRST:LAST:STEP",
        "help": "the lambdas to try",
    },
}
