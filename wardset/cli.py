"""Command-line interface. Run as ``python -m wardset JOB --source FOLDER`` or via spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wardset.clinical.build import CachedVectors, ComputedVectors
from wardset.clinical.schema import DATABASE_TABLES, DEFAULT_DROP_COLUMNS
from wardset.clinical.settings import Settings
from wardset.imaging.decoders import MAX_IMAGE_BYTES
from wardset.imaging.models import PATCH_MODEL, load_onnx_model
from wardset.operators.cohort import CohortRules
from wardset.operators.embeddings import Embedder
from wardset.plans import (
    audits,
    cleaning,
    cohort,
    database,
    embeddings,
    evaluation,
    exploration,
    extraction,
    features,
    graph,
    images,
    integrity,
    learning,
    lookahead,
    splits,
    streams,
    tasks,
)
from wardset.session import start_session
from wardset.sources.saved import save_table

_JOB_MODULES = (
    exploration,
    cleaning,
    cohort,
    extraction,
    database,
    integrity,
    graph,
    images,
    embeddings,
    tasks,
    lookahead,
    splits,
    audits,
    features,
    learning,
    evaluation,
    streams,
)

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in ``modules`` that take ``spark``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if "spark" in inspect.signature(job).parameters
    }


JOBS = discover_jobs(*_JOB_MODULES)

# Job parameters passed through as strings, mapped to their help text.
_TEXT_OPTIONS = {
    "source": "the folder of tables, or catalog:NAMESPACE",
    "predictions": "where the table model_predictions is, if not in the source",
    "inbox": "the folder below which new files arrive",
    "delivery": "a Parquet file or folder of new or corrected rows",
    "output": "the folder to save in",
    "interval": "keep running and look for new files this often, such as '1 minute'",
    "image_folder": "read images from this folder, or buckets:FOLDER, and not from cxr_files",
    "model_file": "an ONNX file with the feature model",
}

_HOURS_OPTION = {"type": lambda hours: timedelta(hours=int(hours)), "metavar": "HOURS"}

# Other job parameters, mapped to their ``argparse`` settings.
_OPTIONS = {
    "max_image_bytes": {
        "type": int,
        "help": "the most memory for the samples of one image",
    },
    "buckets": {"type": int, "help": "how many buckets a new or compacted store gets"},
    "mirror": {
        "action": "store_true",
        "help": "withdraw stored files that the source lacks",
    },
    "trust_event_times": {"action": "store_true", "help": "do without recording times"},
    "window_hours": {"type": int, "help": "how far the recent figures look back"},
    "hops": {"type": int, "help": "how many links away from the patient to go"},
    "neighbours": {"type": int, "help": "the most neighbours per node and table"},
}

# Task fields that can be overridden from the command line.
_TASK_OPTIONS = {
    "target": {"help": "the name of the label column"},
    "horizon": _HOURS_OPTION,
    "labels": {
        "nargs": "+",
        "help": "the dictionary labels of the procedures that count",
    },
    "finding": {"help": "the findings column to look for"},
    "uncertain": {
        "choices": ["ones", "zeros"],
        "help": "what uncertain findings count as",
    },
    "top_k": {"type": int, "help": "how many ranked guesses count"},
}


def main(
    arguments: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: JobRegistry = JOBS,
    **more_options: dict,
) -> None:
    """Run the job specified in ``arguments`` and print the first rows of its result.

    ``more_options`` maps any additional parameters of ``jobs`` to their ``argparse`` settings.
    """
    more_options = _OPTIONS | more_options
    options = _build_parser(jobs, more_options).parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardset").setLevel(logging.INFO)
    spark = spark or start_session(
        SparkSession.builder.appName(f"wardset {options.job}")
    )

    job = jobs[options.job]
    parameters = inspect.signature(job).parameters
    passthrough_names = [
        name for name in (*_TEXT_OPTIONS, *more_options) if name in parameters
    ]
    job_kwargs = {name: getattr(options, name) for name in passthrough_names}
    if "settings" in parameters:
        job_kwargs["settings"] = _build_settings(options)
    if "embedder" in parameters:
        job_kwargs["embedder"] = _build_embedder(spark, options)
    if "vectors" in parameters:
        computed = ComputedVectors(
            _build_embedder(spark, options), options.image_folder
        )
        job_kwargs["vectors"] = {"computed": computed, "cached": CachedVectors()}.get(
            options.vectors
        )

    if "task" in parameters:
        task_options = {name: getattr(options, name, None) for name in _TASK_OPTIONS}
        overrides = {
            name: value for name, value in task_options.items() if value is not None
        }
        job_kwargs["task"] = replace(parameters["task"].default, **overrides)
    if "text" in parameters and options.text:
        job_kwargs |= {"text": options.text, "parameters": options.parameters}

    result = job(spark, **job_kwargs)
    if options.output and "output" not in parameters:
        result = save_table(result, options.output, options.job)
    result.show(options.rows, truncate=40)


def _build_parser(
    jobs: JobRegistry, more_options: dict[str, dict]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("wardset")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        _add_options(subparser, job)
        for key, parameter in inspect.signature(job).parameters.items():
            if key in more_options:
                subparser.add_argument(
                    _to_flag(key), default=parameter.default, **more_options[key]
                )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the command-line options that apply to ``job``, based on its signature."""
    parameters = inspect.signature(job).parameters
    supported_options = {"output", *parameters}
    if "embedder" in parameters or "vectors" in parameters:
        supported_options.add("model_file")
        max_bytes_kwargs = _OPTIONS["max_image_bytes"]
        parser.add_argument(
            "--max-image-bytes", default=MAX_IMAGE_BYTES, **max_bytes_kwargs
        )
    if "vectors" in parameters:
        supported_options.add("image_folder")
        vector_modes = ["computed", "cached", "none"]
        parser.add_argument("--vectors", choices=vector_modes, default="computed")
    for name, help_text in _TEXT_OPTIONS.items():
        if name in supported_options:
            required = (
                name in parameters
                and parameters[name].default is inspect.Parameter.empty
            )
            parser.add_argument(_to_flag(name), required=required, help=help_text)
    if "settings" in parameters:
        _add_settings_options(parser)
    if "task" in parameters:
        for name in (field.name for field in fields(parameters["task"].default)):
            if name in _TASK_OPTIONS:
                parser.add_argument(_to_flag(name), **_TASK_OPTIONS[name])
    if "text" in parameters:
        parser.add_argument(
            "--text", help="SQL with tables as {name} and parameters as :name"
        )
        parser.add_argument(
            "--parameters", type=json.loads, default={}, help="a JSON object"
        )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )


def _add_settings_options(parser: argparse.ArgumentParser) -> None:
    for rule in fields(CohortRules):
        parser.add_argument(
            _to_flag(rule.name),
            type=int,
            default=rule.default,
            help=f"default {rule.default}",
        )
    parser.add_argument("--tables", nargs="+", choices=DATABASE_TABLES, metavar="TABLE")
    parser.add_argument(
        "--drop",
        nargs="*",
        metavar="TABLE.COLUMN",
        help="instead of the default drop lists",
    )
    parser.add_argument("--numeric-match", choices=["text", "value"], default="text")


def _build_settings(options: argparse.Namespace) -> Settings:
    drop_columns = dict(DEFAULT_DROP_COLUMNS) if options.drop is None else {}
    for entry in options.drop or ():
        table, _, column = entry.partition(".")
        drop_columns.setdefault(table, []).append(column)
    rules = CohortRules(*(getattr(options, rule.name) for rule in fields(CohortRules)))
    return Settings(
        rules,
        tuple(options.tables or DATABASE_TABLES),
        drop_columns,
        options.numeric_match,
    )


def _build_embedder(spark: SparkSession, options: argparse.Namespace) -> Embedder:
    model = (
        load_onnx_model(spark, options.model_file)
        if options.model_file
        else PATCH_MODEL
    )
    return Embedder(model, max_image_bytes=options.max_image_bytes)


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
