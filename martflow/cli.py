"""Command-line interface with a subcommand per main workflow and ``run`` for individual jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martflow import project
from martflow.operators import checks
from martflow.plans import (
    analytics,
    artifacts,
    changes,
    deployment,
    impact_logs,
    incremental,
    learning,
    lineage,
    master,
    reports,
    shop,
)
from martflow.session import build_session
from martflow.sources.artifact_folder import read_artifacts
from martflow.sources.csv_folder import read_folder_lines
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse
from martflow.streaming import reviews as review_streams
from martflow.streaming import shop as shop_streams

_JOB_MODULES = (
    shop,
    deployment,
    incremental,
    analytics,
    learning,
    changes,
    impact_logs,
    artifacts,
    lineage,
    master,
    reports,
    shop_streams,
    review_streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for module in _JOB_MODULES for job in module.JOBS
}

_OPTIONS = {
    "data": "folder of source tables, each named NAME.parquet",
    "csv": "folder of CSV files, each named after its raw table",
    "target": "folder of stored tables",
    "artifacts": "folder in which projects exchange manifests and catalogs",
    "database": "catalog database in which to name the tables and views",
    "output": "new folder for the whole result as Parquet",
    "runs": "only these review runs, as comma-separated ids",
    "pull-requests": "only these pull requests, as comma-separated PROJECT#NUMBER",
}


def _parse_pull_request(text: str) -> tuple[str, int]:
    project_name, _, pr_number = text.rpartition("#")
    return project_name, int(pr_number)


_OPTION_TYPES = {
    "runs": lambda text: [int(run_id) for run_id in text.split(",")],
    "pull-requests": lambda text: [
        _parse_pull_request(pr_ref) for pr_ref in text.split(",")
    ],
}


def _accepts_target(job: Callable) -> bool:
    return "target" in inspect.signature(job).parameters


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)


def _list_jobs() -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a single job. Streaming jobs process the currently available files."""
    job = JOBS[args.job]
    result = (
        job(spark, args.data, args.target)
        if _accepts_target(job)
        else job(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)
    return True


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a folder of CSV files into the raw tables, quarantining invalid lines."""
    _show(
        deployment.csv_folder_load(spark, args.csv, args.target)
        .groupBy("table_name")
        .count()
    )
    return True


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build all models from the loaded raw tables, or from --data if given."""
    warehouse = Warehouse(spark, args.target)
    sources = Sources(spark, args.data) if args.data else warehouse
    _show(project.summarize(project.Build(sources.read, warehouse).all_models()))
    if args.database:
        deployment.register_in_catalog(sources, warehouse, args.database)
    return True


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the declared data quality checks on the latest build; exit with code 1 if any fail."""
    warehouse = Warehouse(spark, args.target)
    sources = Sources(spark, args.data) if args.data else warehouse
    models = project.Build(sources.read, warehouse, rebuild=False).all_models()
    check_results_df = deployment.store_check_results(models, warehouse)
    _show(check_results_df.orderBy("passed", "model"))
    passed = checks.all_passed(check_results_df)
    print("PASS" if passed else "FAIL")
    return passed


def _deploy(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load, build, check and publish; exit with code 1 if the artifacts are not published."""
    warehouse = Warehouse(spark, args.target)
    summary_df = deployment.deploy(
        read_folder_lines(spark, args.csv), warehouse, args.artifacts
    )
    if args.database:
        deployment.register_in_catalog(warehouse, warehouse, args.database)
    _show(summary_df)
    return summary_df.first().published


def _merge(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Refresh the master from the artifact folder and the exported edges in --data."""
    warehouse = Warehouse(spark, args.target)
    _show(artifacts.publish(read_artifacts(spark, args.artifacts), warehouse))
    published = artifacts.artifact_store(warehouse).read()
    master.merge_artifacts(
        published, warehouse, Sources(spark, args.data) if args.data else None
    )
    return True


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Store impact reports for all review runs, or only the selected ones."""
    filters = args.runs, args.pull_requests
    _show(reports.change_impact_report(spark, args.data, args.target, *filters))
    return True


def _comment(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Store impact reports and post the latest report for each pull request as comments."""
    filters = args.runs, args.pull_requests
    actions_df = reports.change_impact_comment(spark, args.data, args.target, *filters)
    _show(actions_df.groupBy("action").count())
    return True


def _review(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Report and comment only on pull requests whose latest push has no report yet."""
    _show(reports.pull_request_review(spark, args.data, args.target))
    return True


# Command name -> (handler, required options, optional options).
_COMMANDS = {
    "run": (_run, ["data"], ["target", "output"]),
    "load": (_load, ["csv", "target"], []),
    "build": (_build, ["target"], ["data", "database"]),
    "check": (_check, ["target"], ["data"]),
    "deploy": (_deploy, ["csv", "target"], ["artifacts", "database"]),
    "merge": (_merge, ["artifacts", "target"], ["data"]),
    "report": (_report, ["data", "target"], ["runs", "pull-requests"]),
    "comment": (_comment, ["data", "target"], ["runs", "pull-requests"]),
    "review": (_review, ["data", "target"], []),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martflow", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that run accepts.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if handler is _run:
            subparser.add_argument("job", choices=JOBS, metavar="JOB")
        for option in (*required, *optional):
            kwargs = {"type": _OPTION_TYPES.get(option), "help": _OPTIONS[option]}
            subparser.add_argument(f"--{option}", required=option in required, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "run" and _accepts_target(JOBS[args.job]) and not args.target:
        parser.error(f"{args.job} stores tables, so it needs --target")
    if args.command == "jobs":
        _list_jobs()
        return 0
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(
        master=args.master, settings=settings
    )
    handler = _COMMANDS[args.command][0]
    return 0 if handler(spark, args) else 1
