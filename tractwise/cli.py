"""Command-line interface. Commands print their report as JSON and exit with 1 if the run failed."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tractwise.catalog import jobs
from tractwise.operators.geocoding import GeocodingBatchConfig
from tractwise.plans.education.refresh import apply_delivery, landed_delivery
from tractwise.plans.education.run import STAGES, education_full_run
from tractwise.plans.first_load import initial_load
from tractwise.plans.ingest.folder import ingest_folder
from tractwise.plans.ingest.landing import FILE_KINDS, land
from tractwise.plans.quality.acceptance import (
    NORTHEAST_2022,
    Expectations,
    AcceptanceError,
    run_acceptance,
)
from tractwise.plans.socioeconomic.refresh import apply_corrections, landed_corrections
from tractwise.plans.socioeconomic.run import run_socioeconomic
from tractwise.report import StageFailedError, log
from tractwise.session import build_session
from tractwise.sources.tables import Tables
from tractwise.sources.warehouse import Warehouse
from tractwise.territory import LEVELS, NORTHEAST, Region


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs().items()):
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    warehouse = (
        Warehouse(spark, args.warehouse) if args.warehouse else Warehouse.scratch(spark)
    )
    failure = None
    try:
        args.action(spark, warehouse, args)
    except (
        StageFailedError,
        AcceptanceError,
        AnalysisException,
        FileNotFoundError,
        ValueError,
    ) as error:
        log.error("%s", error, exc_info=error.__cause__)
        failure = str(error)
    findings = [finding._asdict() for finding in warehouse.report.findings]
    print(
        json.dumps(
            {
                "failure": failure,
                "findings": findings,
                "figures": warehouse.report.figures,
            }
        )
    )
    return 0 if failure is None else 1


def _handle_land(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    tables = Tables(spark, args.data)
    files = land(tables, args.pattern, args.kind, args.level, args.dataset, args.state)
    warehouse.report.record("landed_files", added=files)


def _handle_ingest(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    manifest_df = spark.read.csv(args.listing, header=True)
    ingest_folder(
        args.data, manifest_df, warehouse, Region(args.region, tuple(args.states))
    )


def _handle_deliver(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    tables = Tables(spark, args.data)
    apply_delivery(
        landed_delivery(tables, warehouse, args.after_file), tables, warehouse
    )


def _handle_correct(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    tables = Tables(spark, args.data)
    corrections = landed_corrections(tables, warehouse, args.after_file)
    apply_corrections(corrections, tables, warehouse, args.max_lost_figures)


def _handle_education(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    region = Region(args.region, tuple(args.states))
    education_full_run(
        spark, args.data, warehouse, args.stages, region, **_school_options(args)
    )


def _handle_load(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    region = Region(args.region, tuple(args.states))
    initial_load(spark, args.data, warehouse, region, **_school_options(args))


def _school_options(args: argparse.Namespace) -> dict:
    batch_config = GeocodingBatchConfig(calls_per_second=args.calls_per_second)
    return {
        "geocoder": args.geocoder,
        "pace": batch_config,
        "unpacked_census": args.unpacked_census,
    }


def _handle_socioeconomic(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    region = Region(args.region, tuple(args.states))
    run_socioeconomic(
        spark,
        args.data,
        warehouse,
        args.levels,
        region,
        not args.report_only,
        args.with_dwellings,
    )


def _handle_accept(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    expectations = (
        Expectations.from_json(args.expected.read_text())
        if args.expected
        else NORTHEAST_2022
    )
    run_acceptance(spark, args.data, warehouse, expectations)


def _handle_run(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    job = jobs()[args.job]
    accepts_warehouse = "warehouse" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data, warehouse) if accepts_warehouse else job(spark, args.data)
    )
    if args.warehouse:
        warehouse.write(f"results/{args.job}", result_df)
    else:
        result_df.show()


def _resolve_function(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tractwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")

    def add_command(
        name: str, handler: Callable, help_text: str, full_run: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--warehouse", required=full_run, help="folder of the output tables"
        )
        if full_run:
            subparser.add_argument(
                "--region", default=NORTHEAST.name, help="its name in the school census"
            )
            subparser.add_argument(
                "--states", nargs="+", default=NORTHEAST.states, metavar="UF"
            )
        return subparser

    subparser = add_command(
        "land", _handle_land, "add downloaded files to the landed_files table"
    )
    subparser.add_argument("kind", choices=FILE_KINDS)
    subparser.add_argument("pattern", help="a file, a folder or a pattern of paths")
    subparser.add_argument(
        "--level", choices=LEVELS, help="of census themes and boundaries"
    )
    subparser.add_argument(
        "--dataset", help="the name of a census theme or an indicator sheet"
    )
    subparser.add_argument("--state", metavar="UF", help="of boundaries")

    subparser = add_command(
        "ingest",
        _handle_ingest,
        "ingest the downloads in the --data folder in place",
        True,
    )
    subparser.add_argument(
        "listing", help="CSV file of file_id, file_path, kind, nivel, dataset and uf"
    )

    deliver_parser = add_command(
        "deliver",
        _handle_deliver,
        "carry landed census archives into a published store",
    )
    correct_parser = add_command(
        "correct", _handle_correct, "carry landed census themes into a published store"
    )
    correct_parser.add_argument(
        "--max-lost-figures", type=int, help="refuse to turn more into null"
    )
    for subparser in (deliver_parser, correct_parser):
        subparser.add_argument(
            "--after-file", type=int, metavar="FILE_ID", help="skip files up to this"
        )

    load_parser = add_command(
        "load", _handle_load, "build a whole store from landed files alone", True
    )
    education_parser = add_command(
        "education",
        _handle_education,
        "from archives to school and area documents",
        True,
    )
    education_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    for subparser in (load_parser, education_parser):
        subparser.add_argument(
            "--geocoder", type=_resolve_function, metavar="MODULE:FUNCTION"
        )
        subparser.add_argument(
            "--calls-per-second", type=float, help="the geocoder's overall limit"
        )
        subparser.add_argument(
            "--unpacked-census", metavar="FOLDER", help="of school-census CSV files"
        )

    subparser = add_command(
        "socioeconomic", _handle_socioeconomic, "from archives to area documents", True
    )
    subparser.add_argument("--levels", nargs="+", choices=LEVELS, default=LEVELS)
    subparser.add_argument(
        "--report-only", action="store_true", help="publish despite a failed gate"
    )
    subparser.add_argument(
        "--with-dwellings", action="store_true", help="publish the dwelling count"
    )

    subparser = add_command(
        "accept", _handle_accept, "check a census load against known figures"
    )
    subparser.add_argument("--expected", type=Path, metavar="JSON_FILE")

    subparser = add_command(
        "run", _handle_run, "run one job; store its result in the warehouse, or show it"
    )
    subparser.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    return parser
