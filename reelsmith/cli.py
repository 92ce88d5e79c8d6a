"""The command line: run a load on source files, or a query on a folder of source tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from reelsmith.plans import loads, refresh
from reelsmith.queries import get_all_queries
from reelsmith.session import build_session
from reelsmith.sources.files import load_delivery
from reelsmith.sources.jdbc import JdbcTarget, get_connection_settings
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.targets import Target
from reelsmith.streaming.incremental import load_rating_chunks

_TARGET_HELP = "a folder for Parquet tables, or a JDBC URL"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsmith", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not given by spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    load_parser = subparsers.add_parser(
        "load", help="build the catalog from files, replace movies and append ratings"
    )
    load_parser.add_argument(
        "--infoboxes",
        required=True,
        help="infoboxes as JSON array files or .jsonl files",
    )
    load_parser.add_argument("--metadata", required=True, help="metadata CSV files")
    load_parser.add_argument(
        "--ratings", help="ratings CSV files; without them only the catalog is loaded"
    )
    load_parser.add_argument("--target", required=True, help=_TARGET_HELP)
    load_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set damaged files and lines aside instead of failing",
    )
    for option in fields(loads.LoadOptions):
        load_parser.add_argument(
            f"--{option.name.replace('_', '-')}", **option.metadata
        )
    load_parser.set_defaults(run=_run_load)

    refresh_parser = subparsers.add_parser(
        "refresh",
        help="merge a partial delivery into what earlier refreshes have stored",
    )
    for source in ("infoboxes", "metadata", "ratings"):
        refresh_parser.add_argument(
            f"--{source}", required=True, help=f"the delivered {source} files"
        )
    refresh_parser.add_argument(
        "--target", required=True, help="a folder for Parquet tables"
    )
    refresh_parser.set_defaults(run=_run_refresh)

    ratings_parser = subparsers.add_parser(
        "load-ratings",
        help="append the ratings CSV files that are new since the last run",
    )
    ratings_parser.add_argument(
        "--source", required=True, help="the folder in which the files arrive"
    )
    ratings_parser.add_argument("--target", required=True, help=_TARGET_HELP)
    ratings_parser.add_argument(
        "--checkpoint", required=True, help="a shared folder that keeps the progress"
    )
    ratings_parser.add_argument("--files-per-chunk", type=int)
    ratings_parser.set_defaults(run=_run_load_ratings)

    query_parser = subparsers.add_parser(
        "query", help="run a query on a folder of source tables"
    )
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of Parquet source tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries")
    return parser


def _create_target(spark: SparkSession, location: str) -> Target:
    if location.startswith("jdbc:"):
        return JdbcTarget(spark, location, get_connection_settings(spark)[1])
    return ParquetTarget(spark, location)


def _print_report(report: loads.LoadReport) -> None:
    for write in report.writes:
        print(f"{write.table_name}: {write.n_rows} rows in {write.seconds:.1f} s")
    for chunk in report.chunks:
        print(
            f"ratings: rows {chunk.rows_from} to {chunk.rows_to} stored after {chunk.seconds:.1f} s"
        )
    print(f"done in {report.seconds:.1f} s")


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    options = loads.LoadOptions(
        **{
            option.name: getattr(args, option.name)
            for option in fields(loads.LoadOptions)
        }
    )
    target = _create_target(spark, args.target)
    paths = (args.infoboxes, args.metadata, args.ratings)
    if args.quarantine:
        _print_report(
            loads.run_delivery_load(load_delivery(spark, *paths), target, options)
        )
    else:
        _print_report(loads.run_file_load(spark, *paths, target, options))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    delivery = load_delivery(spark, args.infoboxes, args.metadata, args.ratings)
    _print_report(refresh.apply_delivery(delivery, ParquetTarget(spark, args.target)))


def _run_load_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    target = _create_target(spark, args.target)
    _print_report(
        load_rating_chunks(
            spark, args.source, target, args.checkpoint, args.files_per_chunk
        )
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "load"
        and not args.ratings
        and (args.quarantine or args.rating_counts)
    ):
        parser.error("--quarantine and --rating-counts need --ratings")
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("reelsmith")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except loads.LoadError as error:
        logger.error("%s", error)
        return 1
    return 0
