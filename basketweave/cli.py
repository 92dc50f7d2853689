"""Command-line interface for the file-based jobs and built-in analyses."""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from basketweave.jobs import file_mining
from basketweave.jobs.output import publishing
from basketweave.operators.threshold import Threshold
from basketweave.queries import catalog
from basketweave.session import build_session
from basketweave.sources.files import Location
from basketweave.sources.text import read_baskets

_log = logging.getLogger("basketweave")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code. Invalid arguments return 2 and produce no output."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    spark = build_session(arguments.master)
    start_time = time.monotonic()
    try:
        arguments.job(spark, arguments)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        _log.error("%s", exc)
        return 2
    _log.info("wrote %s in %.1f s", arguments.output, time.monotonic() - start_time)
    return 0


def _mine(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Find the frequent itemsets of transaction files."""
    threshold = _threshold(arguments)
    file_mining.mine_files(
        spark,
        arguments.input,
        arguments.output,
        threshold.min_support,
        arguments.max_len,
        data_size=threshold.data_size,
        min_count=threshold.min_count,
        by_item=arguments.by_item,
        mode=arguments.mode,
        num_partitions=arguments.partitions,
    )


def _run_count(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Count and rank the items of transaction files, for mining later."""
    paths = (arguments.input, arguments.output)
    n_lines = file_mining.count_files(
        spark, *paths, _threshold(arguments), arguments.mode
    )
    _log.info("read %d transactions", n_lines)


def _run_mine_ranked(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Find the frequent itemsets among the items of a saved ranked list."""
    file_mining.validate_arguments(
        Location(spark, arguments.input), Location(spark, arguments.output)
    )
    file_mining.mine_from_ranks(
        read_baskets(spark, arguments.input, arguments.partitions),
        arguments.ranked,
        arguments.output,
        _threshold(arguments),
        arguments.max_len,
        mode=arguments.mode,
    )


def _run_merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reduce pattern files to one line per itemset, with its largest count."""
    file_mining.merge_files(
        spark,
        arguments.input,
        arguments.output,
        by_item=arguments.by_item,
        mode=arguments.mode,
    )


def _run_analysis(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made analysis on a folder of Parquet tables, and write its result as Parquet."""
    target = Location(spark, arguments.output)
    file_mining.validate_arguments(Location(spark, arguments.input), target)
    with publishing(target, arguments.mode) as staging:
        catalog.discover_analyses()[arguments.name](
            spark, arguments.input
        ).write.parquet(staging.path)


def _threshold(arguments: argparse.Namespace) -> Threshold:
    if arguments.min_support is None and arguments.min_count is None:
        raise ValueError("give --min-support, --min-count or both")
    min_count = 1 if arguments.min_count is None else arguments.min_count
    return Threshold(arguments.min_support, min_count, arguments.data_size)


def _build_parser() -> argparse.ArgumentParser:
    common_parser, threshold_parser, search_parser, index_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common_parser.add_argument("input", help="the file, flat folder or glob to read")
    common_parser.add_argument("output", help="the folder to create")
    common_parser.add_argument(
        "--overwrite",
        dest="mode",
        action="store_const",
        const="overwrite",
        default="errorifexists",
        help="replace the output folder if it exists",
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless it is configured elsewhere"
    )
    threshold_parser.add_argument(
        "--min-support", type=float, help="least share of the transactions"
    )
    threshold_parser.add_argument(
        "--min-count", type=int, help="least number of transactions"
    )
    threshold_parser.add_argument(
        "--data-size", type=int, help="take the share of this many instead"
    )
    search_parser.add_argument(
        "--max-len", type=int, help="the most items in a set (default: any)"
    )
    search_parser.add_argument(
        "--partitions", type=int, help="spread the input over this many tasks"
    )
    index_parser.add_argument(
        "--by-item", action="store_true", help="also write the per-item index"
    )

    parser = argparse.ArgumentParser(
        "basketweave", description="Frequent-itemset mining on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_subcommand(
        name: str, job: Callable[..., None], *parent_parsers: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser, *parent_parsers],
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        return subparser

    add_subcommand("mine", _mine, threshold_parser, search_parser, index_parser)
    add_subcommand("count", _run_count, threshold_parser)
    mine_ranked_parser = add_subcommand(
        "mine-ranked", _run_mine_ranked, threshold_parser, search_parser
    )
    mine_ranked_parser.add_argument(
        "--ranked", required=True, help="the list that 'count' has saved"
    )
    add_subcommand("merge", _run_merge, index_parser)

    analyse_parser = add_subcommand("analyse", _run_analysis)
    analyses = catalog.discover_analyses()
    analyse_parser.add_argument(
        "--name", required=True, choices=analyses, metavar="NAME"
    )
    analyse_parser.epilog = "\n".join(
        f"{name}\n    {analysis.__doc__.splitlines()[0]}"
        for name, analysis in analyses.items()
    )
    return parser
