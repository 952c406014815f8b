"""Command line for the reports and for loading CSV files.

    python -m quotelake.plans.cli statistic 2024-05-15 --tables DIR
    python -m quotelake.plans.cli history ABC --tables DIR
    python -m quotelake.plans.cli load-landing FILES --tables DIR
    python -m quotelake.plans.cli load-backfill FILES --tables DIR

``statistic <date>`` prints the day's three leaderboards; ``history
<ticker>`` prints the ticker's latest bars. The ``load`` verbs load a file or
folder into the bar table of DIR and print the rejected lines. With ``--format`` and
``--option`` they load into an external keyed store instead, through that Spark data source:

    python -m quotelake.plans.cli load-landing FILES --format org.apache.spark.sql.cassandra \\
        --option keyspace=stock --option table=bars

A malformed date, or an unknown verb, is an error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import loads, reports
from quotelake.sinks.external_store import BarStore
from quotelake.sources.tables import stored_bars


def run_report(spark: SparkSession, tables_dir: str, verb: str, argument: str,
               n: int = 10, zone: str = "UTC", drop_undefined: bool = False) -> DataFrame:
    """Dispatch a report verb to its job."""
    if verb == "statistic":
        return reports.daily_report(spark, tables_dir, argument, n, zone, drop_undefined)
    if verb == "history":
        return reports.symbol_history(spark, tables_dir, argument, n)
    raise ValueError(f"unknown verb {verb!r}; expected 'statistic' or 'history'")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quotelake-report")
    parser.add_argument("verb", choices=["statistic", "history", "load-landing", "load-backfill"])
    parser.add_argument("argument", help="a date (statistic), a ticker (history) or a path (load)")
    parser.add_argument("--tables", help="folder holding stock_bars.parquet")
    parser.add_argument("--format", help="Spark data source of an external store to load into")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of that data source")
    parser.add_argument("-n", type=int, default=10)
    parser.add_argument("--zone", default="UTC")
    parser.add_argument("--drop-undefined", action="store_true",
                        help="leave bars with an undefined change out of the gainers and losers")
    args = parser.parse_args(argv)
    loading = args.verb.startswith("load-")
    if not args.tables and not (loading and args.format):
        parser.error("name the folder of tables with --tables, or for a load an external store with --format")
    from quotelake.session import build_session
    spark = build_session()
    if loading:
        target, seed = ((BarStore(args.format, dict(option.split("=", 1) for option in args.option)), None) if args.format
                        else stored_bars(spark, args.tables))
        loads.load_files(spark, args.verb[len("load-"):], args.argument, target, seed).show(args.n, truncate=False)
        return 0
    run_report(spark, args.tables, args.verb, args.argument, args.n, args.zone, args.drop_undefined) \
        .show(3 * args.n, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
