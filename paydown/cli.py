"""Mortgage prepayment analytics on Spark: from raw loan files to pool speeds and a backtest."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paydown import schemas
from paydown.models.scoring import load_model
from paydown.operators.prices import Dialect
from paydown.plans import diagnostics, ingest, maintenance, modelling
from paydown.plans.full_run import FullRun
from paydown.queries import (
    fitting,
    jobs,
    loans,
    profiles,
    quality,
    scores,
    speeds,
    trading,
)
from paydown.session import build_session
from paydown.sources.market_data import load_market_rates
from paydown.sources.staged import load_staged
from paydown.streaming import prices, tape, updates
from paydown.streaming.jobs import DEFAULT_FILES_PER_BATCH, read_parquet_stream

log = logging.getLogger("paydown")

Arguments = argparse.Namespace

# Stream name -> (input schema, job factory, required static inputs).
STREAMS = {
    "lines": (schemas.TAPE_LINES_SCHEMA, tape.stage_lines, ()),
    "labels": (schemas.LOAN_TAPE_SCHEMA, tape.keep_labels, ()),
    "payoffs": (schemas.LOAN_TAPE_SCHEMA, tape.keep_pool_payoffs, ()),
    "status": (schemas.TAPE_UPDATES_SCHEMA, updates.keep_loan_status, ()),
    "activity": (schemas.TAPE_UPDATES_SCHEMA, updates.keep_activity, ("staged",)),
    "scores": (schemas.TAPE_UPDATES_SCHEMA, updates.score_updates, ("staged", "model")),
    "prices": (schemas.PRICE_QUOTES_SCHEMA, prices.keep_monthly_prices, ()),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.WARNING if arguments.quiet else logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in report functions, keyed by name."""
    return {
        name: report
        for module in (loans, quality, profiles, fitting, scores, speeds, trading, jobs)
        for name, report in inspect.getmembers(module, inspect.isfunction)
        if report.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Stage raw quarterly loan files as Parquet."""
    ingest.ingest_quarters(spark, arguments.raw, arguments.staged, arguments.quarters)


def _ingest_prices(spark: SparkSession, arguments: Arguments) -> None:
    """Store wide price exports in FOLDER/prices, as one price per quote and coupon."""
    dialect = Dialect(arguments.quoted, tuple(arguments.date_formats))
    ingest.ingest_prices(spark, arguments.raw, arguments.folder, dialect)


def _model(spark: SparkSession, arguments: Arguments) -> None:
    """Build the panel, fit the model, roll up pools and backtest."""
    paths = arguments.staged, arguments.results, arguments.rates, arguments.prices
    print(
        json.dumps(
            modelling.run_model(spark, *paths, _build_settings(arguments)), indent=2
        )
    )


def _diagnostics(spark: SparkSession, arguments: Arguments) -> None:
    """Write the table behind every diagnostic chart of a model run."""
    print(
        *diagnostics.run_diagnostics(spark, arguments.results, arguments.output),
        sep="\n",
    )


def _all(spark: SparkSession, arguments: Arguments) -> None:
    """Run ingest, model and diagnostics in a row, without redoing finished ingest."""
    paths = arguments.raw, arguments.folder, arguments.prices, arguments.rates
    FullRun(spark, *paths, _build_settings(arguments)).run().show(
        vertical=True, truncate=False
    )


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Merge an update feed into the stored tape, and refresh the stored pool speeds."""
    current_tape = maintenance.CurrentTape(spark, f"{arguments.folder}/tape")
    if arguments.staged:
        current_tape.load(load_staged(spark, arguments.staged).rows)
    current_tape.merge(spark.read.parquet(arguments.updates))
    pools = maintenance.open_pool_speeds_table(spark, f"{arguments.folder}/pools")
    maintenance.refresh_pool_speeds(current_tape, pools)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a stored table current from the Parquet files that arrive in a folder."""
    schema, make_job, required_inputs = STREAMS[arguments.job]
    static_inputs = {}
    if "staged" in required_inputs:
        static_inputs["staged"] = load_staged(
            spark, _get_required_option(arguments, "staged")
        ).rows
    if "model" in required_inputs:
        terms_df = spark.read.parquet(_get_required_option(arguments, "terms"))
        static_inputs["model"] = load_model(terms_df, arguments.model)
        static_inputs["market_rates"] = load_market_rates(spark, arguments.rates)
    stream_df = read_parquet_stream(
        spark, arguments.inbox, schema, arguments.files_per_batch
    )
    job = make_job(stream_df, arguments.folder, **static_inputs)
    if arguments.every:
        job.start(arguments.every).awaitTermination()
    else:
        job.catch_up()


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made report on a data folder."""
    if arguments.name not in get_reports():
        raise ValueError(
            f"There is no report named {arguments.name!r}; see 'paydown --help'"
        )
    report_df = get_reports()[arguments.name](spark, arguments.folder)
    if arguments.output:
        report_df.write.parquet(arguments.output)
    else:
        report_df.show(truncate=False)


def _build_settings(arguments: Arguments) -> modelling.Settings:
    names = (field.name for field in fields(modelling.Settings))
    return modelling.Settings(**{name: getattr(arguments, name) for name in names})


def _get_required_option(arguments: Arguments, option: str) -> str:
    if getattr(arguments, option) is None:
        raise ValueError(f"The {arguments.job} stream needs --{option}")
    return getattr(arguments, option)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paydown",
        description=__doc__,
        epilog=f"Reports: {', '.join(sorted(get_reports()))}",
    )
    parser.add_argument("--quiet", action="store_true", help="report only problems")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(
                argument, choices=STREAMS if argument == "job" else None
            )
        return subparser

    add_command("ingest", _ingest, "raw", "staged").add_argument(
        "--quarters",
        nargs="+",
        default=schemas.DEFAULT_QUARTERS,
        help="default: 2022Q1 to 2023Q4",
    )
    _add_dialect_options(add_command("ingest-prices", _ingest_prices, "raw", "folder"))
    _add_model_options(add_command("model", _model, "staged", "results"))
    add_command("diagnostics", _diagnostics, "results", "output")
    _add_model_options(add_command("all", _all, "raw", "folder"))
    add_command("merge", _merge, "updates", "folder").add_argument(
        "--staged", help="the staged tape to start from, needed only the first time"
    )
    _add_stream_options(add_command("stream", _stream, "job", "inbox", "folder"))
    add_command("report", _report, "name", "folder").add_argument(
        "--output",
        help="a new folder to write Parquet to, instead of showing the first rows",
    )
    return parser


def _add_dialect_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--quoted", action="store_true", help="cells may stand in double quotes")
    add(
        "--date-formats",
        nargs="+",
        default=(),
        help="more date patterns, such as yyyy/MM/dd",
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--rates",
        help="market rates as Parquet or CSV (default: built in, 2022 and 2023)",
    )
    add("--prices", help="bond prices; without them the run ends after the pools")
    add("--quarters", nargs="+", help="the quarters to use, written like 2022Q1")
    add(
        "--sample-fraction",
        type=float,
        help="1 uses the whole tape (default: %(default)s)",
    )
    add(
        "--sample-by",
        choices=modelling.SAMPLERS,
        help="what to draw (default: %(default)s)",
    )
    add("--seed", type=int, help="the sample's seed (default: %(default)s)")
    add(
        "--rate-fill",
        choices=modelling.RATE_FILL_STRATEGIES,
        help="for gaps (default: %(default)s)",
    )
    add("--c", type=float, help="inverse penalty strength (default: %(default)s)")
    parser.set_defaults(**vars(modelling.DEFAULT_SETTINGS))


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop when idle",
    )
    add("--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH)
    add("--staged", help="the staged tape, for activity and scores")
    add("--rates", help="market rates, for scores")
    add("--terms", help="the table of stored models, for scores")
    add(
        "--model",
        default="compact",
        help="the stored model to score with (default: %(default)s)",
    )
