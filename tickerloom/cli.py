"""Run a job against a data lake: ``python -m tickerloom JOB --inputs FOLDER --lake FOLDER``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tickerloom.plans.backfill import backfill_gold
from tickerloom.plans.daily import run_daily
from tickerloom.plans.features import export_features
from tickerloom.plans.gold import append_gold, export_gold, read_gold, refresh_gold
from tickerloom.plans.ingest import ingest
from tickerloom.plans.prediction import Predictor, forecast, predict, require_context
from tickerloom.plans.publish import publish_outputs
from tickerloom.plans.training import train_model
from tickerloom.queries.catalog import all_queries
from tickerloom.queries.inputs import Inputs
from tickerloom.session import build_session
from tickerloom.settings import LOOKBACK_DAYS, DateWindow, market_today
from tickerloom.sources.lake import PARTITION_DAYS, Lake
from tickerloom.sources.outside import read_in_order
from tickerloom.streaming.gold import GoldAppendJob, union_raw_streams
from tickerloom.streaming.market import MarketUpsertJob, RollingSnapshotJob
from tickerloom.streaming.news import DailySentimentJob, NewsIngestJob
from tickerloom.streaming.requests import PredictionResponseJob, RequestCountsJob

Arguments = argparse.Namespace

_IMPORTABLE_TABLES = ("market", "news", "gold")
_PUBLISHED_TABLES = ("gold", "scored_news", "daily_sentiment")


def _ingest(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Ingest vendor responses into the raw files and the gold table."""
    options = {
        "lookback_days": args.lookback_days,
        "append": args.append,
        "refresh": args.refresh,
    }
    return ingest(
        lake,
        inputs.feeds(with_watchlist=True),
        args.today,
        tickers=args.tickers,
        **options,
    )


def _refresh_gold(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Rebuild the gold table from the raw files."""
    return refresh_gold(lake, args.today, args.days)


def _append_gold(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Upsert the most recent days of raw data into the gold table."""
    return append_gold(lake, args.today, args.days)


def _backfill_gold(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Backfill missed gold appends, one day at a time."""
    return (
        backfill_gold(lake, DateWindow.ending(args.today, args.days, "days"))
        .orderBy("run_date")
        .toPandas()
    )


def _export_gold(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Export the gold table as CSV."""
    return export_gold(read_gold(lake.gold), args.to or lake.export_path("gold"))


def _export_features(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Export the feature table as CSV."""
    return export_features(
        lake.features.read(), args.to or lake.export_path("features")
    )


def _publish(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Publish the look-back window of gold, the scored news and the daily sentiment as CSV."""
    paths = [
        getattr(args, name) or lake.export_path(name) for name in _PUBLISHED_TABLES
    ]
    return publish_outputs(lake, inputs.lexicon(), args.today, *paths)


def _train(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Build features from the look-back window of gold and train the random forest."""
    return train_model(
        lake,
        inputs.lexicon(),
        args.today,
        model_path=args.model,
        metrics_path=args.metrics,
    )


def _predict(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Run batch prediction on the scoring requests table."""
    return predict(
        lake,
        inputs.table("scoring_requests"),
        inputs.lexicon(),
        args.today,
        args.model,
        args.features,
    )


def _forecast(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Forecast each ticker's next price direction from its latest bar."""
    return forecast(lake, inputs.lexicon(), args.today, args.model)


def _ask(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Score a single request."""
    return _load_predictor(lake, inputs, args).answer(args.ticker, args.headline)


def _daily(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Run or resume the daily ingest, training and prediction pipeline."""
    return run_daily(
        lake,
        inputs.feeds(),
        inputs.table("scoring_requests"),
        inputs.lexicon(),
        args.today,
    )


def _stream(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Run a streaming job that updates a table as input files arrive."""
    job, stream = _STREAMS[args.name](lake, inputs, args)
    job.start(stream, args.every).awaitTermination()
    return job.table.path


def _query(lake: Lake, inputs: Inputs, args: Arguments) -> object:
    """Run a predefined query for its fixed run date and write the result to the table query.NAME."""
    return lake.table(f"query.{args.name}").replace(
        all_queries()[args.name](lake.spark, args.inputs)
    )


def _load_predictor(lake: Lake, inputs: Inputs, args: Arguments) -> Predictor:
    return Predictor.load(lake, inputs.lexicon(), args.today, args.model)


# Factories that return each streaming job and its input stream.
_STREAMS = {
    "market": lambda lake, inputs, args: (
        MarketUpsertJob(lake),
        inputs.stream("market_pulls"),
    ),
    "headlines": lambda lake, inputs, args: (
        NewsIngestJob(lake),
        inputs.stream("news_pulls"),
    ),
    "daily-sentiment": lambda lake, inputs, args: (
        DailySentimentJob(lake, inputs.lexicon()),
        inputs.stream("news_raw"),
    ),
    "rolling-features": lambda lake, inputs, args: (
        RollingSnapshotJob(lake),
        inputs.stream("gold_history"),
    ),
    "gold": lambda lake, inputs, args: (
        GoldAppendJob(lake),
        union_raw_streams(inputs.stream("market_raw"), inputs.stream("news_raw")),
    ),
    "answers": lambda lake, inputs, args: (
        PredictionResponseJob(lake, _load_predictor(lake, inputs, args)),
        inputs.stream("scoring_requests"),
    ),
    "request-counts": lambda lake, inputs, args: (
        RequestCountsJob(
            lake, require_context(lake.features.read(), DateWindow.ending(args.today))
        ),
        inputs.stream("scoring_requests"),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--inputs", required=True, help="folder of the input tables")
    common.add_argument(
        "--lake", required=True, help="folder in which the jobs store their results"
    )
    common.add_argument(
        "--today",
        type=date.fromisoformat,
        default=market_today(),
        help="default: today in New York",
    )
    common.add_argument(
        "--dataset", help="SQL database in which the warehouse tables get their names"
    )
    common.add_argument(
        "--partition-days",
        type=int,
        default=PARTITION_DAYS,
        help="days in a table's partition",
    )
    common.add_argument(
        "--line-breaks",
        nargs="*",
        choices=_IMPORTABLE_TABLES,
        default=["news", "gold"],
        help="adopted CSV data whose cells may hold line breaks, so that its files cannot split (default: news gold)",
    )
    for table in _IMPORTABLE_TABLES:
        common.add_argument(
            f"--adopt-{table}",
            metavar="PATH",
            help=f"CSV or Parquet data that {table} starts from",
        )

    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Run a job on a lake."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)

    def add_job(name: str, handler: Callable) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        return job_parser

    output_help = "where to write it (default: in the lake)"
    job_parser = add_job("ingest", _ingest)
    job_parser.add_argument(
        "--lookback-days", help="replace everything by this many days"
    )
    job_parser.add_argument(
        "--append", nargs="?", const="", help="merge in this many days (default: 1)"
    )
    job_parser.add_argument(
        "--tickers", help="comma-separated tickers; empty for the configured ones"
    )
    job_parser.add_argument(
        "--refresh", action="store_true", help="reload whatever the raw files cover"
    )
    add_job("refresh-gold", _refresh_gold).add_argument(
        "--days", type=int, default=LOOKBACK_DAYS
    )
    add_job("append-gold", _append_gold).add_argument("--days", type=int, default=1)
    add_job("backfill-gold", _backfill_gold).add_argument(
        "--days", type=int, required=True
    )
    add_job("export-gold", _export_gold).add_argument("--to", help=output_help)
    add_job("export-features", _export_features).add_argument("--to", help=output_help)
    job_parser = add_job("publish", _publish)
    for name in _PUBLISHED_TABLES:
        job_parser.add_argument(
            f"--{name.replace('_', '-')}", metavar="PATH", help=output_help
        )
    job_parser = add_job("train", _train)
    job_parser.add_argument("--model", help=output_help)
    job_parser.add_argument("--metrics", help=output_help)
    job_parser = add_job("predict", _predict)
    job_parser.add_argument("--model", help="a saved model or a node table")
    job_parser.add_argument(
        "--features",
        help="a CSV export of the feature table (default: the lake's table)",
    )
    add_job("forecast", _forecast).add_argument(
        "--model", help="a saved model or a node table"
    )
    job_parser = add_job("ask", _ask)
    job_parser.add_argument("ticker")
    job_parser.add_argument("headline")
    job_parser.add_argument("--model", help="a saved model or a node table")
    add_job("daily", _daily)
    job_parser = add_job("stream", _stream)
    job_parser.add_argument("name", choices=_STREAMS)
    job_parser.add_argument(
        "--every",
        help='interval such as "1 minute" (default: stop once all input is processed)',
    )
    job_parser.add_argument("--model", help="a saved model or a node table")
    add_job("query", _query).add_argument("name", choices=all_queries(), metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print its report."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    paths = {table: getattr(args, f"adopt_{table}") for table in _IMPORTABLE_TABLES}
    imported = {
        table: read_in_order(spark, path, table in args.line_breaks)
        for table, path in paths.items()
        if path
    }
    lake = Lake(
        spark,
        args.lake,
        partition_days=args.partition_days,
        dataset=args.dataset,
        **imported,
    )
    print(args.run(lake, Inputs(spark, args.inputs), args))
