"""The command line: the whole jobs, and any named query."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.filings import run_company_screens, run_screens
from marketlens.jobs.post_reports import run_post_reports
from marketlens.jobs.post_upkeep import write_compacted_archive
from marketlens.jobs.price_run import run_price_prediction
from marketlens.jobs.price_updates import PriceStore
from marketlens.jobs.sentiment_run import run_sentiment
from marketlens.operators.deliveries import labelled_mentions
from marketlens.operators.posts import REPORT_DAYS, TimeRange
from marketlens.plans.catalog import named_queries
from marketlens.session import build_session
from marketlens.sources import word_lists
from marketlens.sources.feeds import read_feed
from marketlens.sources.post_archive import read_post_archive
from marketlens.sources.sinks import require_new_paths, write_parquet
from marketlens.sources.stages import files_fingerprint
from marketlens.sources.stored_table import Change
from marketlens.sources.tables import SCHEMAS, MissingColumnsError, read_parquet
from marketlens.streaming import post_counts
from marketlens.streaming.ingest import archive_posts, publish_posts

Options = argparse.Namespace

STREAMING_JOBS = {
    "counts": post_counts.keep_hourly_sentiment,
    "alerts": post_counts.keep_negative_alerts,
    "sessions": post_counts.keep_tag_sessions,
}


def prices(spark: SparkSession, options: Options) -> DataFrame:
    """Turn daily prices into signals, a training table, models and predictions."""
    return run_price_prediction(
        spark, options.source, options.output, options.format, options.per_symbol
    )


def update(spark: SparkSession, options: Options) -> DataFrame:
    """Merge a load of price lines into stored bars and signals, and show which signals changed."""
    price_rows = read_parquet(spark, options.source, SCHEMAS["price_rows"])
    load = Change(files_fingerprint(spark, options.source))
    return PriceStore(spark, options.output).refresh_index(load, price_rows)


def screens(spark: SparkSession, options: Options) -> DataFrame:
    """Turn annual filings into lists of distressed and of healthy companies."""
    return run_screens(spark, options.source, options.output, options.format)


def companies(spark: SparkSession, options: Options) -> DataFrame:
    """Screen a folder of annual-figures files, and write each company its own two lists."""
    return run_company_screens(spark, options.source, options.output)


def publish(spark: SparkSession, options: Options) -> DataFrame:
    """Send the posts of a feed that mention the given cashtags to a store, as flat records."""
    return publish_posts(
        _read_post_stream(spark, options),
        word_lists.build_watchlist(spark, options.tags),
        _read_lexicon(spark, options),
        options.output,
        options.store,
        options.location,
        dict(options.option),
        options.live,
    ).finish()


def ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Label and archive the posts of a feed that mention the given cashtags."""
    return archive_posts(
        _read_labelled_mentions(spark, options), options.output, options.live
    ).finish()


def monitor(spark: SparkSession, options: Options) -> DataFrame:
    """Keep a table of hourly counts, of alerts or of bursts of talk up to date from a feed."""
    keep = STREAMING_JOBS[options.table]
    return keep(
        _read_labelled_mentions(spark, options), options.output, live=options.live
    ).finish()


def compact(spark: SparkSession, options: Options) -> DataFrame:
    """Write stored posts anew, by day and without the entries that were stored twice."""
    posts = read_post_archive(spark, options.source, options.format)
    return write_compacted_archive(posts, options.output)


def reports(spark: SparkSession, options: Options) -> DataFrame:
    """Make the hourly sentiment and the word-cloud report from stored posts."""
    # Taken before the read, so that posts which arrive in between make the next run start anew.
    edition = files_fingerprint(spark, options.source)
    return run_post_reports(
        read_post_archive(spark, options.source, options.format),
        word_lists.build_watchlist(spark, options.tags),
        _read_stop_words(spark, options),
        options.output,
        TimeRange(options.start, options.end),
        edition,
    )


def sentiment(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest what a feed holds, then make both reports from the new archive."""
    return run_sentiment(
        _read_post_stream(spark, options),
        word_lists.build_watchlist(spark, options.tags),
        _read_lexicon(spark, options),
        _read_stop_words(spark, options),
        options.output,
        TimeRange(options.start, options.end),
    )


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query over a folder of input tables."""
    run = named_queries()[options.name]
    if options.output is None:
        return run(spark, options.data_dir)
    require_new_paths(spark, options.output)
    return write_parquet(run(spark, options.data_dir), options.output)


def _read_post_stream(spark: SparkSession, options: Options) -> DataFrame:
    return read_feed(spark, options.source, SCHEMAS["post_stream"], options.format)


def _read_labelled_mentions(spark: SparkSession, options: Options) -> DataFrame:
    watchlist = word_lists.build_watchlist(spark, options.tags)
    return labelled_mentions(
        _read_post_stream(spark, options), watchlist, _read_lexicon(spark, options)
    )


def _read_lexicon(spark: SparkSession, options: Options) -> DataFrame:
    if options.lexicon is None:
        return word_lists.default_lexicon(spark)
    return read_parquet(spark, options.lexicon, SCHEMAS["lexicon"])


def _read_stop_words(spark: SparkSession, options: Options) -> DataFrame:
    if options.stop_words is None:
        return word_lists.default_stop_words(spark)
    return word_lists.read_stop_word_file(spark, options.stop_words)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def job(run: Callable, *formats: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument("source", help="the input file or folder")
        command.add_argument("output", help="the folder for the results")
        command.add_argument(
            "--format", choices=formats, default=formats[0], help="of the source"
        )
        return command

    pricing = job(prices, "parquet", "csv")
    pricing.add_argument(
        "--per-symbol", action="store_true", help="write a file for each symbol"
    )
    job(update, "parquet")
    job(screens, "parquet", "csv")
    job(companies, "csv")
    ingesting = job(ingest, "parquet", "json")
    publishing = job(publish, "parquet", "json")
    monitoring = job(monitor, "parquet", "json")
    job(compact, "parquet", "json", "orc")
    reporting = job(reports, "parquet", "json", "orc")
    both = job(sentiment, "parquet", "json")

    publishing.add_argument(
        "--store", default="json", help="any format that Spark can stream to"
    )
    publishing.add_argument("--location", help="of the store (default: OUTPUT/records)")
    setting = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    }
    publishing.add_argument("--option", help="a setting of the store", **setting)
    monitoring.add_argument("--table", choices=STREAMING_JOBS, required=True)
    for command in (ingesting, publishing, monitoring):
        command.add_argument(
            "--live", action="store_true", help="a batch a second, until stopped"
        )
    for command in (ingesting, publishing, monitoring, reporting, both):
        command.add_argument("--tags", nargs="+", required=True, help="such as '$ABC'")
    for command in (ingesting, publishing, monitoring, both):
        command.add_argument("--lexicon", help="a Parquet table of word and score")
    for command in (reporting, both):
        moment = {
            "type": datetime.fromisoformat,
            "help": "in UTC (default: %(default)s)",
        }
        command.add_argument("--start", default=REPORT_DAYS.start, **moment)
        command.add_argument("--end", default=REPORT_DAYS.end, **moment)
        command.add_argument(
            "--stop-words", help="a text file with one word on each line"
        )

    querying = commands.add_parser(
        "query", help=query.__doc__, description=query.__doc__
    )
    querying.set_defaults(run=query)
    querying.add_argument(
        "name", choices=named_queries(), metavar="name", help="see list"
    )
    querying.add_argument("data_dir", help="the folder that holds the input tables")
    querying.add_argument("--output", help="also store the result here, as Parquet")
    commands.add_parser("list", help="Show the named queries.").set_defaults(run=None)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.run is None:
        for name, function in named_queries().items():
            print(f"{name:30}{function.__doc__}")
        return
    try:
        result = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (FileExistsError, MissingColumnsError) as refusal:
        parser.exit(1, f"{parser.prog}: {refusal}\n")
    result.show(truncate=40)
