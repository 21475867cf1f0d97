"""Command-line interface: ``python -m kiosque``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from kiosque.api import ArticleSearch
from kiosque.errors import DataCheckError, StaleIndexError
from kiosque.functions.analysis import ArticleAnalysis
from kiosque.functions.times import HOURS_PER_DAY
from kiosque.jobs.crawl import backfill, crawl
from kiosque.jobs.exports import HostedIndex, export_tasks
from kiosque.jobs.ingest import ingest
from kiosque.jobs.text_collections import (
    CollectionSpec,
    TextCollection,
    read_json_lines,
)
from kiosque.operators.curation import load_lines
from kiosque.operators.feed import CRAWL_LANGUAGE, FeedFilter
from kiosque.operators.matching import single_request
from kiosque.operators.validation import validate_lines, parseable_records
from kiosque.plans import all_plans
from kiosque.session import build_session
from kiosque.sources.landing import LandingZone
from kiosque.sources.stores import Collection, OutletDirectory, Quarantine
from kiosque.sources.warehouse import write_table
from kiosque.streaming.ingest import upsert_landing_stream
from kiosque.streaming.runner import StreamConfig

_PATH_OPTION_HELP = {
    "feed": "Parquet table of the provider's items",
    "directory": "folder of the outlet directory",
    "landing": "folder of the landed files",
    "collection": "folder of the search collection",
    "quarantine": "folder for rejected lines",
    "checkpoint": "folder for the stream's progress",
    "output": "folder to write to",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, which defaults to the process arguments, and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kiosque").setLevel(logging.INFO)
    try:
        options.run(options)
    except (DataCheckError, FileNotFoundError, StaleIndexError) as error:
        raise SystemExit(f"kiosque: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kiosque", description="Crawl, index, search and analyse news on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *path_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for path_arg in path_args:
            command_parser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_OPTION_HELP[path_arg]
            )
        return command_parser

    subparser = add_command("crawl", _crawl, "feed", "landing")
    _add_filter_arguments(subparser)
    subparser.add_argument(
        "--time",
        type=dt.datetime.fromisoformat,
        help="trigger time in UTC (default: now)",
    )
    subparser.add_argument("--window-hours", type=int, default=HOURS_PER_DAY)
    subparser.add_argument(
        "--refresh-sources", action="store_true", help="rebuild the directory first"
    )

    subparser = add_command("backfill", _backfill, "feed", "landing")
    _add_filter_arguments(subparser)
    subparser.add_argument("first", type=dt.date.fromisoformat)
    subparser.add_argument("last", type=dt.date.fromisoformat)

    subparser = add_command("import-outlets", _import_outlets, "directory")
    subparser.add_argument("file", help="JSON object that maps outlet names to domains")

    subparser = add_command("ingest", _ingest, "landing", "collection", "quarantine")
    subparser.add_argument(
        "--day",
        type=dt.date.fromisoformat,
        action="append",
        help="load only these days",
    )
    subparser.add_argument(
        "--force", action="store_true", help="discard what the collection holds"
    )
    subparser.add_argument(
        "--strict", action="store_true", help="fail if any line is rejected"
    )

    subparser = add_command(
        "follow",
        _ingest_incremental,
        "landing",
        "collection",
        "quarantine",
        "checkpoint",
    )
    subparser.add_argument(
        "--interval", help="keep running, looking for files this often, like '1 minute'"
    )

    add_command("export-hosted", _export_hosted, "landing", "output")

    subparser = add_command("export-tasks", _export_tasks, "landing", "output")
    subparser.add_argument("--day", type=dt.date.fromisoformat)
    subparser.add_argument("--hour", type=int)

    subparser = add_command("index", _index, "collection")
    subparser.add_argument("--stop-words", nargs="+", default=())
    subparser.add_argument(
        "--light-stems",
        action="store_true",
        help="match across accents and derived forms",
    )

    subparser = add_command("search", _search, "collection")
    subparser.add_argument("query")
    subparser.add_argument(
        "--newest",
        action="store_true",
        help="sort by publish time instead of relevance",
    )

    subparser = add_command("index-texts", _index_texts, "collection")
    subparser.add_argument("source", help="JSON Lines file or folder")
    subparser.add_argument(
        "--schema",
        required=True,
        help="the fields of a line, like 'ref string, body string'",
    )
    subparser.add_argument("--id-field", required=True)
    subparser.add_argument("--text-fields", nargs="+", required=True)
    subparser.add_argument("--language", help="the language of all texts")
    subparser.add_argument(
        "--language-field", help="the field that names the language of each text"
    )
    subparser.add_argument("--stop-words", nargs="+", default=())

    add_command("search-texts", _search_texts, "collection").add_argument("query")

    add_command("plans", _list_plans)

    subparser = add_command("run", _run_plan)
    subparser.add_argument("plan", choices=all_plans(), metavar="plan")
    subparser.add_argument("data_dir", help="warehouse folder")
    subparser.add_argument("--output", help="folder for the tables that the plan keeps")
    subparser.add_argument(
        "--save", help="new folder in which to write the whole result as Parquet"
    )
    return parser


def _add_filter_arguments(options: argparse.ArgumentParser) -> None:
    outlet_group = options.add_mutually_exclusive_group(required=True)
    outlet_group.add_argument("--directory", help=_PATH_OPTION_HELP["directory"])
    outlet_group.add_argument(
        "--any-outlet", action="store_true", help="do not keep to a directory"
    )
    options.add_argument("--language", default=CRAWL_LANGUAGE)
    options.add_argument(
        "--start", type=dt.datetime.fromisoformat, help="earliest publish time in UTC"
    )
    options.add_argument(
        "--end",
        type=dt.datetime.fromisoformat,
        help="publish time in UTC to stop before",
    )
    options.add_argument("--source-ids", nargs="+")
    options.add_argument("--domains", nargs="+")
    options.add_argument("--exclude-domains", nargs="+")
    options.add_argument("--keywords", help="words that must all occur")
    options.add_argument("--phrase", help="words that must occur in a row")
    options.add_argument(
        "--title-only",
        action="store_true",
        help="look for keywords and phrase in the title alone",
    )


def _dataclass_from_options[T](cls: type[T], options: argparse.Namespace) -> T:
    return cls(**{field.name: getattr(options, field.name) for field in fields(cls)})


def _crawl(options: argparse.Namespace) -> None:
    """Crawl the last window completed before the trigger time into the landing zone."""
    spark = build_session()
    report = crawl(
        spark.read.parquet(options.feed),
        OutletDirectory(spark, options.directory) if options.directory else None,
        LandingZone(spark, options.landing),
        options.time or dt.datetime.now(dt.timezone.utc),
        options.window_hours,
        options.refresh_sources,
        filters=_dataclass_from_options(FeedFilter, options),
    )
    _show(report)


def _backfill(options: argparse.Namespace) -> None:
    """Backfill the landing zone for a date range."""
    spark = build_session()
    directory = (
        OutletDirectory(spark, options.directory).required().read()
        if options.directory
        else None
    )
    feed = spark.read.parquet(options.feed)
    landing = LandingZone(spark, options.landing)
    report = backfill(
        feed,
        directory,
        landing,
        options.first,
        options.last,
        _dataclass_from_options(FeedFilter, options),
    )
    _show(report.orderBy("landing_day"))


def _import_outlets(options: argparse.Namespace) -> None:
    """Import outlets from a JSON file into the outlet directory."""
    OutletDirectory(build_session(), options.directory).import_json(options.file)


def _ingest(options: argparse.Namespace) -> None:
    """Upsert landed files into the collection."""
    spark = build_session()
    batch = load_lines(LandingZone(spark, options.landing).read_lines(options.day))
    collection = Collection(spark, options.collection)
    quarantine = Quarantine(spark, options.quarantine)
    ingest(batch, collection, quarantine, options.force, options.strict)


def _ingest_incremental(options: argparse.Namespace) -> None:
    """Upsert the files that have landed since the last run."""
    spark = build_session()
    collection = Collection(spark, options.collection)
    quarantine = Quarantine(spark, options.quarantine)
    config = StreamConfig(options.checkpoint, options.interval)
    upsert_landing_stream(
        LandingZone(spark, options.landing), collection, quarantine, config
    ).awaitTermination()


def _export_hosted(options: argparse.Namespace) -> None:
    """Publish the landed articles as records for a hosted search index."""
    spark = build_session()
    HostedIndex(spark, options.output).publish(
        load_lines(LandingZone(spark, options.landing).read_lines()).articles
    )


def _export_tasks(options: argparse.Namespace) -> None:
    """Export landed records as tasks for an annotation tool."""
    landing = LandingZone(build_session(), options.landing)
    lines = landing.read_lines([options.day] if options.day else None, options.hour)
    export_tasks(
        parseable_records(validate_lines(lines)),
        options.landing,
        options.output,
        order="origin",
    )


def _index(options: argparse.Namespace) -> None:
    """Build a stored index for the collection. Later ingests keep it up to date."""
    analysis = ArticleAnalysis(options.stop_words, options.light_stems)
    Collection(build_session(), options.collection).required().build_index(analysis)


def _search(options: argparse.Namespace) -> None:
    """Show the top hits for a query."""
    search = ArticleSearch(Collection(build_session(), options.collection).required())
    date_field = "published_at" if options.newest else None
    hits = search.dataset(
        options.query, date_field=date_field, stored_fields=["source_name", "title"]
    )
    _show(hits.rows.orderBy("seq_no"))


def _index_texts(options: argparse.Namespace) -> None:
    """Store and index any JSON Lines collection of texts."""
    spark = build_session()
    documents = read_json_lines(spark, options.source, options.schema, options.id_field)
    TextCollection(spark, options.collection).store(
        documents, _dataclass_from_options(CollectionSpec, options)
    )


def _search_texts(options: argparse.Namespace) -> None:
    """Search an indexed text collection and show the top hits per language."""
    spark = build_session()
    hits = TextCollection(spark, options.collection).search(
        single_request(spark, query_text=options.query)
    )
    _show(hits.drop("request_id").orderBy("lang", "hit_rank"))


def _list_plans(options: argparse.Namespace) -> None:
    """List the built-in plans."""
    for name, plan in all_plans().items():
        print(f"{name}: {plan.__doc__.splitlines()[0]}")


def _run_plan(options: argparse.Namespace) -> None:
    """Run a plan against a warehouse and show the first rows of the result."""
    plan = all_plans()[options.plan]
    plan_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(plan).parameters
        else {}
    )
    result = plan(build_session(), options.data_dir, **plan_kwargs)
    _show(write_table(result, options.save) if options.save else result)


def _show(df: DataFrame) -> None:
    df.show(truncate=60)
