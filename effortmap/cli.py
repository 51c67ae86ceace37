"""Keep a warehouse of occurrence records up to date, and report on its sampling bias."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from effortmap.catalog import (
    STREAM_JOBS,
    TOPICS,
    get_all_queries,
    get_topic_queries,
    get_query_summary,
)
from effortmap.incremental.cells import CellMetrics
from effortmap.incremental.history import RecordHistory
from effortmap.incremental.records import CurrentRecords, records_to_messages
from effortmap.incremental.refresh import refresh_incrementally
from effortmap.ingest.admission import (
    BIRD_CLASS_KEY,
    MINIMUM_RECORDS,
    InsufficientRecordsError,
    check_min_volume,
    is_eligible,
)
from effortmap.ingest.store import OFFSET_LIMIT, RawStore
from effortmap.models.registry import MODELS, read_model, log_row_count
from effortmap.plans import refresh as weekly
from effortmap.plans.backfill import YearlySilver
from effortmap.plans.delivery import REPORTS, deliver_reports, read_report
from effortmap.plans.layers import LAYERS, build_layer
from effortmap.quality.checks import ChecksFailed
from effortmap.quality.suite import WAREHOUSE_CHECKS, check_warehouse
from effortmap.session import accepted_years, build_session
from effortmap.sources.documents import DEFAULT_ID_FIELD, read_documents
from effortmap.sources.pages import read_landed_pages
from effortmap.sources.tables import DataFolder, read_parquet
from effortmap.sources.warehouse import TableNotBuilt, Warehouse
from effortmap.streaming.loading import PageLoader

log = logging.getLogger("effortmap")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if the data is missing or fails validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except (ChecksFailed, TableNotBuilt, InsufficientRecordsError) as error:
        log.error("%s", error)
        return 1
    return 0


def list_queries(args: Namespace) -> None:
    """List all queries with their summaries."""
    for topic in TOPICS:
        print(topic)
        for name, query_fn in get_topic_queries(topic).items():
            print(f"  {name:<31}{get_query_summary(query_fn)}")


def query(args: Namespace) -> None:
    """Run a query against a directory of input tables or the records of an existing warehouse."""
    data_dir = args.data
    if args.warehouse:
        data_dir = DataFolder(
            args.data,
            occurrences=lambda: _read_raw_records(args).drop("page_id", "batch"),
            silver=lambda: read_model(_warehouse(args), "silver_build"),
        )
    _write_or_show(
        get_all_queries()[args.query](_get_spark_session(args), data_dir), args
    )


def seed(args: Namespace) -> None:
    """Seed the raw store with externally loaded records."""
    if args.documents:
        records = read_documents(_get_spark_session(args), args.records, args.id_field)
    else:
        records = read_parquet(_get_spark_session(args), args.records, "occurrences")
    RawStore(_warehouse(args)).seed(records)


def load(args: Namespace) -> None:
    """Load new records from landed pages into the raw store."""
    pages = read_landed_pages(_get_spark_session(args), args.pages)
    store = RawStore(_warehouse(args), args.id_field)
    if args.total is None and args.resume_from is None:
        store.load(pages)
    else:
        total = OFFSET_LIMIT if args.total is None else args.total
        store.load_range(pages, total, args.resume_from or 0)


def gate(args: Namespace) -> None:
    """Fail if the raw store is below the minimum record count."""
    check_min_volume(_read_raw_records(args), args.threshold, strict=True)


def refresh(args: Namespace) -> None:
    """Run the weekly job: volume check, load, layer builds, data quality checks and reports."""
    pages = read_landed_pages(_get_spark_session(args), args.pages)
    warehouse = _warehouse(args)
    options = (
        args.threshold,
        args.strict,
        args.build_id,
        args.retry_delay,
        args.id_field,
    )
    weekly.refresh(warehouse, pages, *options)
    for model in MODELS:
        log_row_count(model, read_model(warehouse, model))


def update(args: Namespace) -> None:
    """Incrementally refresh all models from the feed, validate them and deliver the reports."""
    refresh_incrementally(
        _warehouse(args), _read_feed(args), _build_eligibility_filter(args)
    )
    deliver_reports(_warehouse(args))


def report(args: Namespace) -> None:
    """Regenerate the weekly reports from the stored models."""
    deliver_reports(_warehouse(args))


def build(args: Namespace) -> None:
    """Rebuild one layer from its stored upstream layers."""
    build_layer(_warehouse(args), args.layer, _read_raw_records(args))


def check(args: Namespace) -> None:
    """Run the data quality checks on the stored models and fail on any violation."""
    check_warehouse(_warehouse(args)).show(len(WAREHOUSE_CHECKS), truncate=False)


def show(args: Namespace) -> None:
    """Preview a stored model or a delivered report, or export it for a dashboard."""
    read_fn = read_report if args.table in REPORTS else read_model
    _write_or_show(read_fn(_warehouse(args), args.table), args)


def backfill(args: Namespace) -> None:
    """Build the year-partitioned silver table, or backfill it to cover the accepted years."""
    table = YearlySilver(_warehouse(args))
    years = accepted_years(_get_spark_session(args))
    if table.is_built():
        log.info("rewrote the years %s", table.widen(_read_raw_records(args), years))
    else:
        table.build(_read_raw_records(args), years)


def merge(args: Namespace) -> None:
    """Upsert the feed and later loads into the current records and update the per-cell metrics."""
    feed = _read_feed_with_loaded_records(args)
    records = CurrentRecords(_warehouse(args))
    records.seed(_read_raw_records(args))
    records.catch_up(feed)
    cells = CellMetrics(_warehouse(args))
    cells.seed(_read_raw_records(args))
    cells.apply(feed)
    _write_or_show(cells.metrics.read(), args)


def history(args: Namespace) -> None:
    """Add the feed and later loads to the record history, or query it as of a timestamp."""
    record_history = RecordHistory(_warehouse(args))
    if args.feed:
        record_history.seed(_read_raw_records(args))
        record_history.update(_read_feed_with_loaded_records(args))
    _write_or_show(
        record_history.as_of(args.as_of) if args.as_of else record_history.read(), args
    )


def stream(args: Namespace) -> None:
    """Run a streaming job on a landing directory, resuming from its last checkpoint."""
    if args.job == PageLoader.name:
        job = PageLoader(_warehouse(args), args.id_field)
        job.follow(args.landing, args.every)
    else:
        job = STREAM_JOBS[args.job](_warehouse(args))
        job.seed(_read_raw_records(args))
        job.follow(args.landing, args.every, _build_eligibility_filter(args))
    _write_or_show(job.result(), args)


def _get_spark_session(args: Namespace) -> SparkSession:
    settings = dict(args.conf)
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(args), args.warehouse, args.name)


def _read_raw_records(args: Namespace) -> DataFrame:
    return RawStore(_warehouse(args)).read()


def _read_feed(args: Namespace) -> DataFrame:
    return read_parquet(_get_spark_session(args), args.feed, "occurrence_feed")


def _build_eligibility_filter(args: Namespace) -> Column | None:
    return is_eligible(args.class_key) if args.eligible_only else None


def _read_feed_with_loaded_records(args: Namespace) -> DataFrame:
    """Union the feed, optionally filtered for eligibility, with loaded records as messages."""
    feed = (
        _read_feed(args).filter(_build_eligibility_filter(args))
        if args.eligible_only
        else _read_feed(args)
    )
    loaded_messages = records_to_messages(RawStore(_warehouse(args)).read_loaded())
    return feed.unionByName(loaded_messages, allowMissingColumns=True)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, "errorifexists", header=True)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    warehouse_opts = ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_opts.add_argument(
        "--name", default="effortmap", help="prefix of its catalog databases"
    )

    output_opts = ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="new folder for all rows; without it, some are printed"
    )
    output_opts.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="number of rows to print"
    )

    page_opts = ArgumentParser(add_help=False)
    page_opts.add_argument(
        "--pages", required=True, help="folder of landed pages (JSON Lines)"
    )

    id_opts = ArgumentParser(add_help=False)
    id_opts.add_argument(
        "--id-field", default=DEFAULT_ID_FIELD, help="the JSON field with a record's id"
    )

    filter_opts = ArgumentParser(add_help=False)
    filter_opts.add_argument(
        "--eligible-only", action="store_true", help="apply the source rules"
    )
    filter_opts.add_argument(
        "--class-key", type=int, default=BIRD_CLASS_KEY, help="class they admit"
    )

    volume_opts = ArgumentParser(add_help=False)
    volume_opts.add_argument(
        "--threshold", type=int, default=MINIMUM_RECORDS, help="ids needed"
    )

    parser = ArgumentParser(prog="effortmap", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: ArgumentParser) -> Callable:
        text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=text, description=text
        )
        subparser.set_defaults(command=handler, conf=[])
        subparser.add_argument(
            "--conf",
            action="append",
            type=_parse_setting,
            help="a setting, as KEY=VALUE",
        )
        return subparser.add_argument

    add_command("list", list_queries)

    add_argument = add_command("query", query, output_opts)
    add_argument(
        "query",
        choices=get_all_queries(),
        metavar="QUERY",
        help="a name that 'list' prints",
    )
    add_argument("--data", default=".", help="folder that holds <table>.parquet")
    add_argument(
        "--warehouse",
        help="take the records and clean rows from this warehouse instead",
    )
    add_argument("--name", default="effortmap", help="prefix of its catalog databases")

    add_argument = add_command("seed", seed, warehouse_opts, id_opts)
    add_argument(
        "--records", required=True, help="Parquet with the columns of occurrences"
    )
    add_argument(
        "--documents", action="store_true", help="they are JSON Lines documents instead"
    )

    add_argument = add_command("load", load, warehouse_opts, page_opts, id_opts)
    add_argument(
        "--total", type=int, help=f"page offset to stop before, at most {OFFSET_LIMIT}"
    )
    add_argument("--resume-from", type=int, help="page offset to start at")

    add_command("gate", gate, warehouse_opts, volume_opts)

    add_argument = add_command(
        "refresh", refresh, warehouse_opts, page_opts, id_opts, volume_opts
    )
    add_argument(
        "--strict",
        action="store_true",
        help="stop if the store stays under the threshold",
    )
    add_argument(
        "--build-id", help="name of this build; give it again to continue a failed one"
    )
    add_argument(
        "--retry-delay",
        type=float,
        default=0,
        help="seconds before a layer is tried again",
    )

    feed_help = "Parquet with the columns of occurrence_feed"
    add_command("update", update, warehouse_opts, filter_opts)(
        "--feed", required=True, help=feed_help
    )
    add_command("report", report, warehouse_opts)
    add_command("build", build, warehouse_opts)("layer", choices=LAYERS)
    add_command("check", check, warehouse_opts)
    add_command("show", show, warehouse_opts, output_opts)(
        "table", choices=[*MODELS, *REPORTS]
    )
    add_command("backfill", backfill, warehouse_opts)

    add_command("merge", merge, warehouse_opts, filter_opts, output_opts)(
        "--feed", required=True, help=feed_help
    )

    add_argument = add_command(
        "history", history, warehouse_opts, filter_opts, output_opts
    )
    add_argument("--feed", help=feed_help)
    add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="an ISO time, in UTC unless it says otherwise",
    )

    add_argument = add_command(
        "stream", stream, warehouse_opts, id_opts, filter_opts, output_opts
    )
    add_argument("job", choices=STREAM_JOBS)
    add_argument(
        "--landing", required=True, help="folder in which pages or feed files arrive"
    )
    add_argument("--every", help="keep running at this interval, such as '1 minute'")
    return parser
