"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickledger.cli import options
from clickledger.jobs import ingest
from clickledger.jobs.consume import Consumer
from clickledger.jobs.history import History
from clickledger.operators.budgets import compute_budget_pacing
from clickledger.operators.messages import parse_events_with_arrival
from clickledger.operators.metrics import aggregate_by_time_bucket, compute_delta_totals
from clickledger.operators.pricing import price_clicks
from clickledger.plans.catalog import all_queries
from clickledger.schemas import (
    EVENT_WITH_ARRIVAL_SCHEMA,
    BOOKING_SCHEMA,
    CAMPAIGN,
    EVENT_SCHEMA,
    RATE_CARD_SCHEMA,
)
from clickledger.sources.event_csv import read_records, write_events_csv
from clickledger.stores.batches import BatchTable
from clickledger.stores.sql import SqlMetricStore
from clickledger.streaming.archive import start_archiving
from clickledger.streaming.budget_alerts import BudgetAlerts
from clickledger.streaming.csv_folder import CsvFolderMetrics
from clickledger.streaming.dedupe import start_first_arrivals, start_retry_filter
from clickledger.streaming.deltas import start_metrics_job
from clickledger.streaming.freshness import FreshnessLog
from clickledger.streaming.runs import await_termination
from clickledger.streaming.windows import WindowedMetrics
from clickledger.workspace import Scratch

Command = Callable[[SparkSession, Namespace], None]

# Command name -> (handler, {argument name: add_argument kwargs}).
COMMANDS: dict[str, tuple[Command, dict[str, dict]]] = {}


def _register_command(arg_specs: dict[str, dict]) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        COMMANDS[command.__name__.replace("_", "-")] = (command, arg_specs)
        return command

    return register


def _events(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(args.events)


def _read_budgets_and_spend(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    bookings = spark.read.schema(BOOKING_SCHEMA).parquet(args.budgets)
    return bookings, spark.read.schema(CAMPAIGN.delta_schema).parquet(args.spent)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


@_register_command(
    options.TOPIC_ARGS
    | options.STORE_ARGS
    | options.RUN_ARGS
    | options.METRICS_JOB_ARGS
)
def stream_metrics(spark: SparkSession, args: Namespace) -> None:
    """Stream metrics from the topic into a store's campaign and ad tables."""
    topic = options.topic(spark, args)
    store = options.store(spark, args)
    record_freshness = (
        FreshnessLog(spark, args.freshness).record if args.freshness else None
    )
    await_termination(
        start_metrics_job(
            topic, store, options.run(args), args.start_at, record_freshness
        )
    )


@_register_command(options.STORE_ARGS)
def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create any missing metric and reject tables in a relational store."""
    store = options.store(spark, args)
    if not isinstance(store, SqlMetricStore):
        raise ValueError("Only a relational store has tables to create")
    store.create_tables()


@_register_command(
    options.STORE_ARGS | options.LEVEL_ARGS | options.FILTER_ARGS | options.OUTPUT_ARGS
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Aggregate stored metrics over the whole time range or by time bucket."""
    deltas = options.store(spark, args).read(
        args.level, args.start, args.end, args.campaigns
    )
    if args.bucket:
        _write_or_show(aggregate_by_time_bucket(deltas, args.level, args.bucket), args)
    else:
        _write_or_show(compute_delta_totals(deltas, args.level), args)


@_register_command(
    options.TOPIC_ARGS
    | options.DESTINATION_ARGS
    | options.RUN_ARGS
    | options.LEVEL_ARGS
    | options.WINDOW_ARGS
)
def stream_windows(spark: SparkSession, args: Namespace) -> None:
    """Append metrics for each event-time window once it closes, and print a timing report."""
    job = WindowedMetrics(
        spark,
        args.into,
        options.run(args),
        seconds=args.seconds,
        tolerance=args.tolerance,
        lag=args.lag,
        level=args.level,
        dedupe=args.dedupe,
    )
    print(job.run(options.topic(spark, args).stream()))


@_register_command(options.LIVE_TABLE_ARGS | options.TOPIC_ARGS | options.RUN_ARGS)
def keep_table(spark: SparkSession, args: Namespace) -> None:
    """Maintain a live table of totals, reach, per-minute metrics, sliding windows or sessions."""
    messages = options.topic(spark, args).stream()
    input_df = (
        parse_events_with_arrival(messages)
        if args.kind in options.EVENT_TABLES
        else messages
    )
    await_termination(
        options.LIVE_TABLES[args.kind](spark, args.table).start(
            input_df, options.run(args)
        )
    )


@_register_command(options.LIVE_TABLE_ARGS | options.OUTPUT_ARGS)
def read_table(spark: SparkSession, args: Namespace) -> None:
    """Read the current snapshot of a table maintained by keep-table."""
    _write_or_show(options.LIVE_TABLES[args.kind](spark, args.table).read(), args)


@_register_command(options.LIVE_TABLE_ARGS)
def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List a live table's superseded directories. Stop its job before deleting them."""
    for path in options.LIVE_TABLES[args.kind](spark, args.table).superseded():
        print(path)


@_register_command(options.BUDGET_ARGS | options.AS_OF_ARGS | options.OUTPUT_ARGS)
def pace_budgets(spark: SparkSession, args: Namespace) -> None:
    """Compare each flight's spend with its budget, and project when it will run out."""
    _write_or_show(
        compute_budget_pacing(*_read_budgets_and_spend(spark, args), args.as_of), args
    )


@_register_command(
    options.BUDGET_ARGS
    | options.THRESHOLD_ARGS
    | options.TOPIC_ARGS
    | options.DESTINATION_ARGS
    | options.RUN_ARGS
)
def watch_budgets(spark: SparkSession, args: Namespace) -> None:
    """Append an alert when a flight's live spend first reaches each budget threshold."""
    alerts = BudgetAlerts(
        args.into, *_read_budgets_and_spend(spark, args), args.thresholds
    )
    await_termination(
        alerts.start(options.topic(spark, args).stream(), options.run(args))
    )
    alerts.read().show(truncate=False)


@_register_command(
    options.TOPIC_ARGS
    | options.DESTINATION_ARGS
    | options.RUN_ARGS
    | options.DEDUP_WINDOW_ARGS
)
def dedupe_topic(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into a deduplicated, typed event table."""
    events = parse_events_with_arrival(options.topic(spark, args).stream())
    table = BatchTable(spark, args.into, EVENT_WITH_ARRIVAL_SCHEMA)
    if args.within is None:
        await_termination(start_first_arrivals(events, table, options.run(args)))
    else:
        await_termination(
            start_retry_filter(events, table, options.run(args), args.within)
        )


@_register_command(options.TOPIC_ARGS | options.DESTINATION_ARGS | options.RUN_ARGS)
def archive_topic(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into a typed event table divided by date."""
    await_termination(
        start_archiving(
            options.topic(spark, args).stream(), args.into, options.run(args)
        )
    )


@_register_command(
    options.TOPIC_ARGS | options.CONSUMER_ARGS | options.DESTINATION_ARGS
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Append a consumer group's unread messages to a Parquet table."""
    consumer = Consumer(options.topic(spark, args), args.group, args.positions)
    with consumer.poll(args.until) as messages:
        messages.write.parquet(args.into, mode="append")


@_register_command(
    options.CSV | options.TOPIC_ARGS | options.REJECTS_ARGS | options.SEND_TIME_ARGS
)
def publish_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish event CSV files to the topic."""
    with Scratch(spark, "csv") as scratch:
        records = read_records(spark, args.csv, scratch)
        ingest.publish_csv(
            records, options.topic(spark, args), args.rejects, args.send_time
        )


@_register_command(
    options.CSV
    | options.TOPIC_ARGS
    | options.STORE_ARGS
    | options.PROGRESS_ARGS
    | options.REJECTS_ARGS
    | options.OUTPUT_ARGS
)
def csv_to_totals(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files, stream them into a store, and report totals per ad."""
    topic = options.topic(spark, args)
    store = options.store(spark, args)
    with Scratch(spark, "csv") as scratch:
        records = read_records(spark, args.csv, scratch)
        _write_or_show(
            ingest.csv_to_ad_totals(records, topic, store, args.progress, args.rejects),
            args,
        )


@_register_command(
    options.CSV | options.DESTINATION_ARGS | options.RUN_ARGS | options.MAX_FILES_ARGS
)
def watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Store campaign metrics for each CSV file that lands in a directory."""
    await_termination(
        CsvFolderMetrics(spark, args.into).start(
            args.csv, options.run(args), args.max_batch
        )
    )


@_register_command(
    options.EVENTS_ARGS | options.RATE_CARD_ARGS | options.DESTINATION_ARGS
)
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Price clicks from the rate card and export the events as CSV files."""
    rate_card = spark.read.schema(RATE_CARD_SCHEMA).parquet(args.rate_card)
    write_events_csv(price_clicks(_events(spark, args), rate_card), args.into)


@_register_command(options.HISTORY_ARGS | options.STORE_ARGS | options.DATE_RANGE_ARGS)
def load_history(spark: SparkSession, args: Namespace) -> None:
    """Load a date range from a store into the history table."""
    history = History(spark, args.history, args.level)
    history.take_over(options.store(spark, args), args.start_date, args.end_date)


@_register_command(options.HISTORY_ARGS | options.EVENTS_ARGS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild hourly history for every date that has archived events."""
    History(spark, args.history, args.level).backfill(_events(spark, args))


@_register_command(options.HISTORY_ARGS | options.EVENTS_ARGS | options.DATE_RANGE_ARGS)
def restate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a date range in the history table with hourly metrics from archived events."""
    history = History(spark, args.history, args.level)
    history.restate(_events(spark, args), args.start_date, args.end_date)


@_register_command(options.HISTORY_ARGS | options.RETENTION_ARGS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Roll up older history partitions to daily grain."""
    History(spark, args.history, args.level).compact(args.keep_days)


@_register_command(options.QUERY_ARGS | options.OUTPUT_ARGS)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a directory of tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)
