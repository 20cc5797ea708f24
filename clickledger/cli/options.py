"""Shared CLI argument definitions and helpers that build objects from parsed arguments."""

import argparse
import json
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from clickledger.addresses import open_store, open_topic
from clickledger.schemas import AD, CAMPAIGN, LEVELS, Level
from clickledger.sources.topics import StartPosition, Topic
from clickledger.stores.metric_store import TABLE_NAMES, MetricStore
from clickledger.streaming.ledgers import (
    CorrectedMinuteMetrics,
    SlidingMetrics,
    UserSessions,
)
from clickledger.streaming.runs import BATCH_SECONDS, Run
from clickledger.streaming.totals import LiveReach, RunningTotals

# Tables maintained by streaming jobs, grouped by input type: raw messages or parsed events.
MESSAGE_TABLES = {
    "totals": RunningTotals,
    "reach": LiveReach,
    "minutes": CorrectedMinuteMetrics,
}
EVENT_TABLES = {"sliding": SlidingMetrics, "sessions": UserSessions}
LIVE_TABLES = MESSAGE_TABLES | EVENT_TABLES


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load_options_file(path: str) -> dict[str, str]:
    return {
        key: str(value) for key, value in json.loads(Path(path).read_text()).items()
    }


def _parse_offsets(text: str) -> dict[int, int]:
    return {
        int(partition): int(offset) for partition, offset in json.loads(text).items()
    }


def _start(text: str) -> StartPosition:
    if text in ("earliest", "latest"):
        return text
    return _parse_offsets(text) if text.startswith("{") else _parse_timestamp(text)


def _level(name: str) -> Level:
    for level in LEVELS:
        if level.name == name:
            return level
    raise argparse.ArgumentTypeError(f"{name!r} is neither 'campaign' nor 'ad'")


TOPIC_ARGS = {
    "--topic": {"required": True, "help": "kafka://SERVERS/TOPIC, or a folder"},
    "--topic-options": {
        "type": _load_options_file,
        "help": "JSON file of Kafka options",
    },
    "--partitions": {
        "type": int,
        "default": 8,
        "help": "partitions to publish to in a folder",
    },
    "--max-batch": {
        "type": int,
        "help": "most messages (Kafka) or files (folder) per batch",
    },
}
STORE_ARGS = {
    "--store": {
        "required": True,
        "help": "JDBC URL, cassandra://HOSTS/KEYSPACE, keyed:FOLDER, or a folder",
    },
    "--store-options": {
        "type": _load_options_file,
        "help": "JSON file of credentials and options",
    },
    "--store-rejects": {"help": "folder for the rows that Cassandra cannot hold"},
    "--campaign-table": {
        "default": TABLE_NAMES[CAMPAIGN],
        "help": "default: %(default)s",
    },
    "--ad-table": {"default": TABLE_NAMES[AD], "help": "default: %(default)s"},
    "--time-column": {
        "default": "batch_time",
        "help": "name of the stamp in a database",
    },
    "--insert-only": {
        "action": "store_true",
        "help": "only insert into existing relational tables; a crash may repeat a batch",
    },
}
PROGRESS_ARGS = {
    "--progress": {"required": True, "help": "folder for this job's saved progress"}
}
RUN_ARGS = PROGRESS_ARGS | {
    "--every": {
        "type": int,
        "default": BATCH_SECONDS,
        "help": "seconds between batches",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "work off what has arrived, then stop",
    },
}
METRICS_JOB_ARGS = {
    "--start-at": {
        "type": _start,
        "default": "earliest",
        "help": 'for a new run: earliest, latest, a time, or offsets as in {"0": 500}',
    },
    "--freshness": {"help": "folder for a log of each appended batch's rate and delay"},
}
WINDOW_ARGS = {
    "--seconds": {"type": int, "default": 60, "help": "length of a window"},
    "--tolerance": {
        "type": int,
        "default": 600,
        "help": "most seconds between event and arrival",
    },
    "--lag": {
        "type": int,
        "default": 60,
        "help": "most seconds a partition is read behind",
    },
    "--dedupe": {"action": "store_true", "help": "count each event id once"},
}
BUDGET_ARGS = {
    "--budgets": {"required": True, "help": "Parquet table of booked budgets"},
    "--spent": {"required": True, "help": "Parquet table of stored campaign metrics"},
}
THRESHOLD_ARGS = {
    "--thresholds": {
        "type": int,
        "nargs": "+",
        "default": [80, 100],
        "help": "percent of a budget",
    }
}
AS_OF_ARGS = {
    "--as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last UTC date counted",
    }
}
MAX_FILES_ARGS = {"--max-batch": {"type": int, "help": "most files per batch"}}
CONSUMER_ARGS = {
    "--group": {"required": True, "help": "consumer group"},
    "--positions": {"required": True, "help": "folder for the group's positions"},
    "--until": {
        "type": _parse_offsets,
        "help": 'first offsets not to read, as in {"0": 500}',
    },
}
FILTER_ARGS = {
    "--start": {
        "type": _parse_timestamp,
        "help": "first time; UTC unless it names an offset",
    },
    "--end": {"type": _parse_timestamp, "help": "first time left out"},
    "--campaigns": {"nargs": "+", "help": "only these campaign ids"},
    "--bucket": {"type": int, "help": "seconds per time bucket; by default one total"},
}
LEVEL_ARGS = {"--level": {"type": _level, "required": True, "help": "campaign or ad"}}
HISTORY_ARGS = LEVEL_ARGS | {
    "--history": {"required": True, "help": "folder of the history table"}
}
DATE_RANGE_ARGS = {
    "--start-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first UTC date",
    },
    "--end-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first date left out",
    },
}
LIVE_TABLE_ARGS = {
    "kind": {"choices": LIVE_TABLES},
    "--table": {"required": True, "help": "folder of the table"},
}
QUERY_ARGS = {
    "name": {"help": "a query's name, as the 'queries' command lists it"},
    "--data": {"required": True, "help": "folder of input tables"},
}
CSV = {"--csv": {"required": True, "help": "event CSV file, or folder of them"}}
EVENTS_ARGS = {"--events": {"required": True, "help": "Parquet table of typed events"}}
RATE_CARD_ARGS = {
    "--rate-card": {"required": True, "help": "Parquet table of each ad's price"}
}
REJECTS_ARGS = {
    "--rejects": {"required": True, "help": "folder for rejected files and lines"}
}
SEND_TIME_ARGS = {
    "--send-time": {
        "type": _parse_timestamp,
        "help": "time of the events; by default now",
    }
}
DEDUP_WINDOW_ARGS = {
    "--within": {"type": int, "help": "seconds to remember an id; by default for good"}
}
RETENTION_ARGS = {
    "--keep-days": {"type": int, "default": 7, "help": "days that keep their batches"}
}
DESTINATION_ARGS = {"--into": {"required": True, "help": "folder to write to"}}
OUTPUT_ARGS = {
    "--output": {
        "help": "new Parquet folder for the result; by default its start is shown"
    }
}


def topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return open_topic(
        spark, args.topic, args.partitions, args.max_batch, args.topic_options
    )


def store(spark: SparkSession, args: argparse.Namespace) -> MetricStore:
    table_names = {CAMPAIGN: args.campaign_table, AD: args.ad_table}
    return open_store(
        spark,
        args.store,
        table_names,
        args.store_options,
        args.store_rejects,
        args.time_column,
        args.insert_only,
    )


def run(args: argparse.Namespace) -> Run:
    return (
        Run.catch_up(args.progress) if args.catch_up else Run(args.progress, args.every)
    )
