"""Small synthetic input tables with many nulls, ties, duplicates and boundary values.

Values are sampled from short lists, so keys and timestamps collide far more than in real data.
"""

import csv
import io
import json
import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from clickledger.schemas import AD, CAMPAIGN, CSV_COLUMNS, Level
from clickledger.sources.tables import TABLE_SCHEMAS
from tests.support import to_arrow_table, make_delta

CAMPAIGNS = ["camp_7"] * 6 + [
    "camp_44",
    "camp_7 ",
    "CAMP_7",
    "camp_～",
    "camp_😀",
    "",
    None,
]
ADS = ["ad_1"] * 4 + ["ad_2", "ad_3", "ad_4", "ad_5", "", None]
USERS = ["bot"] * 4 + [
    "u1",
    "u2",
    "u3",
    "u4",
    "u5",
    "u6",
    'say "hi", u7',
    " u1",
    "",
    None,
]
EVENT_TYPES = ["click", "impression"] * 4 + ["Click", "click ", "", None]
PRICES = ["0.35", "0.35", "1.2", "0.005", "-0.005", "0", "-1", "99999.999999", None]
WHOLE_CENT_PRICES = [0.35, 1.2, "1.20", "35e-2", -1, 0, "n/a", "", None]

# Offsets at, just before and just after the slot, window, gap and tolerance boundaries.
BOUNDARY_SECONDS = [0, 5, 10, 20, 60, 70, 600, 900, 1800, 3600, 7200]
JITTER_SECONDS = [0, 0, 0, 0.000001, -0.000001, 0.5]


def _generate_boundary_timestamp(rng: Random, base_time: datetime) -> datetime:
    seconds = rng.choice([-1, 1]) * rng.choice(BOUNDARY_SECONDS) + rng.choice(
        JITTER_SECONDS
    )
    return base_time + timedelta(seconds=seconds)


def _day(month: int, day: int, year: int = 2024) -> datetime:
    return datetime(year, month, day, tzinfo=UTC)


def _generate_event_fields(rng: Random) -> dict:
    return {
        "event_id": rng.choice([None, "", "storm", *[f"e{rng.randrange(700)}"] * 7]),
        "event_type": rng.choice(EVENT_TYPES),
        "user_id": rng.choice(USERS),
        "ad_id": rng.choice(ADS),
        "campaign_id": rng.choice(CAMPAIGNS),
    }


def _events(rng: Random) -> list[dict]:
    days = [_day(1, 1, 1970), _day(2, 19), _day(2, 25), _day(2, 26), _day(2, 26), None]
    events = []
    for _ in range(900):
        day, price = rng.choice(days), rng.choice(PRICES)
        time_field = {"event_time": day and _generate_boundary_timestamp(rng, day)}
        events.append(
            {
                **_generate_event_fields(rng),
                **time_field,
                "cost_per_click": price and Decimal(price),
            }
        )
    return events + rng.choices(events[:20], k=100)


def _generate_messages(rng: Random) -> list[dict]:
    malformed_payloads = [
        None,
        b"",
        b"{}",
        b"null",
        b"[1]",
        b"ping",
        b'{"event_id": "cut',
        b'{"a": "\xff"}',
    ]
    messages = []
    for offset in range(900):
        broker_time = _generate_boundary_timestamp(rng, _day(3, 4))
        sent_at = _generate_boundary_timestamp(rng, broker_time).timestamp()
        payload = {
            **_generate_event_fields(rng),
            "timestamp": rng.choice(
                [sent_at] * 8 + [str(sent_at), sent_at * 1000, "noon", None]
            ),
            "cost_per_click": rng.choice(WHOLE_CENT_PRICES),
            **rng.choice(
                [{}, {}, {"user_id": 17}, {"extra": {"ad_id": [1]}}, {"x": True}]
            ),
        }
        key = (payload["campaign_id"] or "").encode()
        messages.append(
            {
                "partition_id": rng.choice([0, 0, 1, 5]),
                "msg_offset": 3 * offset,
                "broker_time": broker_time,
                "msg_key": rng.choice([key] * 8 + [None, b"\xff", b"camp_44"]),
                "msg_value": rng.choice(
                    [json.dumps(payload).encode()] * 80 + malformed_payloads
                ),
            }
        )
    return messages


def _format_csv_line(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_csv_lines(rng: Random) -> list[dict]:
    columns = list(CSV_COLUMNS)
    headers = [
        columns,
        columns[::-1],
        ["note", *columns],
        columns[1:-1],
        [*columns[1:], "ID"],
    ]
    files = [[",".join(columns)], [",".join(columns)], [""]]
    for file_index, header in enumerate(headers * 2):
        quoting = csv.QUOTE_ALL if file_index % 2 else csv.QUOTE_MINIMAL
        lines = [_format_csv_line(header, quoting)]
        for _ in range(40):
            record = {
                **_generate_event_fields(rng),
                "cost_per_click": rng.choice(WHOLE_CENT_PRICES),
            }
            fields = [record.get(name, 'a, "b"') for name in header]
            row = rng.choice(
                [fields] * 8 + [fields[:3], [*fields, "surplus"], header, []]
            )
            lines.append(_format_csv_line(row, quoting))
        files.append(lines)
    return [
        {"file_id": file_id, "line_no": 7 + 2 * position, "line_text": line}
        for file_id, lines in enumerate([*files, files[3]], start=-1)
        for position, line in enumerate(lines)
    ]


def _deltas(rng: Random, level: Level, batch_times: list[datetime]) -> list[dict]:
    deltas = [
        make_delta(
            level,
            rng.choice(batch_times),
            *(rng.choice(CAMPAIGNS), rng.choice(ADS))[: len(level.ids)],
            clicks=rng.choice([0, 0, 1, 2, 30]),
            impressions=rng.choice([0, 0, 1, 2, 70]),
            cost=rng.choice([0.1, 0.1, 0.2, 0.7, 0.0, -0.3, None, math.nan, -math.inf]),
        )
        for _ in range(500)
    ]
    return deltas + deltas[:40]


def _generate_bookings(rng: Random) -> list[dict]:
    days = [(1, 7), (2, 15), (2, 26), (3, 2), (3, 3), (3, 4), (3, 4), (3, 9), (4, 30)]
    dates = [*(_day(*day).date() for day in days), None]
    amounts = ["0.01", "0.5", "1.75", "4", "9.99", "25", "60", "0", "-5", None]
    return [
        {
            "booking_id": booking_id,
            "campaign_id": rng.choice(CAMPAIGNS),
            "first_date": rng.choice(dates),
            "last_date": rng.choice(dates),
            "budget": (amount := rng.choice(amounts)) and Decimal(amount),
        }
        for booking_id in range(400)
    ]


def _generate_site_events(rng: Random) -> list[dict]:
    slots = ["0", "4", "5", "99", "100", "-1", "5.0", '"5"', "null"]
    props = [f'{{"k": {slot}}}' for slot in slots] + ["{}", '{"k": 1', None]
    return [
        {
            "event_id": event_id,
            "event_type": rng.choice(
                ["view", "click", "click", "impression", "signup", None]
            ),
            "value": rng.choice([0.1, 0.125, 2.5, 1e12, math.nan, math.inf, None]),
            "props": rng.choice(props),
        }
        for event_id in range(200)
    ]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write every input table as Parquet, using an empty table for any not provided."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    days = [
        _day(1, 7),
        *(_day(2, day) for day in (1, 8, 15, 19, 22, 25, 26)),
        _day(3, 3),
    ]
    batch_times = [_generate_boundary_timestamp(rng, day) for day in days * 6]
    group_offsets = [
        ("inspector", 0, 900),
        ("inspector", 1, 5000),
        ("inspector", 9, 1),
        ("b", 5, 31),
    ]
    rate_card = [
        ("ad_1", "camp_7", "0.35"),
        ("ad_2", "camp_44", "0.005"),
        ("idle", "camp_7", "1"),
    ]
    tables = {
        "ad_events": _events(rng),
        "ad_messages": _generate_messages(rng),
        "event_csv_lines": _generate_csv_lines(rng),
        "ad_deltas": _deltas(rng, AD, batch_times[3:]),
        "campaign_deltas": _deltas(rng, CAMPAIGN, batch_times),
        "events": _generate_site_events(rng),
        "group_offsets": [
            {"group_id": group, "partition_id": partition, "next_offset": offset}
            for group, partition, offset in group_offsets
        ],
        "rate_card": [
            {"ad_id": ad, "campaign_id": campaign, "cpc": Decimal(cpc)}
            for ad, campaign, cpc in rate_card
        ],
        "campaign_budgets": _generate_bookings(Random(seed)),
    }
    for records in tables.values():
        rng.shuffle(records)
    write_tables(data_dir, tables)
