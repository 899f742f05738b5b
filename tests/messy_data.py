"""Generators for small synthetic input tables with many edge cases."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staylens.sources import schemas
from staylens.vocabulary import DEFAULT_VOCABULARY

SCHEMAS = {
    "app_users": schemas.USERS,
    "app_events": schemas.RECEIVED_EVENTS,
    "user_updates": schemas.USER_UPDATES,
    "user_csv_lines": schemas.CSV_LINES,
    "event_csv_lines": schemas.CSV_LINES,
    "funnel_stages": schemas.FUNNEL_STAGES,
    "events": {"user_id": "bigint", "ts": "timestamp_ntz", "event_type": "string"},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

START_TIME = datetime(2024, 5, 27)
# This midnight is skipped by a DST transition in the tests' time zone.
DST_GAP_MIDNIGHT = datetime(2024, 9, 8)
HEAVY_USER_ID = 2**40
ONE_MICROSECOND = timedelta(microseconds=1)
CHANNELS = [
    "Referral",
    "Referral",
    "Social",
    "Email",
    "Social ",
    "",
    None,
    "All Users",
    'a,"b"\n',
]
PLANS = ["Free", "Free", "Starter", "Pro", "pro", "", None]
COUNTRIES = ["Chile", "Türkiye", "Türkiye", None]
FEATURES = [
    "board",
    "board",
    "search",
    "Search",
    "",
    None,
    "～",
    "\U0001f4ca",
    "x" * 3000,
]
EVENT_TYPES = [
    *DEFAULT_VOCABULARY.known_types,
    *DEFAULT_VOCABULARY.engagement * 3,
    "SIGNUP",
    "feature_used ",
    "",
    None,
]
# Gaps between consecutive events, at or near the thresholds that metrics use.
EVENT_GAPS = [
    timedelta(0),
    timedelta(seconds=0.6),
    timedelta(minutes=7),
    timedelta(minutes=30),
    timedelta(minutes=30) + ONE_MICROSECOND,
    timedelta(hours=23, minutes=45),
    timedelta(hours=24),
    timedelta(hours=24) + ONE_MICROSECOND,
    timedelta(days=6),
    timedelta(days=14),
]
IDLE_GAPS = [timedelta(days=days) for days in (30, 44, 45, 46, 70)]
ARRIVAL_DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0, 1, 24, 72, -72, 73, -73, 24 * 150)
]


def generate_tables(seed: int, user_count: int = 70) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    users = [
        _generate_user(rng, user_id)
        for user_id in (HEAVY_USER_ID, *range(-2, user_count))
    ]
    events = _generate_events(rng, users)
    shop_event_types = ["click", "view", "purchase", "error", None]
    return {
        "app_users": users,
        "app_events": events,
        "user_updates": _generate_updates(rng, events),
        "user_csv_lines": _generate_csv_lines(
            rng, list(schemas.USERS), users + users[:20]
        ),
        "event_csv_lines": _generate_csv_lines(
            rng, list(schemas.EVENTS), [row[:4] for row in events]
        ),
        "funnel_stages": [
            (
                name,
                rng.randint(-1, 4),
                rng.choice(EVENT_TYPES[:-1]),
                rng.choice([None, *FEATURES[:6]]),
            )
            for name in "abcd" * 6
        ]
        + [("unreached", 1, "nothing", None), ("unreached", 7, "signup", None)],
        "events": [
            (user_id, ts, rng.choice(shop_event_types)) for user_id, ts, *_ in events
        ],
    }


def _maybe_null(rng: random.Random, value, probability: float = 0.04):
    return None if rng.random() < probability else value


def _generate_user(rng: random.Random, user_id: int) -> tuple:
    signup_date = (START_TIME + timedelta(days=rng.randrange(330))).date()
    cohort_month = rng.choice(
        [signup_date.replace(day=1)] * 8 + [START_TIME.date(), None]
    )
    attributes = (rng.choice(CHANNELS), rng.choice(PLANS), rng.choice(COUNTRIES))
    return (user_id, _maybe_null(rng, signup_date), cohort_month, *attributes)


def _generate_events(rng: random.Random, users: list[tuple]) -> list[tuple]:
    events = []
    for user_id, signup_date, *_ in [
        *users[:-4],
        (9001, None),
        (9002, None),
        (None, None),
    ]:
        ts = datetime.fromisoformat(str(signup_date or START_TIME)) + timedelta(
            rng.choice([0, 0, -35])
        )
        initial_types = [
            name for name in DEFAULT_VOCABULARY.known_types[:3] if rng.random() < 0.7
        ]
        for event_type in initial_types + rng.choices(
            EVENT_TYPES, k=rng.choice([0, 3, 10, 60])
        ):
            events.append((user_id, ts, event_type))
            ts += rng.choice(IDLE_GAPS if rng.random() < 0.05 else EVENT_GAPS)
    ts = DST_GAP_MIDNIGHT - timedelta(days=2)
    for _ in range(len(events) // 2):
        events.append((HEAVY_USER_ID, ts, rng.choice(DEFAULT_VOCABULARY.engagement)))
        ts += rng.choice(EVENT_GAPS[:4])
    events.append((None, datetime(2023, 12, 31), "session_start"))
    events.append((3, datetime(2024, 1, 15), "churned"))
    events.append((3, datetime(2023, 10, 31, 23, 59, 59), "feature_used"))

    rows = [
        (
            user_id,
            _maybe_null(rng, ts, 0.02),
            event_type,
            rng.choice(FEATURES),
            ts + rng.choice(ARRIVAL_DELAYS),
        )
        for user_id, ts, event_type in events
        if ts < START_TIME + timedelta(days=320)
    ]
    rows += [
        (*row[:4], row[4] + rng.choice(ARRIVAL_DELAYS))
        for row in rng.sample(rows, len(rows) // 10)
    ]
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: random.Random, events: list[tuple]) -> list[tuple]:
    update_keys = [
        (user_id, ts)
        for user_id, ts, *_ in events
        if user_id is not None and ts is not None
    ]
    update_keys = rng.sample(update_keys, len(update_keys) // 12) + [
        (7001, START_TIME),
        (7002, START_TIME),
    ]
    update_keys += rng.sample(update_keys, len(update_keys) // 3)
    rng.shuffle(update_keys)
    rows = []
    for update_id, (user_id, ts) in enumerate(update_keys):
        _, signup_date, _, *attributes = _generate_user(rng, user_id)
        rows.append(
            (update_id, user_id, ts, rng.random() < 0.2, signup_date, *attributes)
        )
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_csv_lines(
    rng: random.Random, columns: list[str], rows: list[tuple]
) -> list[tuple]:
    """Generate CSV lines with reordered, extra and missing columns, and malformed values."""
    corrupt_values = [
        "",
        '""',
        "+1",
        " 1",
        "1.0",
        "9" * 20,
        "-0",
        "2024-02-30",
        "2024-2-3",
        'a"b',
        '"a"b',
    ]
    corrupt_values += [
        '"',
        "2024-06-01 24:00:00",
        "2024-06-01T10:00:00",
        "2024-06-01 10:00:60",
        "٣",
        "1,2",
    ]

    def format_field(value) -> str:
        if rng.random() < 0.04:
            return rng.choice(corrupt_values)
        text = "" if value is None else str(value).split(".")[0].replace("\n", "")
        must_quote = '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if must_quote else text

    layouts = [columns, columns[::-1], [*columns[1:], "extra", columns[0]]]
    layouts += [columns[1:], [*columns, columns[0]], columns]
    lines = []
    for file_id, names in enumerate(layouts):
        header = ",".join(f'"{name}"' if file_id == 1 else name for name in names)
        records = [
            dict(zip(columns, row))
            for row in (rows[file_id::3] if file_id < 3 else rows[:3])
        ]
        body = [
            ",".join(format_field(record.get(name)) for name in names)
            for record in records
        ]
        numbered_lines = list(enumerate([header, *body, "", header], start=1))
        lines += [
            (file_id, line_number, text)
            for line_number, text in numbered_lines[file_id == 5 :]
        ]
    return lines


def to_arrow_table(schema: schemas.Schema, rows: list[tuple]) -> pa.Table:
    """Convert row tuples to an Arrow table with the given schema."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    return pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
