"""A small synthetic test dataset covering key skew, dirty data and other edge cases."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from corate.sources.tables import SCHEMAS
from tests.support import timestamp_at

HOT_MOVIE_ID = 2**63 - 1
HOT_USER_ID = -(2**63)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_RATING_VALUES = [0.5, 1.0, 2.0, 2.5, 3.0, 3.0, 3.5, 4.0, 4.0, 5.0]

# CSV lines that are deliberately malformed, or unusual but still parseable.
_EDGE_CASE_LINES = [
    "",
    "   ",
    "7",
    "7,8",
    "7,,4.0",
    "7;8;4.0",
    "guest,8,4.0",
    "7,8.5,4.0",
    "7,9223372036854775808,4.0",
    "-9223372036854775808,+008,4.",
    '" 7",8,4.0',
    '"7,8,4.0',
    ' "7" , 8 ,"4.50","a ""remark"", 日本語"',
    '7,8,"3,5"',
    "7,8,NaN",
    "7,8,Infinity",
    "7,8,1e999",
    "7,8,4.0d",
    "7,9,-.5",
    "٧,8,4.0",
    "7\t,8,4.0",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the schema of the named table."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to a data folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    ratings = make_edge_case_ratings()
    requests = make_edge_case_requests()
    return write_tables(
        folder,
        movie_ratings=ratings,
        test_pairs=requests,
        rating_feed=make_edge_case_feed(),
        rating_lines=_make_line_rows("user,movie,rating", [row[:3] for row in ratings]),
        test_lines=_make_line_rows("user,movie", requests),
    )


def make_edge_case_ratings() -> list[tuple]:
    rng = random.Random(1)
    users = [0, -3, *range(1, 34), 2**40]
    movies = [0, -3, *range(1, 28), 2**41]
    pairs = [(user, HOT_MOVIE_ID) for user in users if rng.random() < 0.85]
    pairs += [(user, 5) for user in users if rng.random() < 0.5]
    pairs += [
        (user, movie)
        for user in users
        for movie in rng.sample(movies, rng.randint(1, 12))
    ]
    pairs += [
        (HOT_USER_ID, movie) for movie in [*movies, HOT_MOVIE_ID, *range(100, 160)]
    ]
    pairs += [(1, movie) for movie in range(100, 125)]
    co_rated_pairs = [(user, movie) for user in users[:8] for movie in range(200, 204)]
    pairs += [pair for pair in co_rated_pairs if rng.random() < 0.9]
    disconnected_pairs = [(900, 900), (900, 901), (901, 901), (902, 902)]
    rows = [
        (*pair, rng.choice(_RATING_VALUES), timestamp_at(hours=rng.randint(-3000, -1)))
        for pair in pairs + disconnected_pairs
    ]
    rows += [
        (50, movie, 3.3, timestamp_at(days=-5))
        for movie in (1, 2, 3, 5, 8, 13, HOT_MOVIE_ID)
    ]
    for clone_id in range(400, 434):
        for shared_id, rating in ((2, 1.0), (3, 4.0), (4, 3.5)):
            rows += [
                (clone_id, shared_id, rating, timestamp_at(days=-9)),
                (shared_id, clone_id, rating, timestamp_at(days=-9)),
            ]
    rows += [
        (*row[:2], rng.choice(_RATING_VALUES), row[3]) for row in rng.sample(rows, 15)
    ]
    rows += rng.sample(rows, 15)
    rows += [
        (None, 1, 3.0, timestamp_at(days=-1)),
        (1, None, 3.0, timestamp_at(days=-1)),
        (None, None, None, None),
        (60, 60, None, timestamp_at(days=-1)),
        (2, 61, math.nan, timestamp_at(days=-1)),
        (3, 61, math.inf, timestamp_at(days=-1)),
        (3, HOT_MOVIE_ID, -math.inf, timestamp_at(days=-1)),
        (4, 7, 10.0, None),
        (4, 62, -1.0, None),
        (5, 62, 0.0, timestamp_at(days=-31, seconds=-1)),
        (6, 62, 3.25, timestamp_at(days=-31)),
    ]
    rng.shuffle(rows)
    return rows


def make_edge_case_requests() -> list[tuple]:
    rng = random.Random(2)
    pairs = [row[:2] for row in make_edge_case_ratings()]
    sampled = [
        pair for pair in pairs if rng.random() < 0.18 or pair[0] == 30 or pair[1] == 20
    ]
    return [
        *sampled,
        *sampled[:5],
        (None, 1),
        (1, None),
        (777, 1),
        (1, 777),
        (777, 777),
        (2, 159),
    ]


def make_edge_case_feed() -> list[tuple]:
    rng = random.Random(3)
    history = make_edge_case_ratings()
    pairs = [(rng.randint(25, 45), rng.randint(15, 35)) for _ in range(60)]
    pairs += [row[:2] for row in rng.sample(history, 25)] + pairs[:10]
    pairs += [(user, 150) for user in (2, 3, 4)] + [
        (70, 300),
        (70, 301),
        (None, 1),
        (1, None),
    ]
    events = []
    for pair in pairs:
        received_at = timestamp_at(minutes=rng.randint(0, 6000))
        delay = timedelta(
            seconds=rng.choice([0, 60, -7200, 86_400, 86_401, 20_000_000])
        )
        rated_at = None if rng.random() < 0.08 else received_at - delay
        events.append(
            (*pair, rng.choice([*_RATING_VALUES, None, 7.0]), rated_at, received_at)
        )
    events += [(*row, timestamp_at(days=2)) for row in history[:6]]
    events += [(*row[:2], 4.5, row[3], timestamp_at(days=3)) for row in history[6:16]]
    feed = [(event_id, *event) for event_id, event in enumerate(events)]
    feed += rng.sample(feed, 15)
    rng.shuffle(feed)
    return feed


def _make_line_rows(header: str, rows: list[tuple]) -> list[tuple]:
    csv_lines = [",".join(map(str, row)) for row in rows]
    files = {
        "first.csv": [header, *csv_lines[:40], header, *_EDGE_CASE_LINES],
        "_second, ünusual/name.csv": ["other header", *csv_lines[40:], header],
        "headless.csv": ["1,999,5.0", "2,999,4.0", "1,999,5.0"],
        "only header.csv": [header],
    }
    line_rows = [
        (file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return random.Random(4).sample(line_rows, len(line_rows))
