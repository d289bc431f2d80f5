"""A small edge-case dataset. All data, including the corrupted text, is synthetic.

A third of the ticks share one symbol and timestamp, and half of those are exact duplicates. The data also covers
timestamps before 1970, symbols that need quoting or sort differently in UTF-16, nulls throughout, and sessions
that overlap or end before they start.
"""

import csv
import io
import json
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import MICROS_PER_SECOND, create_arrow_table
from tickwright.sources.tables import SCHEMAS

START_EPOCH_SECONDS = 1_741_564_800
DURATION_HOURS = 26
EDGE_CASE_SYMBOLS = (
    "HOT",
    "hot",
    "HOT ",
    'Q "A", B',
    "007",
    "！",
    "\U0001f4c8",
    "two\nlines",
)


def rows() -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(7)
    ticks = _generate_ticks(rng, START_EPOCH_SECONDS)
    stream_ticks = [
        tick
        for tick in ticks
        if tick[2] > (START_EPOCH_SECONDS + 20 * 3600) * MICROS_PER_SECOND
    ] + _generate_ticks(rng, START_EPOCH_SECONDS + 22 * 3600)
    near_epoch_ticks = [("OLD", 5.0 + i % 3, i * 2_400_000) for i in range(-6, 6)]
    invalid_ticks = [
        (None, 1.0, 0),
        ("", 1.0, 0),
        ("HOT", None, 0),
        ("HOT", 1.0, None),
        (None, None, None),
    ]
    invalid_ticks += [
        ("NEVER", float(price), START_EPOCH_SECONDS * MICROS_PER_SECOND)
        for price in ("nan", "inf", "-inf")
    ]
    return {
        "ticks": [
            (3 * i - 50, *tick)
            for i, tick in enumerate(ticks + near_epoch_ticks + invalid_ticks)
        ],
        "tick_messages": _generate_messages(stream_ticks),
        "archive_lines": _generate_csv_lines(
            [tick for tick in ticks if "\n" not in tick[0]]
        ),
        "listings": [
            ("HOT", 100.0),
            ("007", 0.0),
            ("FLAT", None),
            (" PENNY", 1.0),
            ("NEG", -3.0),
            ("ONE", float("nan")),
            ("QUIET", 9.0),
        ],
        "watchlists": _generate_watchlists(),
        "chart_requests": _generate_requests(rng, ticks + near_epoch_ticks),
        "stream_sessions": _sessions(),
    }


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _generate_ticks(rng: random.Random, start_seconds: int) -> list[tuple]:
    ticks, market_factor = [], 0.0
    for hour in range(DURATION_HOURS):
        market_factor += rng.gauss(0, 2)
        hour_start = (start_seconds + hour * 3600) * MICROS_PER_SECOND
        for stock_idx, stock in enumerate(EDGE_CASE_SYMBOLS):
            beta = (1, 1, -1, 0)[stock_idx % 4]
            for offset in (0, rng.randrange(36_000_000) * 100):
                ticks.append(
                    (
                        stock,
                        round(100 + beta * market_factor + rng.gauss(0, 0.4), 2),
                        hour_start + offset,
                    )
                )
        ticks.append(("FLAT", 33.33, hour_start))
        ticks.append(
            ("FLAT", 33.33, hour_start + 1800 * MICROS_PER_SECOND + 100 * (hour % 2))
        )
        ticks.append(("PENNY", round(0.5 + 0.0001 * (hour % 4 == 3), 4), hour_start))
        ticks.append(
            ("NEG", round(-5 - rng.random(), 2), hour_start + MICROS_PER_SECOND)
        )
    burst_ts = (start_seconds + 3 * 3600) * MICROS_PER_SECOND
    ticks += [("HOT", 101.25, burst_ts)] * 130
    ticks += [
        ("HOT", round(101 + rng.expovariate(0.7) ** 2, 2), burst_ts) for _ in range(130)
    ]
    ticks += [
        ("SLIP", price, burst_ts + i)
        for i, price in enumerate((12.5, 125.0, 12.6, 0.0, 12.4))
    ]
    ticks += [
        ("ONE", 0.0, burst_ts),
        *(("FEW", 10.0 + i, burst_ts + i) for i in range(4)),
    ]
    return sorted(
        ticks,
        key=lambda tick: tick[2]
        + (rng.random() < 0.1) * rng.randrange(9_000 * MICROS_PER_SECOND),
    )


def _generate_messages(ticks: list[tuple]) -> list[tuple]:
    bodies = [
        json.dumps(
            {
                "stock": stock,
                "price": round(price + 5e-5 * (i % 9 == 0), 6),
                "timestamp": (ts + 49) / 1e6,
            }
        )
        for i, (stock, price, ts) in enumerate(ticks)
    ]
    malformed = [
        None,
        b"",
        b"\xff\xfe",
        b"[1]",
        b'{"stock": "HOT", "price": "1", "timestamp": 1}',
        b'{"stock": "H',
    ]
    payloads = [body.encode() for body in bodies]
    for idx, body in enumerate(malformed):
        payloads.insert(150 * idx, body)
    first_ts = (START_EPOCH_SECONDS + 21 * 3600) * MICROS_PER_SECOND
    return [
        (i * i, first_ts + i * 25 * MICROS_PER_SECOND, body)
        for i, body in enumerate([*payloads, *malformed])
    ]


def _generate_csv_lines(ticks: list[tuple]) -> list[tuple]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        (stock, price, ts / 1e6) for stock, price, ts in ticks
    )
    malformed = [
        "stock,price,timestamp",
        "",
        "HOT,nan,1",
        "HOT,1",
        '"HOT,1,2',
        "HOT,1,2,3",
        "HOT,1,1e13",
        ",1,2",
    ]
    lines = [
        (f"w/{i % 3}.csv", line)
        for i, line in enumerate(malformed + buffer.getvalue().splitlines())
    ]
    return [(i, *line) for i, line in enumerate([*lines, ("only junk.csv", "n/a")])]


def _generate_watchlists() -> list[tuple]:
    watchlists = {
        1: [*EDGE_CASE_SYMBOLS, "FLAT", "HOT", None, "MISSING"],
        2: ["HOT", "ONE"],
        3: ["HOT"],
        4: [None, "", "NEVER"],
        5: ["PENNY", "NEG", "OLD"],
        6: ["FEW"],
        -7: ["NEG", "hot"],
    }
    return [
        (list_id, stock) for list_id, stocks in watchlists.items() for stock in stocks
    ]


def _generate_requests(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    delays = (
        0,
        -1,
        300 * MICROS_PER_SECOND,
        300 * MICROS_PER_SECOND - 1,
        77 * MICROS_PER_SECOND,
    )
    lookups = [
        (ts + delay, stock)
        for stock, _, ts in rng.sample(ticks, 30) + ticks[-8:-5]
        for delay in delays
    ]
    lookups += [
        (None, "HOT"),
        (START_EPOCH_SECONDS * MICROS_PER_SECOND, None),
        (None, None),
        (START_EPOCH_SECONDS * MICROS_PER_SECOND, ""),
        (0, "MISSING"),
    ]
    requests = [(i, *request) for i, request in enumerate(lookups)]
    return requests + requests[-20:]


def _sessions() -> list[tuple]:
    hour_ranges = [
        (1, 3),
        (3, 10),
        (5, 6),
        (21.5, 22),
        (22.5, 22.5),
        (24, 23),
        (25, None),
        (25.5, 26),
    ]

    def to_epoch_micros(hour: float | None) -> int | None:
        return (
            None
            if hour is None
            else round((START_EPOCH_SECONDS + hour * 3600) * MICROS_PER_SECOND)
        )

    return [
        (i, to_epoch_micros(start), to_epoch_micros(stop))
        for i, (start, stop) in enumerate(hour_ranges)
    ]
