"""A small study of edge cases. All rows, including the corrupt ones, are synthetic test data."""

import math
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from motionmill.sources.study import TABLE_SCHEMAS
from tests.helpers import to_arrow_table, time_at, make_raw_csv

# DST transitions in New York: the start of the skipped hour and of the repeated hour.
SPRING_FORWARD = datetime(2024, 3, 10, 2)
FALL_BACK = datetime(2023, 11, 5, 1)
SPECIAL_FLOATS = (None, math.nan, math.inf, -math.inf)

_SCHEMAS = TABLE_SCHEMAS | {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint"
}


def write_edge_case_study(output_dir: Path) -> None:
    """Write each study table as Parquet, with its rows in random order."""
    rng = np.random.default_rng(7)
    accel_rows = list(_accel_samples(rng))
    tables = {
        "recordings": _RECORDINGS,
        "accel_samples": accel_rows,
        "logger_samples": _logger_samples(rng),
        "feed_samples": _feed_samples(rng, accel_rows),
        "export_samples": _export_samples(),
        "csv_lines": _csv_lines(),
        "dialect_lines": _dialect_lines(),
        "sample_revisions": _revisions(),
        "run_requests": _requests(),
        "activity_labels": _labels(),
        "sleep_diaries": _DIARIES,
        "documents": _documents(),
    }
    for name, rows in tables.items():
        table = to_arrow_table(rows, _SCHEMAS[name])
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )


def _add_seconds(timestamp: datetime, seconds: float) -> datetime:
    return timestamp + timedelta(seconds=seconds)


_RECORDINGS = [
    (1, 100, "accel", "größe", "wrist", 100.0, 2.0),
    (2, None, "accel", None, None, None, None),
    (3, 100, "accel", "a", "hip", 0.0, 0.0),
    (4, 101, "accel", "A", "hip", 12.5, math.nan),
    (5, 101, "accel", "a", "hip", 1600.0, 1.0),
    (6, 102, "logger", "a", "hip", math.nan, -1.0),
    (8, 102, "accel", "a", "hip", 40.0, 8.0),
    (9, 102, "accel", "a", "hip", math.inf, 8.0),
    (10, 103, "accel", "listed without samples", "hip", 100.0, 8.0),
    (21, 200, "logger", "a", "wrist", None, None),
    (22, 200, "logger", "a", "hip", None, None),
    (23, 200, "logger", None, "hip", None, None),
    (24, 200, "logger", "b", "hip", None, None),
    (25, None, "logger", "b", "hip", None, None),
]


def _accel_samples(rng: np.random.Generator) -> Iterator[list]:
    def make_recording(
        recording_id: int, count: int, start: datetime, rate_hz: float = 100
    ) -> list[list]:
        axes = rng.normal((0, 0, 1), 0.9, (count, 3)).tolist()
        return [
            [recording_id, n, _add_seconds(start, n / rate_hz), *axes[n]]
            for n in range(count)
        ]

    corrupt_rows = make_recording(1, 1300, _add_seconds(SPRING_FORWARD, -3))
    for start_index, shift_seconds in (
        (300, 0.99),
        (590, 0.990001),
        (900, 1900),
        (1200, -60),
    ):
        for row in corrupt_rows[start_index:]:
            row[2] = _add_seconds(row[2], shift_seconds)
    for n, row in enumerate(corrupt_rows):
        row[1] = n - 20 + (n > 100) * 3 + (n > 700) * 2**60
    for start_index, length in ((40, 50), (120, 49), (200, 55), (255, 51)):
        for row in corrupt_rows[start_index : start_index + length]:
            row[3:] = corrupt_rows[start_index][3:]
    for n, special_value in zip((1000, 1001, 1100, 1250), SPECIAL_FLOATS):
        corrupt_rows[n][3 + n // 50 % 3] = special_value
    for n in (0, 400, 401, 1299):
        corrupt_rows[n][2] = None
    corrupt_rows[501][2:] = corrupt_rows[500][2:]
    corrupt_rows[1002][2] = corrupt_rows[1001][2]
    corrupt_rows[950][2] = _add_seconds(corrupt_rows[950][2], -86400)
    yield from corrupt_rows

    yield from ([*row[:2], None, *row[3:]] for row in make_recording(2, 20, time_at(0)))
    yield from make_recording(3, 1, time_at(0))
    yield from make_recording(4, 300, datetime(1969, 12, 31, 23, 59, 50, 3), 12.5)
    yield from make_recording(5, 600, _add_seconds(FALL_BACK, -0.1), 1600)
    # A constant timestamp, a null axis in the first sample, and a very sparse sample index.
    yield from (
        [*row[:2], time_at(7), *row[3:]] for row in make_recording(6, 300, time_at(0))
    )
    yield from (
        [*row[:5], row[5] if row[1] else None]
        for row in make_recording(7, 30, time_at(179.9))
    )
    yield from (
        [8, row[1] * 10**9, *row[2:]] for row in make_recording(8, 40, time_at(0), 40)
    )
    yield from ([*row[:3], 0.0, 0.0, 0.0] for row in make_recording(9, 260, time_at(0)))


def _logger_samples(rng: np.random.Generator) -> Iterator[list]:
    count = 2400
    hour = np.arange(count) / 30 % 24
    intensity = np.repeat(rng.choice([0.02, 0.08, 0.3, 0.8], count // 12), 12)
    intensity = np.where(hour < 7, 0.02, intensity)
    intensity[1000:1100] = intensity[1500:1516] = 0.001

    def generate_wear_samples(recording_id: int, start: datetime) -> Iterator[list]:
        for n in [*range(1700), *range(1790, count)]:
            x, y, z = rng.normal((0.6, 0, 0.8 + intensity[n]), intensity[n] * 0.8)
            row = [
                recording_id,
                n,
                _add_seconds(start, 120 * n),
                x,
                y,
                z,
                30 - n % 5,
                float(n % 90),
            ]
            if rng.random() < 0.03:
                row[rng.integers(3, 8)] = SPECIAL_FLOATS[n % 4]
            if rng.random() < 0.01:
                row[2] = None
            yield row

    yield from generate_wear_samples(21, datetime(2024, 3, 9))
    yield from generate_wear_samples(22, datetime(2024, 3, 9, 0, 6))
    yield from generate_wear_samples(26, datetime(1969, 12, 30))
    for n in range(700):
        yield [
            23,
            n,
            _add_seconds(datetime(2024, 3, 9), 300 * n),
            0.0,
            0.0,
            1.0,
            None,
            None,
        ]
    for n in range(120):
        visit_start = FALL_BACK if n < 60 else datetime(2024, 2, 28)
        yield [
            24,
            n,
            _add_seconds(visit_start, 3600 * (n % 60)),
            *rng.normal(0.6, 0.2, 3),
            20.0,
            0.0,
        ]
    for n in range(60):
        yield [25, n, time_at(86400 * n), *rng.normal(0.7, 0.1, 3), 20.0, 0.0]
    yield [27, 0, time_at(0), 3.0, 4.0, 0.0, None, None]
    yield [28, 0, None, 3.0, 4.0, 0.0, None, None]
    yield [29, 0, time_at(3599.999999), None, None, None, 1.0, None]


def _feed_samples(rng: np.random.Generator, accel_rows: list[list]) -> Iterator[list]:
    delays = (-86400, 0, 1, 1, 60, 60.000001, 600, 600.000001, 3600, 3601, 777600)
    for row in accel_rows:
        if row[0] != 4 and rng.random() < 0.5:
            delivery = [
                *row,
                _add_seconds(row[2] or time_at(0), delays[rng.integers(len(delays))]),
            ]
            yield from [delivery] * rng.choice([1, 1, 2, 3])
    # Three sessions; a late-arriving sample merges the first two.
    for n, (event_seconds, delay) in enumerate(
        [(0, 0), (0.9, 9e6), (1.8, 0), (2.8, 0), (-900, 9e6)]
    ):
        yield [
            30,
            n,
            time_at(event_seconds),
            1.0,
            1.0,
            1.0,
            time_at(event_seconds + delay),
        ]


def _export_samples() -> Iterator[tuple]:
    timestamps_by_recording = [
        [
            "2024-03-10 02:30:00",
            None,
            "2024-03-10T02:30:00.9999999Z",
            "2024-03-10 02:30:02-05:30",
        ],
        [None, "02/29/2024 23:59:59.75", "03/01/2024 00:00:00"],
        ["1704067200000000999", "1704067201250000000"],
        ["2024-01-01 00:00:00", "01/01/2024 00:00:01", "1704067202000000000"],
        ["clock not set", "2024-01-01 00:00:00"],
        [
            "2024-01-01 00:00:00",
            "2023-02-29 00:00:00",
            " 2024-01-01 00:00:00",
            "2024-01-01",
            "",
        ],
        ["2024-01-01 00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:00\n"],
        ["13/01/2024 00:00:00"],
        ["0", "9223372036854775808", "-5", "٣"],
        [None, None],
    ]
    for recording_id, timestamps in enumerate(timestamps_by_recording):
        for n, timestamp in enumerate(timestamps):
            yield recording_id, 5 * n, timestamp, 1.0 + n, (
                math.nan if n == 1 else 0.5
            ), 0.0


def _csv_lines() -> Iterator[tuple]:
    ts = "2024-03-10 02:30:00"
    valid_lines = [
        "",
        f" {ts}.5 , +1.e0,-.5 ,2E-1",
        "   ",
        f"{ts},NA,N/A,NaN",
        "None,1,2,3",
    ]
    files = [
        make_raw_csv(400, start=178).splitlines(),
        [
            *valid_lines,
            ",,,",
            "2024-03-10T02:41:00.1234567,nan,NULL,null",
            f"{ts},1",
            "",
        ],
        ["Time,Ax,Ay,Az", f"{ts},1,2,3"],
        [f"{ts},1,2,3", "", f"{ts},1,2,3,", f"{ts},1,2,3,", f"{ts},1,2,3" * 400],
        [
            f"{ts},{value},0,0"
            for value in ("−1", "1d", "inf", "0x1p3", "1 2", "n/a", "\t1", '"1"')
        ],
        [
            "2023-02-29 00:00:00,1,2,3",
            f"{ts}Z,1,2,3",
            "2024-01-01,1,2,3",
            f"{ts},1,2,3",
        ],
        ["", " "],
        [",1,2,3"],
    ]
    for file_index, lines in enumerate(files):
        for n, line in enumerate(lines):
            yield 2**33 + file_index, 3 * n + 1, line


def _dialect_lines() -> Iterator[tuple]:
    valid_files = [
        [
            *("", '"",1,2,3'),
            '"2024-03-10T2:30-05:30"," +1 ",<NA>,"#N/A N/A"',
            "2024-03-10 02:32:00.1234567Z,3",
        ],
        ["2024/02/29,1.#IND,-nan,2", "2024/02/29 0:01:29.999999999,3,4,0"],
        ['"1/5/2024 9:30:00","1","2","2"', "01/05/2024T09:31,n/a"],
        [" 1704067229999999999 ,0,0,2", '"1704067230000000000",0,0,3'],
        ["#NA,1,2,3"],
    ]
    valid_line = "2024-01-01,1,2,3"
    invalid_timestamps = "2024/01/01|20240101093000|2024-1-01|2023-02-29"
    invalid_timestamps += "|2024-01-01 24:00|2024-01-01Z|2024-01-01T"
    invalid_axes = ['"1,5"', '"1', '"', ' "1"', '""1""', "1,2,3,4", "+nan"]
    malformed_files = [
        [valid_line, f"{ts},1,2,3"] for ts in invalid_timestamps.split("|")
    ] + [["13/1/2024,1,2,3"]]
    malformed_files += [[valid_line, f"2024-01-01,{value}"] for value in invalid_axes]
    for file_index, lines in enumerate(valid_files + malformed_files):
        for n, line in enumerate(lines):
            yield file_index, 2 * n, line


def _revisions() -> list[tuple]:
    revised_time = _add_seconds(SPRING_FORWARD, 7200)
    return [
        (1, time_at(5), False, 1, 3, revised_time, 9.0, 9.0, 9.0),
        (1, time_at(5), False, 1, 3, revised_time, 9.0, 9.0, 9.0),
        (2, time_at(4), True, 1, 3, None, None, None, None),
        (3, time_at(5), False, 1, 10, revised_time, 1.0, 1.0, 1.0),
        (4, time_at(5), True, 1, 10, revised_time, 1.0, 1.0, 1.0),
        (5, time_at(5), False, 1, 82, None, 1.0, None, 1.0),
        (6, time_at(5), True, 3, 0, None, None, None, None),
        (7, time_at(5), False, 7, 0, time_at(179.9), 0.0, 0.0, 1.0),
        (8, time_at(5), True, 8, 1, None, None, None, None),
        (9, time_at(5), False, 99, 0, time_at(0), 30.0, 40.0, 0.0),
    ]


def _requests() -> Iterator[tuple]:
    epoch_sizes = "7T 1h30min 1.5min .5H 2.D H min 11S 0T 3t 3.T. 0.0001ms -3T W 1.0000001S 3000D".split()
    settings = [
        (1, size, n % 2 == 0)
        for n, size in enumerate([*epoch_sizes, "", "3 T", "3T\n", None])
    ]
    settings += [
        (1, "7T", True),
        (2, None, None),
        (4, "2s500ms", False),
        (5, "0.125ms", True, 1600.0),
        (5, "250L", True, 1600.0, 0.2, 15.0),
        (99, "", True, -1.0),
        (1, "3T", False, 30.0),
        (1, "fast", True, math.nan),
        (1, "3T", True, math.inf),
        (1, "3T", True, None, 0.0),
        (1, "3T", True, None, None, -1.0),
        (1, "3T", True, None, 5.0, 5.0),
        (1, "3T", True, None, None, 50.0),
    ]
    for request_id, row in enumerate(settings):
        yield from [(request_id, *row)] * (1 + request_id % 2)


def _labels() -> Iterator[tuple]:
    def make_interval(
        start_seconds: float, end_seconds: float
    ) -> tuple[datetime, datetime]:
        return _add_seconds(SPRING_FORWARD, start_seconds), _add_seconds(
            SPRING_FORWARD, end_seconds
        )

    labels = [
        (1, *make_interval(-2, 1), "walking"),
        (1, *make_interval(0, 3), " Walking "),
        (1, *make_interval(2, 2.5), "running"),
        (1, *make_interval(5, 4), "reversed"),
        (1, *make_interval(4, 5), "  "),
        (1, *make_interval(4, 5), None),
        (1, None, SPRING_FORWARD, "open"),
        (1, SPRING_FORWARD, None, "open"),
        (1, _add_seconds(SPRING_FORWARD, 7), datetime(9999, 1, 1), "sitting"),
        (4, datetime(1969, 12, 31, 23, 59, 55), datetime(1970, 1, 1, 0, 0, 5), "lying"),
        (6, time_at(0), time_at(7), "ends as the samples begin"),
        (6, time_at(7), time_at(8), "standing"),
        (99, time_at(0), time_at(8), "no samples"),
        (8, time_at(0), time_at(1), "jumping"),
    ]
    for label_id, label in enumerate(labels):
        yield from [(label_id, *label)] * (1 + label_id % 2)


_DIARIES = [
    (21, datetime(2024, 3, 10), datetime(2024, 3, 10, 7)),
    (21, datetime(2024, 3, 10), datetime(2024, 3, 10, 7)),
    (21, datetime(2024, 3, 10, 6), datetime(2024, 3, 10, 7, 30)),
    (22, datetime(2024, 3, 10), None),
    (22, datetime(2024, 3, 10, 7), datetime(2024, 3, 10)),
    (23, datetime(2020, 1, 1), datetime(2020, 1, 2)),
    (26, datetime(1969, 12, 31), datetime(1969, 12, 31, 7)),
    (26, datetime(1970, 1, 1), datetime(1970, 1, 1, 7)),
]


def _documents() -> Iterator[tuple]:
    """Yield rows with null fields, a single-document language, and chained or tied misspellings."""
    texts = (
        None,
        "",
        "Walking, " * 50 + "walkin " * 8 + "walkix",
        "größere " * 9 + "GRößER grösere Ärmlich",
        "resting testing " * 6 + "nesting 睡眠",
    )
    for doc_id in range(-3, 40):
        text = texts[doc_id % 5]
        source = ("web", None)[doc_id % 2]
        lang = "é" if doc_id == 0 else ("en", "De", None)[doc_id % 3]
        yield doc_id, text, lang, source, None if text is None else len(text)
