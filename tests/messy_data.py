"""Generate a few days of flight data with every data quality issue the jobs must handle.

Issues occur far more often than in real deliveries. All data is synthetic, including the corrupt CSV lines.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from itertools import cycle

from groundtime.schema import SOURCE_COLUMNS

FIRST_DAY = date(2024, 2, 27)
HISTORY_DAYS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 13, 14]
FLIGHTS_PER_DAY = 32

CLOCK_OFFSETS = {
    "HUB": 0,
    "EAS": 60,
    "WES": -120,
    "FAR": 720,
    "hub": 0,
    "00123": 30,
    "": 0,
}
AIRLINES = ["AA", "AA", "BB", "aa", 'C,"C', "Ä "]
TAILS = [
    "N1",
    "N1",
    "N2",
    "N2",
    "N3",
    "N4",
    "N5",
    "N6",
    "n1",
    "N1 ",
    "\t",
    "UNKNOWN",
    None,
]
REMARKS = [
    None,
    None,
    None,
    "",
    " ",
    "\t",
    'said "no", twice',
    "back\\slash\\",
    "点検 🛠",
    " padded ",
]

# 02:30 on 10 March 2024 falls in the DST gap of the test session's time zone.
LOAD_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 15),
    datetime(2024, 3, 14, 12),
]


def generate_tables(seed):
    rng = random.Random(seed)
    flights_by_day = {
        offset: [_random_flight(rng, offset) for _ in range(FLIGHTS_PER_DAY)]
        for offset in range(26)
    }
    history = [
        row
        | {
            "ingested_at": rng.choice(LOAD_TIMES),
            "source": rng.choice(["one.csv", "two.csv"]),
        }
        for offset in HISTORY_DAYS
        for row in _with_duplicates(rng, flights_by_day[offset])
    ]
    return {
        "flights": history,
        "flight_feed": _generate_feed(rng, flights_by_day),
        "flight_csv": _generate_csv_lines(rng),
        "airlines": [("AA", 'Alpha, "the first"'), ("BB", None), ("ZZ", "Never flies")],
        "airports": [
            {"airport_code": code, "airport_name": f"{code} Field"}
            for code in ("HUB", "EAS", "WES", "IDLE")
        ],
    }


def generate_skewed_tables(seed):
    """Like `generate_tables`, but a third of the records share one business key and another third one tail number."""
    hot_key = {
        "year": 2024,
        "month": 3,
        "day": 8,
        "airline": "AA",
        "flight_number": 7,
        "scheduled_departure": 900,
    }
    overrides = [
        {},
        hot_key | {"tail_number": None},
        {"tail_number": "N1", "origin_airport": "HUB"},
    ]
    tables = generate_tables(seed)
    return tables | {
        name: [row | override for row, override in zip(tables[name], cycle(overrides))]
        for name in ("flights", "flight_feed")
    }


def _random_flight(rng, day_offset):
    flight_date = FIRST_DAY + timedelta(days=day_offset)
    origin, destination = rng.choices(
        list(CLOCK_OFFSETS), weights=[8, 4, 4, 1, 1, 1, 1], k=2
    )
    tz_diff_minutes = CLOCK_OFFSETS[destination] - CLOCK_OFFSETS[origin]
    if rng.random() < 0.02:
        origin, destination = "ISLE", "ROCK"
    scheduled = rng.choice(
        [
            0,
            5,
            300,
            600,
            700,
            900,
            1030,
            1275,
            1315,
            1600,
            1900,
            2200,
            2300,
            2359,
            2400,
            -130,
        ]
    )
    delay = rng.choice(
        [-1500, -11, -5, 0, 0, 0, 14, 15, 15, 30, 60, 90, 200, 1400, 3000, None]
    )
    elapsed = rng.choice(
        [-35, 0, 1, 60, 60, 60, 90, 120, 120, 194, 300, 480, 800, 1510, None]
    )
    departure_minute = scheduled // 100 * 60 + scheduled % 100 + (delay or 0)
    return {
        "year": flight_date.year,
        "month": flight_date.month,
        "day": flight_date.day,
        "airline": rng.choice(AIRLINES),
        "flight_number": rng.choice([1, 2, 3, 4, 5, 2**40]),
        "tail_number": (
            rng.choice(TAILS) if rng.random() < 0.8 else f"R{rng.randrange(20)}"
        ),
        "origin_airport": _sample_with_outliers(rng, origin, None),
        "destination_airport": _sample_with_outliers(rng, destination, None),
        "scheduled_departure": scheduled,
        "departure_time": _sample_with_outliers(
            rng, _hhmm(departure_minute), None, 1275
        ),
        "departure_delay": delay,
        "scheduled_time": rng.choice([60, 120, 0, None]),
        "elapsed_time": _sample_with_outliers(rng, elapsed, None, None, 5000),
        "distance": rng.choice([100, 500, None]),
        "arrival_time": _sample_with_outliers(
            rng, _hhmm(departure_minute + (elapsed or 0) + tz_diff_minutes), None, 2500
        ),
        "arrival_delay": rng.choice([-3, 0, 20, None]),
        "diverted": rng.choice([0, 0, 1, None]),
        "cancelled": rng.choice([0, 0, 0, 1, None]),
        "cancellation_reason": rng.choice([None, None, "A", ""]),
        "remarks": rng.choice(REMARKS),
    }


def _sample_with_outliers(rng, value, *outliers):
    return value if rng.random() < 0.93 else rng.choice(outliers)


def _hhmm(minute):
    return minute % 1440 // 60 * 100 + minute % 60 or 2400


def _with_correction(rng, row, columns):
    column = rng.choice(columns)
    return row | {column: _random_flight(rng, 0)[column]}


def _with_duplicates(rng, rows):
    non_key_columns = [
        name for name in SOURCE_COLUMNS[6:] if name != "scheduled_departure"
    ]
    return [
        *rows,
        rows[0],
        *(
            _with_correction(rng, row, non_key_columns)
            for row in rng.choices(rows[:6], k=7)
        ),
    ]


def _generate_feed(rng, flights_by_day):
    """Generate three valid and three invalid feed runs, with gaps of one and then four missed runs."""
    feed = []
    for offset, defect in [
        (15, None),
        (16, "day missing"),
        (18, None),
        (19, "bad keys"),
        (20, "doubled"),
        (25, None),
    ]:
        run_date = FIRST_DAY + timedelta(days=offset)
        rows = []
        for day in range(offset - 10, offset):
            flights_by_day[day] = [
                (
                    _with_correction(rng, row, SOURCE_COLUMNS[4:])
                    if rng.random() < 0.2
                    else row
                )
                for row in flights_by_day[day]
            ]
            day_rows = _with_duplicates(
                rng, rng.sample(flights_by_day[day], FLIGHTS_PER_DAY - 1)
            )
            rows += (
                day_rows * {"day missing": 0, "doubled": 2}.get(defect, 1)
                if day == offset - 3
                else day_rows
            )
        if defect == "bad keys":
            bad_keys = [
                {"airline": " "},
                {"tail_number": ""},
                {"day": None},
                {"month": 2, "day": 30},
                {"month": 13},
            ]
            bad_keys += [
                {"flight_number": None},
                {"scheduled_departure": None},
                {"airline": None},
            ]
            bad_keys += [
                {"month": 2, "day": 20},
                {"year": 24},
                {"year": 9999, "month": 12, "day": 31},
            ]
            rows += [rows[0] | override for override in bad_keys]
        # Simulate late-arriving rows that are ingested after the next run.
        midnight = datetime.combine(run_date, datetime.min.time())
        load_times = [midnight + timedelta(hours=hours) for hours in (5, 5, 5, 60)]
        lineage = {"run_date": run_date, "source": f"{run_date}.csv"}
        feed += [
            row | lineage | {"ingested_at": rng.choice(load_times)} for row in rows
        ]
    return feed


def _generate_csv_lines(rng):
    def format_line(fields, quoting=csv.QUOTE_MINIMAL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def make_file_lines(columns, quoting=csv.QUOTE_MINIMAL, **overrides):
        rows = [_random_flight(rng, 0) | overrides for _ in range(5)]
        return [
            format_line(columns, quoting),
            *(
                format_line([row.get(name.lower()) for name in columns], quoting)
                for row in rows
            ),
        ]

    header = [name.upper() for name in SOURCE_COLUMNS]
    key_header = "YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,TAIL_NUMBER,SCHEDULED_DEPARTURE"
    departure_times = [
        "0005",
        "+7",
        "-0",
        '"12"',
        '""',
        " 5",
        "5 ",
        "5.0",
        "1e3",
        "+",
        "٣",
    ]
    departure_times += ["2147483647", "2147483648", "0" * 30]
    tails = [
        '"open',
        'mid"dle',
        '"closed"after',
        '""""',
        '"a,b"',
        "a\\",
        '"' + 'x"",' * 6000 + '"',
        "one,too many",
    ]
    extra_columns = {"fuel": ".5", "serial": 2**40, "huge": 10**30, "dot": "."}
    files = {
        "plain.csv": make_file_lines(header),
        "sorted.csv": make_file_lines(sorted(header)),
        "quoted.csv": make_file_lines(header, csv.QUOTE_ALL),
        "wider.csv": make_file_lines(
            [*header, *map(str.upper, extra_columns), ""], **extra_columns
        ),
        "no_day.csv": make_file_lines(
            [name for name in header if name not in ("DAY", "AIRLINE")]
        ),
        "lower.csv": make_file_lines(
            [name.replace("TAIL_NUMBER", "tail_number") for name in header]
        ),
        "twice.csv": [f"{key_header},AIRLINE", "2024,1,1,first,1,N1,900,second"],
        "odd_names.csv": [f'{key_header},GATE,gate,"a.b `c`",SOURCE,remarks,GATE']
        + [
            f"2024,1,2,AA,1,,900,{fields}"
            for fields in ("Z,,x,s,r,unread", "A,g,x,s,,", "A,g,x,s,,other")
        ],
        "header_only.csv": [key_header],
        "empty_header.csv": ["", key_header],
        "broken_header.csv": [f'"{key_header}', "2024,1,1,AA,1,N1,900"],
        "faulty.csv": [
            key_header,
            "",
            key_header,
            "2024,1",
            f"2024,1,1,AA,{2**63},N1,900",
        ]
        + [f"2024,1,1,AA,1,N1,{time}" for time in departure_times]
        + [f"2024,1,1,AA,1,{tail},900" for tail in tails],
    }
    lines = [
        (source, line_no, text)
        for source, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [*lines, ("no_header.csv", 2, key_header)]
