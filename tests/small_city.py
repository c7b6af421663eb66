"""Synthetic test data for a small city, with every kind of data quality issue well represented."""

import random
from datetime import timedelta

from kerbside.sources.schemas import PICKUP_TIME, TRIP_TYPES
from tests.support import at, cell, cell_number, make_file_lines, listing, trip

SHARED_ID = 99999
ERASED_IDS = (7, 5_000_000_007)

ZONE_CELLS = [
    listing(1, "Station"),
    listing(2, "Station"),
    listing(3, "Station "),
    listing(4, "station"),
    listing(5, 'The "Old" Mill, East', "North"),
    listing(6, "Café", "North"),
    listing(7, "Café", "North"),
    listing(8, "Harbour"),
    listing(9, "Harbour", "Isle"),
    listing(10, "Twice"),
    listing(10, "Twice"),
    listing(11, "Either"),
    listing(11, "Or", "North"),
    listing(11, "Nowhere", None),
    listing(12, "Nowhere", None),
    listing(13, None),
    listing(14, "", ""),
    listing(15, "Two\nlines\\", "\U0001f695 Rank"),
    listing(16, "Ａ wide", "Isle"),
    (None, "Unnumbered", "Centre"),
    (None, None, None),
]

_EDGE_CASE_CELLS = [
    17,
    18,
    19,
    None,
    "",
    "0",
    cell(1).upper(),
    f" {cell(2)}",
    cell(12).upper(),
]
_EDGE_CASE_DISTANCES = [
    0.0,
    -1.0,
    0.4,
    0.5,
    2.5,
    64.6,
    65.0,
    65.2,
    70.0,
    70.2,
    2147483647.4,
    3e9,
]
_EDGE_CASE_TIMES = [
    "2001-01-01 00:00",
    "2015-01-14 23:59:59.999999",
    "2015-01-15 00:00",
    "2015-01-18 23:59:59.999999",
    "2015-01-19 00:00",
    "2015-02-08 00:00",
    "2015-02-15 00:00",
    "2015-02-15 00:00:00.000001",
    "2024-03-10 02:30",
]
_TIMESTAMP_STRINGS = [
    "2015-01-20 7:05:31.0",
    "2015-01-20 07:05:31",
    "2015-01-20 23:59:59.123456",
    "2015-02-15 0:00:00.0",
    "2015-02-15 0:00:00.000001",
    "2015-01-20 7:05:31.1234567",
    "2015-01-20T07:05:31",
    "2015-01-20 24:00:00",
    "2015-01-32 1:00:00",
    "2015-01-20 7:05:31\n",
    " 2015-01-20 7:05:31",
    "20/01/2015 7:05:31",
    "2015-01-20",
    "now",
    "",
    None,
]


def tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    trips = _generate_trips(random.Random(7))
    return {
        "trips": trips,
        "resent_trips": _generate_resent_trips(trips),
        "text_time_trips": [
            trip() | {PICKUP_TIME: text} for text in _TIMESTAMP_STRINGS * 2
        ],
        "erased_taxis": [*ERASED_IDS, ERASED_IDS[0], 404, None],
        "zone_cells": ZONE_CELLS,
        "erasure_file_lines": [
            *make_file_lines(
                "b.csv", "4", "3", "+003", '"5",by letter', " 6", "6 ", "", "  ", "7"
            ),
            *make_file_lines(
                "a.csv", "id", "3,", "taxi_id", "2.0", "9" * 20, ",1", '"1', "-8", '""'
            ),
            *make_file_lines("only a header.csv", "1"),
        ],
        "zone_file_lines": [
            *make_file_lines(
                "1.csv",
                f"{cell_number(1)},Header,Centre",
                f"{cell_number(2)},Overruled,Centre",
                f'"{cell_number(11)}","Quay \\"7\\", West",Isle,checked',
                f"+0{cell_number(17)}, Padded ,North",
                f"{cell_number(18)},,North",
                f"{cell_number(18)},No borough",
                f"{cell(19)},Hex,North",
                f" {cell_number(19)},Spaced,North",
                "6.2e17,Scientific,North",
                "-1,Negative,North",
                "",
                "   ",
            ),
            *make_file_lines(
                "2.csv", "h3,zone,borough", f"{cell_number(2)},Annex,Centre"
            ),
        ],
    }


def _generate_trips(rng: random.Random) -> list[dict]:
    def random_cell():
        candidates = rng.choices(
            [[1], range(2, 17), _EDGE_CASE_CELLS], weights=[3, 6, 1]
        )[0]
        return rng.choice(candidates)

    def random_trip(**overrides) -> dict:
        day = rng.choice([0, 1, 2, 5, 6, 7, 13, 15, 21, 25, 26, 30])
        miles = round(rng.lognormvariate(0, 1) + 0.1, 1)
        fare = rng.choices(
            [2.5 + 2.5 * miles, 0.0, -5.0, 400.0], weights=[30, 1, 1, 1]
        )[0]
        defaults = {
            "taxi": rng.choice([SHARED_ID] * 4 + [1, 2, 3, 4, 5, 6, *ERASED_IDS]),
            "time": at("2015-01-15")
            + timedelta(days=day, minutes=rng.randrange(0, 1440, 20)),
            "miles": miles,
            "fare": fare,
            "start": random_cell(),
            "end": random_cell(),
            "minutes": rng.choices([2 + 4 * miles, 0, -3, 1440], weights=[30, 1, 1, 1])[
                0
            ],
            "passenger_count": rng.randrange(7),
            "payment_type": rng.choice([1, 1, 2, 3, 4, 9]),
            "tip_amount": rng.choice([0.0, 1.5]),
            "total_amount": fare + 1.5,
            "meter_note": rng.choice([None, None, "", 'said "stop",\nleft']),
        }
        row = trip(**defaults | overrides)
        row["received_at"] += timedelta(hours=rng.choice([0, 0, 0, 2, 3, 30, 280]))
        return row

    trips = [random_trip() for _ in range(600)]
    trips += [
        random_trip(time=time, taxi=1, start=1, end=2) for time in _EDGE_CASE_TIMES
    ]
    trips += [
        random_trip(miles=miles, taxi=2, start=1, end=2)
        for miles in _EDGE_CASE_DISTANCES * 3
    ]
    trips += [random_trip() | {name: None} for name in list(TRIP_TYPES) * 4]
    trips += [dict.fromkeys(TRIP_TYPES)] * 2
    trips += rng.sample(trips, 30)
    trips += [row | {"received_at": at("2015-02-20")} for row in rng.sample(trips, 30)]
    return trips


def _generate_resent_trips(trips: list[dict]) -> list[dict]:
    def filter_by_date(day: str) -> list[dict]:
        return [row for row in trips if str(row[PICKUP_TIME]).startswith(day)]

    unchanged, (_dropped, corrected, duplicated, *rest) = filter_by_date(
        "2015-01-16"
    ), filter_by_date("2015-01-20")
    return [
        *unchanged,
        *rest,
        corrected | {"fare_amount": 12.34},
        duplicated,
        duplicated,
        trip(time="2015-01-29 08:00"),
        trip(time="2015-01-21 08:00", taxi=ERASED_IDS[0]),
        trip(time=None),
    ]
