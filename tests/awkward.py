"""Small synthetic test tables covering edge cases such as skew, duplicates and invalid values."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import write_table

DAY = 86_400
START = 1_262_304_000
LAST_VALID_TS = 4_102_444_799
USERS = [*range(1, 70), 0, -5, 2**62 + 1]
MOVIES = [*range(1, 90), 0, -7, 2**61 + 3]

TITLES = [
    "Plain (1999)",
    "Two Years (1984) (1956)",
    "Future (2030)",
    "Span (1984-1985)",
    "Wide (１９７２)",
    '"Quoted" Thing, The: Part 2 (2004)',
    " Line\nBreak\r\nAgain\\ (2001) ",
    "NA",
    "",
    None,
]
GENRES = [
    "Caper|Farce",
    "Farce|Caper",
    " caper |Caper||Saga",
    "ÉPIC|Saga",
    "NA",
    "",
    None,
]

INVALID_RATINGS = [
    (None, 1, 3.0, START),
    (1, None, 3.0, START),
    (1, 1, None, START),
    (1, 1, 3.0, None),
    (None, None, None, None),
    (2, 2, math.nan, START),
    (2, 2, math.inf, START),
    (2, 2, 0.0, START),
    (2, 2, 5.5, -1),
    (2, 2, 3.0, LAST_VALID_TS + 1),
    (2, 2, 3.0, 2**63 - 1),
    (2, 2, 3.0, -(2**63)),
]


def ratings(seed, count, span=4 * 365 * DAY):
    """Generate skewed ratings with a hot movie, user and timestamp, and a heavily duplicated row."""
    rng = random.Random(seed)
    rating_values = [0.5, 1.0, 2.0, 2.5, 3.0, 3.0, 3.25, 3.5, 4.0, 4.0, 4.1, 4.5, 5.0]

    def sample_skewed(choices, hot_key):
        return hot_key if rng.random() < 0.3 else rng.choice(choices)

    timestamps = range(START, START + span)
    rows = [
        (
            sample_skewed(USERS, 1),
            sample_skewed(MOVIES, 1),
            rng.choice(rating_values),
            sample_skewed(timestamps, START + DAY),
        )
        for _ in range(count)
    ]
    rows += [(3, 2, 4.0, START + 5)] * (count // 3)
    rows += [(1_000 + i, 500 + i // 2, 3.5, START + i) for i in range(count // 20)]
    rows += [(4, 4, 2.0, 0), (4, 5, 2.0, LAST_VALID_TS), *INVALID_RATINGS]
    rng.shuffle(rows)
    return rows


def movies():
    movie_ids = [movie_id for movie_id in MOVIES if movie_id % 11 != 5] + [900, 901]
    return [
        (movie_id, TITLES[movie_id % len(TITLES)], GENRES[movie_id % len(GENRES)])
        for movie_id in movie_ids
    ]


def make_rating_events():
    """Generate rating events in delivery order, including late redeliveries."""
    rows = ratings(seed=2, count=500, span=9 * DAY)
    events = [(event_id, *row) for event_id, row in enumerate(rows)]
    new_user_events = [
        (10_000 + i, 7_000 + i % 5, 80 + i, 4.0, START + 900 * i) for i in range(20)
    ]
    return events + new_user_events + events[::7] + [events[1]] * 150


def make_requests():
    rng = random.Random(3)
    delays = [0, 1, 600, DAY, DAY + 1, -1]
    requests_near_events = [
        (user_id, movie_id, ts - rng.choice(delays))
        for _, user_id, movie_id, _, ts in make_rating_events()[::3]
        if ts is not None and abs(ts) < 2**40
    ]
    edge_cases = [
        (None, 1, START),
        (1, None, START),
        (1, 1, None),
        (1, 1, 2**63 - 1),
        (8_888, 999, START),
    ]
    rows = [
        (request_id, *request)
        for request_id, request in enumerate(requests_near_events + edge_cases)
    ]
    return rows + rows[::9]


def rating_lines():
    lines = [
        "1::2::3.5::1000",
        " +01 \t-2:: 5.0 ::4102444799",
        "1::2::3.5::1000",
        "",
        "1::2::3",
        "1::2::3::4::",
        "1,2,3,4",
        "1:::2::3::4",
        "1::2::3.::4",
        "1::2::NA::4",
        "1::2::3e0::4",
        "9223372036854775808::2::3::4",
        "١::2::3::4",
        "1::2::3::4 ",
        "1::2::0.49::4",
        "1::2::3::-1",
    ]
    return [
        (line_id, f"file {line_id % 2}", line) for line_id, line in enumerate(lines)
    ]


def movie_lines():
    lines = [
        "1::First (2001)::Saga",
        "1::Second (2002)::Saga::More",
        " 0700 :: Padded ",
        "701",
        "9::::",
        "10::Plain (1999)::ÉPIC|Saga",
        "x::No Id::Saga",
        "",
    ]
    return [(line_id, "movies.dat", line) for line_id, line in enumerate(lines)]


def make_order_lines():
    """Generate line items with low-cardinality IDs to force ties, and duplicate or non-finite prices."""
    rng = random.Random(4)
    column_specs = {
        "l_orderkey": ([None, 1, 1, 1, *range(60)], pa.int64()),
        "l_linenumber": ([None, 1], pa.int32()),
        "l_partkey": ([None, *[2] * 150, *range(150)], pa.int64()),
        "l_returnflag": ([None, "A", "a", "A ", ""], pa.string()),
        "l_extendedprice": (
            [None, math.nan, -math.inf, 0.0, *range(-9, 90)],
            pa.float64(),
        ),
    }
    return pa.table(
        {
            name: pa.array(rng.choices(values, k=900), dtype)
            for name, (values, dtype) in column_specs.items()
        }
    )


def write_all_tables(data_dir):
    history = ratings(seed=1, count=1_500)
    for part in range(3):
        write_table(data_dir, "ratings", history[part::3], part)
    write_table(data_dir, "movies", movies())
    arrival_times = [START + event[0] % 2 * 7 * DAY for event in make_rating_events()]
    write_table(
        data_dir, "rating_feed", make_rating_events(), received_at=arrival_times
    )
    pq.write_table(make_order_lines(), data_dir / "lineitem.parquet")
    write_table(data_dir, "score_requests", make_requests())
    write_table(data_dir, "rating_lines", rating_lines())
    write_table(data_dir, "movie_lines", movie_lines())
    return str(data_dir)
