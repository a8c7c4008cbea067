"""Small input tables with data quality issues. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

PLACEHOLDER_ID = 7

# The feeds span the DST transition (02:00 -> 03:00) in the test session's time zone.
FEED_START = datetime(2025, 3, 8, 20)

EDGE_CASE_DURATIONS = [
    None,
    "",
    "--:--",
    "9:00.0",
    "10:00.0",
    " 07:45.3",
    "14 : 02.6 ",
    "-1:58.3",
    "01:12:40",
    "05:75.0",
    "1440:00.0",
    "0.5:0.000001",
    "03:",
    ":17.2",
    "431.7",
    "08:15,4",
    "１２:３０.５",
    "1:2\n",
    "1e1:00",
    "2025-03-09 14:21:07.5",
    "1234567890:00",
    "00:00.1234567",
    "timer failed, " + "x" * 900,
]
COUNTRIES = (
    ["US"] * 10
    + ["UK"] * 6
    + ["CA"] * 4
    + [None, "", "us", "US ", "México", "ＵＳ", "🙂", "NA"]
)
LABELS = [("control", "old_page"), ("treatment", "new_page")] * 20 + [
    ("control", "new_page"),
    ("treatment", "old_page"),
    (None, "old_page"),
    ("treatment", None),
    ("Control", "old_page"),
    ("holdout", "new_page"),
    ("control", "old_page "),
    (None, None),
]

EXPOSURE_HEADER = "user_id,timestamp,group,landing_page,converted"
CSV_FILES = {
    "data/ab_data.csv": [
        EXPOSURE_HEADER,
        "1,01:00.0,control,old_page,0",
        "1,01:00.0,control,old_page,0",
        "",
        "   ",
        "\t",
        '"2","08:15,4","control",old_page,"1"',
        " +3 ,NA,treatment,new_page,1",
        "4,02:00.0,treatment,new_page",
        "9223372036854775807,a\\b,treatment,new_page,0",
        '#N/A,"say ""hi""",control,old_page,1',
        "5,1:00,control,new_page,1",
        ",,,,",
    ],
    "data/countries.csv": [
        "user_id,country",
        "1,US",
        "1,CA",
        "2,NA",
        '3," UK "',
        "null,DE",
        "4",
    ],
    "data/Visit Details-v2.csv": [
        ' User ID ,Load Seconds,Is Mobile,Seen At,Trace-No,Flag,Unused,"Exit Note"',
        '1152921507646985749,.5,TRUE,2025-03-09 02:30:00,7700000000000000830340,y,NA,"'
        + 'a,""b"" 🙂' * 3000
        + '"',
        "007,inf,false,2025-02-30 10:00:00,1,n,,plain",
        "8, 1E-3 ,True,2025-3-1 1:00:00,2,y",
        "9,5.,,soon,3,n,,x,surplus",
    ],
    "data/Broken Export.csv": [
        EXPOSURE_HEADER,
        "1,01:00.0,control,old_page,0,",
        "x,01:00.0,control,old_page,y",
    ],
    "data/geo check.csv": ["User ID,Country,user_id", "1,US,x", "x,US,1"],
    "data/next-test.csv": [EXPOSURE_HEADER],
    "data/empty.csv": [None],
    "data/headless.csv": [None, "1,2", " "],
    "data/bad name!.csv": ["a", "1"],
    "data/OLD.CSV": ["a", "1"],
    "data/archive/countries.csv": [
        "country,user_id,country",
        "NA,10,US",
        "US,1.5,UK",
        "US,11,UK,surplus",
    ],
    "extra/w[2]+50%/AB Data.csv": [
        "Converted,Landing Page, Group,USER_ID",
        "1,new_page,treatment,20",
    ],
    "extra/w3/ab-data.csv": [
        f"{EXPOSURE_HEADER},device",
        "30,01:00.0,control,old_page,0,phone",
    ],
    "extra/w4/ab_data.csv": [
        EXPOSURE_HEADER,
        "40,01:00.0,control,old_page,1.0",
        "9223372036854775808,01:00.0,control,old_page,1",
        EXPOSURE_HEADER,
        "41,01:00.0,control,old_page,1",
    ],
    "extra/w5/ab_data.csv": [EXPOSURE_HEADER, "50,01:00.0,control,old_page,1"],
    "extra/w5/countries.csv": ["Country", "NA", '""'],
    "data/_extra.csv": ["a", "1"],
    "_old/countries.csv": ["user_id,country", "60,NA"],
    "_old/ab_data.csv": [EXPOSURE_HEADER, "60,01:00.0,control,old_page,1"],
    ".older/part-1.csv": ["a", "1"],
}


def _random_user_id(rng: random.Random, users: int) -> int | None:
    if rng.random() < 1 / 3:
        return PLACEHOLDER_ID
    return (
        rng.choice([None, -(2**63), 2**63 - 1])
        if rng.random() < 0.03
        else rng.randrange(users)
    )


def _random_duration(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_DURATIONS)
    return f"{int(rng.expovariate(1 / 8)):02d}:{rng.randrange(0, 60, 10):02d}.{rng.choice('05')}"


def _random_exposure(rng: random.Random, users: int) -> tuple:
    converted = rng.choices([0, 1, None, 2], weights=[65, 30, 4, 1])[0]
    return (
        _random_user_id(rng, users),
        _random_duration(rng),
        *rng.choice(LABELS),
        converted,
    )


def _random_event_time(rng: random.Random) -> datetime | None:
    """Return a nullable timestamp on a 20-minute grid, so that ties and exact one-hour gaps are common."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return (
        None
        if rng.random() < 0.04
        else FEED_START + timedelta(minutes=20 * rng.randrange(100)) + jitter
    )


def _random_arrival_time(rng: random.Random, event_time: datetime | None) -> datetime:
    delays = [timedelta(seconds=5)] * 6 + [
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=20),
    ]
    return (event_time or FEED_START) + rng.choice([*delays, timedelta(hours=-2)])


def _random_event(rng: random.Random, event_id: int) -> tuple:
    experiment_id = rng.choices([1, 2, 3, 4, 99, None], weights=[50, 25, 10, 5, 5, 5])[
        0
    ]
    user_id, duration, *outcome = _random_exposure(rng, users=250)
    exposed_at = _random_event_time(rng)
    session_seconds = rng.choice([90, 90.999999, 91, 89, 600])
    left_at = (
        exposed_at + timedelta(seconds=session_seconds)
        if exposed_at and rng.random() < 0.9
        else None
    )
    if exposed_at and rng.random() < 0.5:
        duration = f"{exposed_at:%M:%S}.5" if experiment_id == 2 else "01:30.0"
    return (
        event_id,
        experiment_id,
        user_id,
        duration,
        *outcome,
        exposed_at,
        left_at,
        _random_arrival_time(rng, exposed_at),
    )


def _random_country_update(rng: random.Random, update_id: int) -> tuple:
    resolved_at = _random_event_time(rng)
    return (
        update_id,
        _random_user_id(rng, users=300),
        rng.choice(COUNTRIES),
        resolved_at,
        _random_arrival_time(rng, resolved_at),
    )


def _random_purchase(rng: random.Random, purchase_id: int) -> tuple:
    event_time = _random_event_time(rng)
    delay = timedelta(days=rng.choice([0, 7]))
    return (
        purchase_id,
        _random_user_id(rng, users=300),
        event_time and event_time + delay,
        rng.choice([None, 0, 250, 2**31 - 1]),
    )


def _random_document(rng: random.Random, index: int) -> tuple:
    fragments = [*'a,"\\ #\t\n\r\x00é🙂\ufeff', "\r\n", "NA", "null"]
    texts = (
        rng.choice(
            [None, *("".join(rng.choices(fragments, k=length)) for length in range(9))]
        )
        for _ in range(3)
    )
    return (2**63 - 1 - index, *texts, rng.choice([None, -(2**63)]))


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def generate_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table. `PLACEHOLDER_ID` is a hot key in a third of the exposures and of each feed."""
    rng = random.Random(seed)
    csv_lines = [
        (path, line) for path, (_, *lines) in CSV_FILES.items() for line in lines
    ] + [("data/unlisted.csv", "1")]
    day = timedelta(days=1)
    return {
        "ab_data": _with_duplicates(
            rng, [_random_exposure(rng, users=1200) for _ in range(1800)]
        ),
        "countries": _with_duplicates(
            rng,
            [
                (_random_user_id(rng, users=1300), rng.choice(COUNTRIES))
                for _ in range(60)
            ],
        )
        + [(rng.randrange(8, 1300), rng.choice(COUNTRIES)) for _ in range(1500)],
        "ab_feed": _with_duplicates(
            rng, [_random_event(rng, event_id) for event_id in range(900)]
        ),
        "country_feed": _with_duplicates(
            rng, [_random_country_update(rng, update_id) for update_id in range(400)]
        ),
        "experiments": [
            (1, "Headline", FEED_START + timedelta(hours=1), FEED_START + day, 0.5),
            (2, None, FEED_START, None, None),
            (3, "Headline", FEED_START, FEED_START + day, 0.1),
            (4, "Full roll-out", FEED_START + 9 * day, None, 1.0),
            (5, "Never launched", FEED_START, None, 0.5),
        ],
        "csv_files": [(path, header) for path, (header, *_) in CSV_FILES.items()],
        "csv_lines": rng.sample(
            [(i**9 - 50, *row) for i, row in enumerate(csv_lines)], len(csv_lines)
        ),
        "purchases": _with_duplicates(
            rng, [_random_purchase(rng, purchase_id) for purchase_id in range(900)]
        ),
        "documents": [
            *(_random_document(rng, i) for i in range(3000)),
            (0, 'long "text",\n' * 99_000, "", "", 0),
        ],
    }
