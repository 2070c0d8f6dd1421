"""A small test dataset with many nulls, ties, duplicates and boundary values.

All names and all deliberately corrupted JSON are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from playmart.sources.dataset import DATASET_SCHEMAS
from playmart.sources.formats import log_format

FIRST_DAY = date(2020, 12, 21)
FIRST_MS = (FIRST_DAY - date(1970, 1, 1)).days * DAY_MS

# U+FF5E sorts before U+1F3B5 by code point, but after it in UTF-16.
ARTISTS = ["Ann", "ann", " Ann ", "B\u00e9", "Be\u0301", "Cy", "Dee  Dee", ""]
ARTISTS += ["\uff5e", "\U0001f3b5"]
TITLES = ["Alpha", "alpha", "Alpa", "Alphax", "Olpha"]
TITLES += ["Al\u00a0pha", "B\u00e9ta", "Be\u0301ta", "A", ""]
LENGTHS = [
    0.5,
    2.5,
    30.0,
    60.0,
    152.5,
    153.2,
    155.49,
    200.4,
    200.5,
    1800.0,
    0.49,
    0.0,
    -1.0,
]
PAGES = (
    ["NextSong"] * 14
    + ["Home", "Upgrade", "Submit Upgrade"] * 2
    + ["nextsong", "NextSong "]
)
AGENTS = [
    '"Nav/5 (Slate; rev 3)"',
    "Tri/1 ( Hand )",
    "Bare/2",
    "Odd/1 (",
    "Two (;) (x)",
    "(Open",
]
DAYS = [0, 0, 1, 2, 3, 7, 8, 10, 11, 14, 15, 35, 36, 43]
TIMES_OF_DAY = [
    *(0, 1, 29_999, 30_000, 60_000),
    *(30 * MINUTE_MS, HOUR_MS - 1, HOUR_MS, HOUR_MS + 1, 6 * HOUR_MS),
    *(DAY_MS - 30 * MINUTE_MS, DAY_MS - 30_000, DAY_MS - 1),
]
MALFORMED_BODIES = [
    "",
    "   ",
    "not json",
    "[1, 2]",
    '{"artist": "cut',
    "{} x",
    "{}{}",
    "null",
    "7",
]
EDGE_CASE_NUMBERS = [
    "",
    "  ",
    " 7 ",
    "7.0",
    7.5,
    "seven",
    True,
    [1],
    2**31,
    2**63,
    "NaN",
    1e30,
    "-2.5",
]


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet. Omitted tables are empty and missing columns are null."""
    for name, schema in DATASET_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def ms_to_datetime(ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def inject_nulls(row: dict, *excluded_cols: str) -> dict:
        return {
            k: None if k not in excluded_cols and rng.random() < 0.05 else v
            for k, v in row.items()
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        sampled = [choice(rows) for _ in range(len(rows) // 6)]
        duplicates = [
            {**row, "file_date": row["file_date"] + timedelta(choice([0, 9]))}
            for row in sampled
        ]
        return rows + duplicates

    def sample_epoch_ms() -> int:
        return FIRST_MS + choice(DAYS) * DAY_MS + choice(TIMES_OF_DAY)

    def make_user() -> dict:
        return {
            "user_id": choice([1, 1, 1, 1, 2, 3, -4, 2**40, rng.randrange(5, 40)]),
            "first_name": choice(["Ada", "Bo", ""]),
            "last_name": choice(["Ek", "Fu"]),
            "gender": choice("FMX"),
            "level": choice(["free", "free", "paid", "paid", "Paid"]),
        }

    def make_song() -> dict:
        row = {
            "num_songs": 1,
            "artist_id": f"AR{rng.randrange(14)}",
            "artist_latitude": choice([None, -0.5, 10.5, 89.6, 95.0]),
            "artist_longitude": choice([None, -179.5, 0.4, 20.0]),
            "artist_location": choice(["Oslo", "Rome", ""]),
            "artist_name": choice(ARTISTS),
            "song_id": f"SO{rng.randrange(45)}",
            "title": choice(TITLES),
            "duration": choice(LENGTHS),
            "year": choice([0, -1, 1999, 2000, 2011]),
            "file_date": FIRST_DAY + timedelta(choice(DAYS)),
        }
        return inject_nulls(row, "file_date")

    songs = add_duplicates([make_song() for _ in range(70)])

    def make_event() -> dict:
        track = choice([songs[0], choice(songs), choice(songs), make_song()])
        ts = sample_epoch_ms()
        row = {
            **make_user(),
            "artist": track["artist_name"],
            "auth": "Logged In",
            "item_in_session": choice([0, 1, 2, 3, 3, 4, 7, -1, 70_000, 2**31 - 1]),
            "length": choice([track["duration"]] * 4 + [choice(LENGTHS)]),
            "location": choice(["Oslo, NO", "Rome, IT", ""]),
            "method": "PUT",
            "page": "Cancel Account" if rng.random() < 0.004 else choice(PAGES),
            "registration": 1.5e12,
            "session_id": choice([1, 2, 2**35, rng.randrange(3, 40), ts // HOUR_MS]),
            "song": track["title"],
            "status": choice([200, 200, 307, 400, 404]),
            "ts": ts,
            "user_agent": choice(AGENTS),
            "file_date": ms_to_datetime(ts).date()
            + timedelta(choice([0, 0, 0, 0, 1, 8, -1])),
        }
        return inject_nulls(row, "file_date")

    def to_messy_json(
        record: dict, numeric_keys: list[str], corruption_rate: float
    ) -> str:
        if rng.random() < corruption_rate / 3:
            return choice(MALFORMED_BODIES)
        while rng.random() < corruption_rate:
            record[choice(numeric_keys)] = choice(EDGE_CASE_NUMBERS)
        if "gender" in record and rng.random() < corruption_rate / 2:
            record["gender"] = choice(["n/a", "\U0001f3b5", ""])
        if rng.random() < 0.2:
            key = choice(list(record))
            record[key.upper()] = record.pop(key)
            record["extra"] = choice([{"year": "x"}, [], False, '{"a": 1}', 'say "\\'])
        return json.dumps(record, ensure_ascii=choice([True, False]))

    log_keys = {name: path.key for name, path in log_format().path_of.items()}
    numeric_log_keys = [log_keys[name] for name in log_format().numeric_columns]

    def make_log_line(file_no: int, line_no: int) -> dict:
        record = {
            log_keys[name]: value
            for name, value in make_event().items()
            if name in log_keys
        }
        record["ts"] = choice(
            [record["ts"]] * 8 + [str(sample_epoch_ms()), "soon", 1.5]
        )
        text = to_messy_json(
            record, numeric_log_keys, corruption_rate=0.3 * (file_no % 2)
        )
        return {
            "file_path": f"log/a b/{file_no}=%.json",
            "line_no": line_no,
            "body": text,
        }

    def make_song_file(file_no: int, row: dict) -> dict:
        record = {name: value for name, value in row.items() if name != "file_date"}
        text = to_messy_json(
            record,
            ["num_songs", "artist_latitude", "duration", "year"],
            corruption_rate=0.25,
        )
        return {
            "file_path": f"song/{file_no}.json",
            "body": text.replace(", ", choice([",", ",\n"])),
        }

    def make_fact(index: int) -> dict:
        row = {
            **make_event(),
            "songplay_id": 3 * index + 10**10,
            "start_time": ms_to_datetime(sample_epoch_ms() - choice([0, 21 * DAY_MS])),
            "song_id": f"SO{rng.randrange(30)}",
            "artist_id": f"AR{rng.randrange(12)}",
        }
        return inject_nulls(row, "songplay_id")

    def make_time_row(time: datetime) -> dict:
        return {
            "start_time": time,
            "hour": time.hour,
            "day": time.day,
            "week": time.isocalendar().week,
            "month": str(time.month),
            "year": time.year,
            "weekday": time.isoweekday() % 7,
        }

    def make_prior_song() -> dict:
        duration = Decimal(choice([1, 30, 153, 200]))
        return inject_nulls(
            {**make_song(), "song_id": f"SO{choice(range(22))}", "duration": duration},
            "song_id",
        )

    def make_prior_artist() -> dict:
        row = {
            "artist_id": f"AR{rng.randrange(9)}",
            "name": choice(ARTISTS),
            "location": choice(["Oslo", ""]),
            "lattitude": Decimal(choice([-91, -10, -1, 0, 90])),
            "longitude": Decimal(choice([-180, 9, 181])),
        }
        return inject_nulls(row, *(["artist_id"] if seed % 2 else []))

    facts = [make_fact(index) for index in range(120)] + [{"songplay_id": -5}]
    blank_file = {"file_path": "log/blank.json", "line_no": 1, "body": " "}
    # Add keys that appear only in rows where almost every other column is null.
    sparse_row = {"file_date": FIRST_DAY}
    sparse_play = {**sparse_row, "page": "NextSong"}
    sparse_events = [
        sparse_row,
        sparse_play,
        {**sparse_play, "user_id": 77},
        {**sparse_play, "artist": "Solo"},
    ]
    sparse_events += [{**sparse_row, "user_id": 78, "session_id": 78, "ts": FIRST_MS}]
    sparse_songs = [
        sparse_row,
        {**sparse_row, "artist_id": "AR77"},
        {**sparse_row, "song_id": "SO77"},
    ]
    return {
        "activity_log": add_duplicates([make_event() for _ in range(700)])
        + sparse_events,
        "song_catalog": songs + sparse_songs,
        "log_lines": [make_log_line(f, n) for f in range(6) for n in range(1, 41)]
        + [blank_file],
        "song_files": [
            make_song_file(file_no, row) for file_no, row in enumerate(songs)
        ],
        "prior_songplays": facts
        + [{**f, "songplay_id": f["songplay_id"] + 1} for f in facts[:9]],
        "prior_users": [inject_nulls(make_user(), "user_id") for _ in range(12)]
        + [{"user_id": 79}],
        "prior_songs": [make_prior_song() for _ in range(30)] + [{"song_id": "SO77"}],
        "prior_artists": [make_prior_artist() for _ in range(16)],
        "prior_time": [
            make_time_row(ms_to_datetime(sample_epoch_ms())) for _ in range(150)
        ],
    }
