"""End-to-end load tests, from JSON files to the audit. All records are synthetic."""

import json
from dataclasses import replace

import pytest
from playmart.cli import discover_jobs, main
from playmart.maintenance.export import WIDE_PLAYS

SONG_KEYS = (
    "song_id",
    "title",
    "artist_id",
    "artist_name",
    "artist_location",
    "duration",
    "year",
)
SONGS = [
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 200.4, 2001),
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 200.4, 2001),
    ("SO2", "Beta", "AR1", "Ann", "", 152.5, 0),
    ("SO3", "Gamma", None, "Cy", "Rome", 99.0, 1999),
]
EVENT_KEYS = ("page", "userId", "level", "song", "artist", "length", "ts")
EVENTS = [
    ("NextSong", "1", "free", "Alpha", "Ann", 200.4, 1541105830796),
    ("NextSong", "1", "paid", "Beta", "Ann", 153.2, 1541289600000),
    ("NextSong", "2", "free", "alpha", "Ann", 200.4, 1546214400000),
    ("Home", "", "free", None, None, None, 1546214400000),
    ("NextSong", "2", "free", "Gamma", "Cy", None, 1546214401000),
    ("Home", "3", "free", "Alpha", "Ann", 200.4, 1546214402000),
]

# Row counts for staging_events, staging_songs, users, songs, artists, time and songplays.
FIRST_LOAD_COUNTS = [6, 4, 4, 3, 3, 6, 3]


def write_json_lines(path, keys, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(json.dumps(dict(zip(keys, row))) for row in rows))


def test_cli_reports_concise_errors(spark, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text('warehose = "x"')
    error_cases = {
        "table staging_events is missing": ["audit", "--warehouse", str(tmp_path)],
        "location is not set": ["reset"],
        "unknown settings: warehose": [
            "reset",
            "--settings",
            str(tmp_path / "settings.toml"),
        ],
    }
    for message, command in error_cases.items():
        with pytest.raises(SystemExit):
            main(command, spark)
        assert message in capsys.readouterr().err


def test_cli_lists_and_runs_jobs(spark, messy_dir, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(
        [
            "job",
            "audit_row_counts",
            "--data",
            messy_dir,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


def test_cli_rejects_existing_output_before_reading_input(spark, tmp_path, capsys):
    missing_dir = str(tmp_path / "absent")
    with pytest.raises(SystemExit):
        main(
            [
                "job",
                "audit_row_counts",
                "--data",
                missing_dir,
                "--output",
                str(tmp_path),
            ],
            spark,
        )
    assert "exists already" in capsys.readouterr().err
