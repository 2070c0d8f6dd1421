"""Tests for reading JSON records. All records, including the malformed ones, are synthetic."""

from decimal import Decimal

import pytest

from playmart.quality.raw_json import profile_json_keys
from playmart.schemas import BOOLEAN, INT, TEXT, columns
from playmart.sources.formats import (
    JsonPath,
    RecordFormat,
    log_format,
    read_mapping,
    song_format,
)
from playmart.sources.json_records import parse_records, read_records
from playmart.sources.landing import land_json
from tests.helpers import to_multiset, create_df, get_executed_plan


def create_bodies_df(spark, texts):
    return create_df(
        spark, "file_path string, body string", [("a.json", text) for text in texts]
    )


def parse_bodies(spark, texts, record_format=None):
    rows = parse_records(
        create_bodies_df(spark, texts), record_format or log_format()
    ).collect()
    return {row.body: row for row in rows}


def test_invalid_records_report_reason_and_field(spark):
    non_objects = [
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        '"{}"',
        "{'a': 1}",
    ]
    non_objects += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\\q"}',
        '{"a": "cut',
    ]
    non_objects += [
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.2.3}',
        '{"a": --1.5}',
        "{1.5: 2}",
    ]
    non_objects += ['{"userId":"1"},{"playmart end of record":"x"}] junk']
    expected = {
        **dict.fromkeys(non_objects, ("not_json_object", None)),
        '{"userId": "guest"}': ("bad_number", "userId"),
        '{"status": 2147483648}': ("bad_number", "status"),
        '{"itemInSession": 1.5}': ("bad_number", "itemInSession"),
        '{"length": 999999999999999999.5}': ("bad_number", "length"),
        '{"registration": 1e400}': ("bad_number", "registration"),
        '{"sessionId": [1]}': ("bad_number", "sessionId"),
        '{"userId": "x", "gender": "MF", "length": true}': ("bad_number", "length"),
        '{"gender": "MF"}': ("too_long", "gender"),
        '{"gender": "\U0001f3b5", "extra": {"a": 1, "a": 2}}': (None, None),
        " {} ": (None, None),
        '{"status":1e-30}': ("bad_number", "status"),
        '{"status":3.0000000000000000001}': ("bad_number", "status"),
        '{"length":{"a":1,"a":2},"userId":"1"}': ("bad_number", "length"),
    }
    records = parse_bodies(spark, [*expected, "", "   "])
    assert {
        body: (row.reason, row.field_name) for body, row in records.items()
    } == expected


def test_casts_values_to_column_types(spark):
    body = (
        '{"userId": " 39 ", "status": "", "length": 999999999999999999.4, "ts": 1541105830796,'
        ' "userAgent": "\\"Nav\\/5 \\u00e9\\"", "song": " padded ", "level": "", "Artist": "x",'
        ' "nested": {"page": "Home"}, "auth": null, "registration": 1540919166796.0}'
    )
    row = parse_bodies(spark, [body])[body].asDict()
    assert {name: value for name, value in row.items() if value is not None} == {
        "file_path": "a.json",
        "body": body,
        "user_id": 39,
        "length": Decimal(10**18 - 1),
        "ts": "1541105830796",
        "user_agent": '"Nav/5 é"',
        "song": " padded ",
        "level": "",
        "registration": 1540919166796.0,
    }


def test_preserves_numeric_precision(spark):
    body = '{"song":"\\\\\\":1.50,","sessionId":9007199254740993.0,'
    body += '"ts":1611532800000.0,"status":2e2}'
    row = parse_bodies(spark, [body])[body]
    assert (row.song, row.session_id) == ('\\":1.50,', 9007199254740993)
    assert (row.ts, row.status) == ("1611532800000.0", 200)


def test_boolean_column_accepts_only_json_booleans(spark):
    record_format = RecordFormat(columns(offline=BOOLEAN), [JsonPath("offline")])
    expected = {"true": (True, None), "false": (False, None), "null": (None, None)}
    expected |= dict.fromkeys(['"true"', "1", "1.0", '""', "[]"], (None, "bad_boolean"))
    rows = parse_bodies(
        spark, [f'{{"offline":{value}}}' for value in expected], record_format
    )
    assert {
        body[11:-1]: (row.offline, row.reason) for body, row in rows.items()
    } == expected


def test_json_paths_map_to_columns_by_position(spark):
    paths = ["$.b", "$['a b'][1]", '$["device"].os', "$.device.missing"]
    record_format = RecordFormat(
        columns(a=TEXT, b=INT, c=TEXT, d=INT), [*map(JsonPath.parse, paths)]
    )
    body = '{"a b": [4, "5"], "b": "text", "device": {"os": "Slate"}}'
    assert parse_bodies(spark, [body], record_format)[body][2:] == (
        "text",
        5,
        "Slate",
        None,
        None,
        None,
    )


def test_rejects_invalid_mappings(spark, tmp_path):
    with pytest.raises(ValueError, match="1 paths for 18 columns"):
        log_format(["$.artist"])
    with pytest.raises(ValueError, match="no JSON path"):
        JsonPath.parse("artist")
    (tmp_path / "paths.json").write_text('["$.artist"]')
    with pytest.raises(ValueError, match="jsonpaths"):
        read_mapping(spark, str(tmp_path / "paths.json"))


def test_whole_file_mode_reads_one_record_per_file(spark, tmp_path):
    (tmp_path / "A/B").mkdir(parents=True)
    (tmp_path / "A/B/one.json").write_text('{\n  "song_id": "SO1",\n  "year": 0\n}\n')
    (tmp_path / "two.json").write_text('{"song_id": "SO2"}')
    records = read_records(spark, str(tmp_path), song_format(), whole_files=True)
    expected = [("SO1", 0, None), ("SO2", None, None)]
    assert to_multiset(records.select("song_id", "year", "reason")) == to_multiset(
        expected
    )


def test_landing_preserves_validity_of_multiline_records(spark):
    root = land_json(
        create_bodies_df(spark, ['{\r\n"title": "good"}', '{"title": "bad\nbreak"}'])
    )
    records = read_records(spark, root, song_format()).select("title", "reason")
    assert to_multiset(records) == to_multiset(
        [("good", None), (None, "not_json_object")]
    )


def test_filtering_does_not_reparse_json(spark, tmp_path):
    valid_df = read_records(spark, str(tmp_path), log_format()).filter(
        "reason IS NULL AND user_id > 0"
    )
    assert get_executed_plan(valid_df).count("from_json") == 1


def test_key_profile_counts_duplicate_keys_once(spark):
    texts = ['{"year": 1, "year": 2, "x": {"k": 1, "k": 2}, "": "7", "a\\"b": 1e400}']
    profile_df = profile_json_keys(create_bodies_df(spark, texts), song_format())
    assert to_multiset(profile_df.drop("n_files")) == to_multiset(
        [
            ("year", "number", 1, True),
            ("x", "object", 1, False),
            ("", "string", 1, False),
            ('a"b', "number", 1, False),
        ]
    )
