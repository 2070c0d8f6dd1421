"""Tests for reading and writing WARC archives. All pages and file corruption are synthetic."""

import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import PythonException

from playmart.llm import jobs, sql, warc
from playmart.llm.warc import read_archives, write_archives
from tests.helpers import assert_matches_sql, to_multiset, create_df
from tests.llm.corpus import generate_text, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def create_pages_with_duplicates(spark):
    """Create a DataFrame of 300 pages in which every third page has the same payload."""
    payloads = {n: generate_text(60, str(n) if n % 3 else 0) for n in range(-50, 250)}
    rows = [(n, f"https://example.org/{n}", payload) for n, payload in payloads.items()]
    return create_df(spark, PAGES_SCHEMA, rows)


def archives(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc*")}


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.warc_round_trip(spark, sample_dir), sql.ARCHIVED_PAYLOADS, sample_dir
    )


def test_output_files_are_deterministic_sorted_and_rolled_by_size(
    spark, tmp_path, no_broadcast
):
    options = {"file_bytes": 20_000, "min_shards": 3}
    manifest = sorted(
        write_archives(
            create_pages_with_duplicates(spark), tmp_path / "one a", **options
        ).collect()
    )
    write_archives(
        create_pages_with_duplicates(spark).repartition(5), tmp_path / "two", **options
    )
    files = archives(tmp_path / "one a")
    assert files == archives(tmp_path / "two")

    manifest_entries = {row.file: (row.n_bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(b), hashlib.sha256(b).hexdigest()) for name, b in files.items()
    }
    assert len(files) > 6 and max(map(len, files.values())) <= 20_000
    next_ids = [-50, *(row.last_page_id + 1 for row in manifest)]
    assert [*(row.first_page_id for row in manifest), 250] == next_ids
    rows = read_archives(spark, tmp_path / "one a").collect()
    expected = [(n, 249 if n % 3 == 0 and n != 249 else None) for n in range(-50, 250)]
    assert to_multiset((row.page_id, row.refers_to) for row in rows) == to_multiset(
        expected
    )


def test_records_are_gzip_members_and_revisits_reference_their_response(
    spark, tmp_path
):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(1, "https://example.org/a", "same"), (2, None, "same")]
    )
    write_archives(pages_df, tmp_path, min_shards=1)
    [data], members = archives(tmp_path).values(), []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data).decode())
        data = decompressor.unused_data
    info, revisit, response = (
        dict(re.findall(r"(WARC-\S+): (.*)\r", text)) for text in members
    )
    record_types = [record["WARC-Type"] for record in (info, revisit, response)]
    assert record_types == ["warcinfo", "revisit", "response"]
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert members[2].endswith("\r\n\r\nsame\r\n\r\n") and "same" not in members[1]


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né\0"
    long_text = generate_text(400_000, 1)
    pages = [
        (0, "http://e.org/a b\r\nX: é", warc_like),
        (None, "", warc_like),
        (2, None, long_text),
    ]
    pages += [
        (3, "u", None),
        (4, "u", ""),
        (5, "u", "twice"),
        (5, "u", "twice"),
        (5, "t", "twice"),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, pages), "payload", "digest", "shard"
    )
    write_archives(pages_df, tmp_path, min_revisit_bytes=1)
    rows = read_archives(spark, tmp_path).collect()
    assert len({row.record_id for row in rows}) == len(pages)
    assert to_multiset(
        (r.page_id, r.url, r.refers_to, r.payload_bytes, r.payload) for r in rows
    ) == to_multiset(
        [
            (
                0,
                "http://e.org/a%20b%0D%0AX:%20%C3%A9",
                None,
                len(warc_like) + 1,
                warc_like.encode(),
            ),
            (None, None, 0, len(warc_like) + 1, None),
            (2, None, None, len(long_text), long_text.encode()),
            (3, "u", None, 0, b""),
            (4, "u", None, 0, b""),
            (5, "u", None, 5, b"twice"),
            (5, "u", 5, 5, None),
            (5, "t", 5, 5, None),
        ]
    )


def test_detects_corrupted_record(spark, tmp_path):
    write_archives(create_df(spark, PAGES_SCHEMA, [(1, "u", "payload")]), tmp_path)
    [path] = tmp_path.glob("*.warc.gz")
    corrupted = gzip.decompress(path.read_bytes()).replace(b"payload", b"PAYLOAD")
    path.write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="damaged"):
        read_archives(spark, tmp_path).collect()


def test_failed_write_is_not_committed(spark, tmp_path, monkeypatch):
    original_page_record = warc.page_record

    def failing_page_record(page, *args):
        return original_page_record(page, *args) if page.page_id < 200 else 1 / 0

    monkeypatch.setattr(warc, "page_record", failing_page_record)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        write_archives(
            create_pages_with_duplicates(spark),
            tmp_path,
            min_shards=1,
            file_bytes=20_000,
        )
    assert archives(tmp_path) and all(
        name.endswith(".gz") for name in archives(tmp_path)
    )
    with pytest.raises(FileNotFoundError, match="no manifest"):
        read_archives(spark, tmp_path)
    with pytest.raises(FileExistsError):
        write_archives(create_pages_with_duplicates(spark), tmp_path)


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(create_df(spark, PAGES_SCHEMA, []), tmp_path).collect() == []
    assert read_archives(spark, tmp_path).collect() == []
