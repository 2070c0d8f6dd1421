"""Read and write web pages as sharded WARC archives, with byte-for-byte reproducible output.

Pages are range-partitioned and sorted by id, using boundaries from an exact histogram instead of a
sample. Each range is a shard, whose task rolls over to a new file based on compressed size. Headers,
record ids and digests are derived from the content, and a manifest commits the files.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.batches import to_record_batches, iter_tuples
from playmart.llm.columns import column, sort_key, to_utf8_bytes
from playmart.llm.output_folder import (
    TaskFileSystem,
    commit_manifest,
    read_manifest,
    create_output_folder,
)
from playmart.llm.sharding import Histogram, assign_range_index
from playmart.llm.warc_format import (
    Capture,
    build_warcinfo_record,
    page_record,
    read_pages,
)
from playmart.operators.joins import lookup_join
from playmart.operators.relational import union_all
from playmart.scratch import materialize, release
from playmart.session import shuffle_partitions

UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

# Approximate size of a record's headers.
_HEADER_BYTES = 500

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "n_pages": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 100 * 2**20,
    shard_bytes: int = 512 * 2**20,
    min_shards: int = 16,
    captured: datetime = UNKNOWN_DATE,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the others become revisits. Null ids rank lowest here but are
    written last. Ties go to the larger URL, and among duplicate rows only one is the response.
    Null payloads are treated as empty. Empty or null URLs are read back as null, and spaces, control
    characters and non-ASCII characters in URLs are percent-encoded. Other columns are ignored.
    Empty input produces no archive files.

    Args:
        file_bytes: maximum compressed file size, exceeded only by files with one oversized page.
        shard_bytes: approximate maximum payload size per shard, with at least ``min_shards`` shards.
        captured: capture time for all records; a naive datetime is treated as UTC.
    """
    uri = create_output_folder(pages.sparkSession, folder)
    page_id = column(id_col).cast("long")
    payload = to_utf8_bytes(payload_col)
    records = pages.select(
        page_id.alias("page_id"),
        F.make_valid_utf8(column(url_col).cast("string")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    ).withColumn("key", F.concat(sort_key(F.col("page_id")), "digest"))
    metadata = materialize(
        records.withColumn("size", F.length("payload")).drop("payload")
    )
    with Histogram(metadata, F.col("key"), F.col("size") + _HEADER_BYTES) as histogram:
        n_shards = max(min_shards, math.ceil(histogram.n_bytes / shard_bytes))
        boundaries = histogram.even_keys(n_shards)

    # Sort a reference row ahead of each page with a shared payload to keep payloads out of the join.
    originals = materialize(
        _find_original_pages(metadata.where(F.col("size") >= min_revisit_bytes))
    )
    original_refs = lookup_join(metadata.select("key", "digest"), originals, ["digest"])
    sorted_rows = (
        union_all([original_refs, records])
        .select(assign_range_index(F.col("key"), boundaries).alias("shard"), "*")
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("key", F.isnotnull("payload"), F.desc_nulls_last("url"))
        .select("shard", "key", "page_id", "url", "payload")
    )
    captured_utc = captured.astimezone(UTC) if captured.tzinfo else captured
    write_partition = partial(
        _write_shards, uri, captured_utc.strftime("%Y-%m-%dT%H:%M:%SZ"), file_bytes
    )
    manifest_entries = sorted_rows.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest = commit_manifest(manifest_entries, uri, "manifest")
    release(metadata, originals)
    return manifest


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives listed in a folder's manifest, returning one row per page.

    Revisits have a null ``payload``, but carry the payload size and digest of the ``refers_to`` page.
    Reading fails if a record does not match its digests or a file does not match the manifest.
    """
    uri, manifest = read_manifest(spark, folder, "manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem(uri)
        pages = (
            page for entry in iter_tuples(batches) for page in _read_file(fs, *entry)
        )
        return to_record_batches(pages, _PAGE_SCHEMA, lambda page: len(page[-1] or b""))

    entries = manifest.repartitionById(shuffle_partitions(spark), "shard")
    return entries.select("file", "n_pages", "n_bytes").mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def _find_original_pages(metadata: DataFrame) -> DataFrame:
    """Select the page to store as the response record for each duplicated payload."""
    original = F.max(F.struct("page_id", "url")).alias("holder")
    groups = metadata.groupBy("digest").agg(original, F.count("*").alias("n_pages"))
    return groups.where(F.col("n_pages") > 1).select("digest", "holder.*")


def _build_records(
    rows: Iterator[tuple], date: str
) -> Iterator[tuple[int | None, bytes]]:
    for _, key_rows in groupby(rows, itemgetter(1)):
        original, copy_counter = None, count()
        for *_, page_id, url, payload in key_rows:
            if payload is None:
                original = Capture(page_id, url)
                continue
            page = Capture(page_id, url, next(copy_counter))
            yield page_id, page_record(
                page, payload, date, None if page == original else original
            )


def _write_shards(
    uri: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem(uri)
    for shard, rows in groupby(iter_tuples(batches), itemgetter(0)):
        entries = _write_rolling_files(
            fs, shard, _build_records(rows, date), date, file_bytes
        )
        yield from to_record_batches(entries, _MANIFEST_SCHEMA)


def _write_rolling_files(
    fs: TaskFileSystem, shard: int, records: Iterator[tuple], date: str, file_bytes: int
) -> Iterator[tuple]:
    file_counter = count()
    page_id, record = next(records, (None, None))
    while record:
        name = f"pages-{shard:06d}-{next(file_counter):04d}.warc.gz"
        warcinfo = build_warcinfo_record(name, date)
        checksum = hashlib.sha256(warcinfo)
        n_bytes = len(warcinfo)
        n_pages = 0
        first_id = page_id
        with fs.create(name) as stream:
            stream.write(warcinfo)
            while record and (n_pages == 0 or n_bytes + len(record) <= file_bytes):
                stream.write(record)
                checksum.update(record)
                n_bytes, n_pages, last_id = n_bytes + len(record), n_pages + 1, page_id
                page_id, record = next(records, (None, None))
        yield name, shard, n_pages, n_bytes, checksum.hexdigest(), first_id, last_id


def _read_file(
    fs: TaskFileSystem, name: str, n_pages: int, n_bytes: int
) -> Iterator[tuple]:
    with fs.open(name) as stream:
        file_size, pages_read = stream.size(), 0
        for pages_read, page in enumerate(read_pages(stream), 1):
            yield name, *page
    if (pages_read, file_size) != (n_pages, n_bytes):
        raise ValueError(f"{name} does not match the manifest")
