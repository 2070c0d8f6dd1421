"""Read and write tokenised documents as length-delimited binary records, indexed for shuffled reads.

A file is a sequence of records. All numbers are little-endian::

    uint64  body length
    uint32  masked checksum of the length field
    body    uint8 bytes per token id (2 or 4), uint8 has-id flag, int64 document id, token ids
    uint32  masked checksum of the body

A masked checksum is a CRC-32 rotated right by 15 bits, plus a constant. Masking prevents data that
embeds its own checksum, or a run of zeros, from being accepted as a valid record.

The Parquet table ``index`` next to the files has one row per record: ``doc_id``, ``shard``, byte
``offset``, ``n_bytes``, ``n_tokens`` and ``start``, the total token count of all preceding records.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.batches import (
    iter_slices_by_size,
    iter_group_slices,
    to_record_batches,
    group_start_mask,
)
from playmart.llm.columns import column, sort_key, to_utf8_bytes
from playmart.llm.output_folder import (
    TaskFileSystem,
    commit_manifest,
    read_manifest,
    create_output_folder,
)
from playmart.llm.sharding import Histogram, assign_range_index
from playmart.llm.vocabulary import (
    Vocabulary,
    WordEncoder,
    group_token_ids_by_text,
    split_words,
)
from playmart.operators.joins import lookup_join
from playmart.scratch import materialize, release
from playmart.session import shuffle_partitions

_MASK_DELTA = 0xA282EAD8
_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER_FORMAT = "<B?q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BODY_OFFSET = _LENGTH_BYTES + _CHECKSUM_BYTES
_FRAME_BYTES = _BODY_OFFSET + _HEADER_BYTES + _CHECKSUM_BYTES

_WORDS_PER_BATCH = 2**20
_READ_BYTES = 4 * 2**20

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "n_tokens": pa.int64(),
        "start": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    *,
    end_id: int = 0,
    shard_bytes: int = 256 * 2**20,
    min_shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new folder and return the index.

    Records are sorted by document id, nulls last, within and across files. Ties are broken by a
    hash of the text, and duplicate rows are preserved. Null or empty text produces only ``end_id``.
    Other columns are ignored. Empty input produces an empty index and no record files.

    Args:
        tokenizer: path to a byte-level BPE file; defaults to the one in ``TOKENIZER_DIR``.
        shard_bytes: approximate maximum text size per shard, with at least ``min_shards`` shards.
    """
    vocabulary = Vocabulary(tokenizer)
    if not 0 <= end_id <= vocabulary.largest_id:
        raise ValueError(f"end_id {end_id} is not in the vocabulary")
    uri = create_output_folder(docs.sparkSession, folder)
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    )
    key = sort_key(F.col("doc_id"), F.xxhash64("text"))
    with Histogram(texts, key, F.length("text") + _FRAME_BYTES) as histogram:
        n_shards = max(min_shards, math.ceil(histogram.n_bytes / shard_bytes))
        boundaries = histogram.even_keys(n_shards)

    sorted_docs = (
        texts.select(
            assign_range_index(key, boundaries).alias("shard"), key.alias("key"), "*"
        )
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("key")
        .select("shard", "doc_id", split_words(F.col("text")).alias("words"))
    )
    write_partition = partial(_write_shards, uri, vocabulary, end_id)
    local_index = materialize(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )

    # This unpartitioned window only processes one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_tokens = F.zeroifnull(
        F.sum(F.sum("n_tokens")).over(preceding_shards)
    ).alias("before")
    shard_offsets = materialize(local_index.groupBy("shard").agg(preceding_tokens))
    global_index = lookup_join(local_index, shard_offsets, ["shard"])
    global_index = global_index.withColumn("start", F.col("start") + F.col("before"))
    index = commit_manifest(global_index.select(*_INDEX_SCHEMA.names), uri, "index")
    release(local_index, shard_offsets)
    return index


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, failing on a bad checksum.

    Token ids are packed as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    If a seed is given, records are returned in a reproducible random order. Only the index is
    shuffled; each record is then fetched by its offset.
    """
    uri, index = read_manifest(spark, folder, "index")
    location_cols = ["shard", "offset"]
    if shuffle_seed is None:
        partitioned_index = index.repartitionById(shuffle_partitions(spark), "shard")
        index = partitioned_index.sortWithinPartitions(*location_cols)
    else:
        index = index.orderBy(
            F.xxhash64(F.lit(shuffle_seed), *location_cols), *location_cols
        )
    return index.mapInArrow(
        partial(_fetch_records, uri), from_arrow_schema(_RECORD_SCHEMA)
    )


def file_name(shard: int) -> str:
    return f"tokens-{shard:06d}.records"


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a document as one record. Token ids must be 2- or 4-byte unsigned integers."""
    body = (
        struct.pack(_HEADER_FORMAT, token_ids.itemsize, doc_id is not None, doc_id or 0)
        + token_ids.tobytes()
    )
    length = len(body).to_bytes(_LENGTH_BYTES, "little")
    return b"".join([length, _masked_checksum(length), body, _masked_checksum(body)])


def parse_record(data: bytes, offset: int = 0) -> tuple[int | None, np.ndarray]:
    """Parse the record at ``offset`` and return its document id and token ids."""
    length = _read_verified_bytes(data, offset, _LENGTH_BYTES)
    body = _read_verified_bytes(
        data, offset + _BODY_OFFSET, int.from_bytes(length, "little")
    )
    bytes_per_token, has_id, doc_id = struct.unpack_from(_HEADER_FORMAT, body)
    return doc_id if has_id else None, np.frombuffer(
        body[_HEADER_BYTES:], f"<u{bytes_per_token}"
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _read_verified_bytes(data: bytes, start: int, size: int) -> bytes:
    chunk = data[start : start + size]
    end = start + size
    if data[end : end + _CHECKSUM_BYTES] != _masked_checksum(chunk):
        raise ValueError("a token record does not match its checksum")
    return chunk


def _encode_documents(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int | None, np.ndarray]]:
    encoder = WordEncoder(vocabulary)
    for batch in batches:
        n_words = batch["words"].value_lengths().to_numpy()
        for row_slice in iter_slices_by_size(n_words, _WORDS_PER_BATCH):
            shards, doc_ids, words = batch[row_slice].columns
            token_ids = group_token_ids_by_text(
                encoder.encode(words.flatten()), n_words[row_slice]
            )
            end_offsets = token_ids.offsets.to_numpy()[1:]
            terminated_ids = np.insert(token_ids.values.to_numpy(), end_offsets, end_id)
            sequences = np.split(
                terminated_ids, end_offsets + np.arange(1, len(end_offsets) + 1)
            )
            yield from zip(shards.to_pylist(), doc_ids.to_pylist(), sequences)


def _write_shards(
    uri: str, vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_and_index_records() -> Iterator[tuple]:
        for shard, documents in groupby(
            _encode_documents(vocabulary, end_id, batches), itemgetter(0)
        ):
            byte_offset = token_offset = 0
            with TaskFileSystem(uri).create(file_name(shard)) as stream:
                for _, doc_id, token_ids in documents:
                    n_bytes = stream.write(serialize_record(doc_id, token_ids))
                    yield doc_id, shard, byte_offset, n_bytes, len(
                        token_ids
                    ), token_offset
                    byte_offset, token_offset = (
                        byte_offset + n_bytes,
                        token_offset + len(token_ids),
                    )

    return to_record_batches(write_and_index_records(), _INDEX_SCHEMA)


def _fetch_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem(uri)
    for batch in batches:
        for row_slice in iter_slices_by_size(batch["n_bytes"].to_numpy(), _READ_BYTES):
            doc_ids, sequences = zip(*_read_entries(fs, batch[row_slice]))
            counts = list(map(len, sequences))
            packed = [token_ids.astype("<u4").tobytes() for token_ids in sequences]
            yield pa.record_batch(
                [list(doc_ids), batch["start"][row_slice], counts, packed],
                _RECORD_SCHEMA,
            )


def _read_entries(fs: TaskFileSystem, index: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the record for each index entry, fetching contiguous records in a single read."""
    shards, offsets, sizes = (
        index[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    ends = offsets + sizes
    for _, row_slice in iter_group_slices(
        np.cumsum(group_start_mask(shards) | (offsets != np.roll(ends, 1)))
    ):
        base_offset = offsets[row_slice.start]
        with fs.open(file_name(shards[row_slice.start])) as stream:
            data = stream.read_at(ends[row_slice.stop - 1] - base_offset, base_offset)
        yield from (
            parse_record(data, offset)
            for offset in (offsets[row_slice] - base_offset).tolist()
        )
