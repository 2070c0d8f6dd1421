"""Tests for binary token ID records. All record corruption is synthetic."""

import struct
import zlib

import numpy as np
import pytest

from playmart.llm import jobs
from playmart.llm.token_records import (
    file_name,
    serialize_record,
    parse_record,
    read_records,
    write_records,
)
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def encode_with_eos(tokenizer, text, eos_id=0):
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id)


def test_job_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    expected, start = [], 0
    for row in sorted(jobs.read_table(spark, sample_dir, "documents").collect()):
        ids = np.array(encode_with_eos(tokenizer, row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result = jobs.token_record_round_trip(spark, sample_dir)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert to_multiset(result) == to_multiset(expected)


def test_edge_case_documents_round_trip_with_sorted_writes_and_shuffled_reads(
    spark, tokenizer, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 0),
        *(generate_text(n, n) for n in range(60)),
    ]
    pairs = [*zip(range(50, -50, -1), texts), (None, "no id"), (3, "tie"), (3, "tie")]
    docs = add_conflicting_columns(documents(spark, pairs), "shard", "start", "words")
    index = (
        write_records(docs, tmp_path, end_id=50256, min_shards=300)
        .sort("start")
        .collect()
    )

    stored, start = [], 0
    for entry in index:
        doc_id, ids = parse_record(
            (tmp_path / file_name(entry.shard)).read_bytes(), entry.offset
        )
        assert (entry.doc_id, entry.start, entry.n_tokens) == (doc_id, start, len(ids))
        stored.append((doc_id, start, tuple(ids)))
        start += len(ids)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in pairs if doc_id is not None)
    assert [doc_id for doc_id, *_ in stored] == [*sorted_doc_ids, None]
    assert [entry[1:3] for entry in index] == sorted(entry[1:3] for entry in index)
    file_bytes = sum(path.stat().st_size for path in tmp_path.glob("tokens-*"))
    assert sum(entry.n_bytes for entry in index) == file_bytes
    expected = [
        (doc_id, encode_with_eos(tokenizer, text, 50256)) for doc_id, text in pairs
    ]
    assert to_multiset((doc_id, ids) for doc_id, _, ids in stored) == to_multiset(
        expected
    )

    def collect_records(seed):
        rows = read_records(spark, tmp_path, seed).collect()
        return [(*row[:2], tuple(np.frombuffer(row.ids, "<u4"))) for row in rows]

    shuffled = collect_records(1)
    assert (
        to_multiset(collect_records(None))
        == to_multiset(shuffled)
        == to_multiset(stored)
    )
    assert collect_records(1) == shuffled and shuffled not in (
        stored,
        collect_records(2),
    )


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_detects_corruption_or_truncation_at_every_offset(id_type):
    record = serialize_record(-7, np.array([1, 65535], id_type))
    assert struct.unpack_from("<Q", record) == (len(record) - 16,)
    assert parse_record(record)[0] == -7 and list(parse_record(record)[1]) == [1, 65535]
    for offset in range(len(record)):
        bit_flipped = (
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        )
        for corrupted in (bit_flipped, record[:offset], bytes(len(record))):
            with pytest.raises(ValueError, match="checksum"):
                parse_record(corrupted)


def test_handles_empty_input(spark, tmp_path):
    assert write_records(documents(spark, []), tmp_path).collect() == []
    assert read_records(spark, tmp_path).collect() == []
