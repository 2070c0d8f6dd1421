"""Tests for BPE encoding and decoding against the tokenizers library run on whole texts."""

import hashlib
import json
import random

import numpy as np
import pytest

from playmart.llm import blocks, bpe, jobs, vocabulary
from tests.helpers import to_multiset, create_df, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_job_matches_reference_tokenizer_with_single_scan(spark, sample_dir, tokenizer):
    def build_expected_row(row):
        ids = np.array(encode_text(tokenizer, row.text), "<u4")
        hashes = (hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode()))
        return row.doc_id, len(ids), *hashes

    result_df = jobs.bpe_round_trip(spark, sample_dir)
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    assert to_multiset(result_df) == to_multiset(map(build_expected_row, docs))
    assert (
        get_executed_plan(result_df).split("== Initial Plan")[0].count("FileScan") == 1
    )


def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(blocks, "PIECE_BYTES", 20_000)
    monkeypatch.setattr(bpe, "_BYTES_PER_BUCKET", 30_000)
    monkeypatch.setattr(vocabulary, "_MEMORY_BYTES", 100_000)
    rng = random.Random(1)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        "<|endoftext|>",
        "'s",
        "'ll",
        "  ",
        "\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(100_000, 1), "a" * 100_000, " " * 100_000]
    pairs = [*enumerate(texts), (None, "twice"), (None, "twice")]

    rows = bpe.decode(
        bpe.encode(add_conflicting_columns(documents(spark, pairs), "ids"))
    ).collect()
    expected = [
        (doc_id, tuple(encode_text(tokenizer, text)), text or "")
        for doc_id, text in pairs
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.text) for row in rows
    ) == to_multiset(expected)
    assert_conflicting_columns_preserved(rows)

    packed_rows = bpe.encode(
        documents(spark, pairs), packed=True, decoded=True
    ).collect()
    unpacked_rows = (
        (doc_id, tuple(np.frombuffer(ids, "<u4")), text)
        for doc_id, ids, text in packed_rows
    )
    assert to_multiset(unpacked_rows) == to_multiset(expected)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, tokenizer):
    rng = random.Random(2)
    sequences = [rng.choices([*range(400), 50256, 60000], k=n % 9) for n in range(2000)]
    sequences += [list(range(50257)), None, [None, 64]]
    rows = bpe.decode(
        create_df(spark, "ids array<int>", [(ids,) for ids in sequences])
    ).collect()
    for row in rows:
        non_null_ids = [token for token in row.ids or [] if token is not None]
        assert row.text == tokenizer.decode(non_null_ids, skip_special_tokens=False)
    assert len(rows) == len(sequences)


def test_handles_empty_input_and_null_text(spark):
    null_text_df = bpe.encode(documents(spark, [None]), packed=True, decoded=True)
    assert to_multiset(null_text_df) == to_multiset([(0, b"", "")])
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_tokenizer_with_add_prefix_space(tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        vocabulary.Vocabulary(str(tmp_path / "prefixed.json"))
