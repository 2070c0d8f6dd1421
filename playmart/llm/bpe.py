"""Byte-level BPE encoding via a table of distinct words, and decoding via a table of token bytes.

Spark splits the texts into words. The table of distinct words grows with the corpus, so it is never
broadcast: it is hash-partitioned into buckets by word, each bucket encodes its words once, and
the token ids are joined back to every occurrence of each word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType

from playmart.llm.batches import (
    iter_slices_by_size,
    concat_bytes,
    to_list_array,
    lengths_to_offsets,
)
from playmart.llm.blocks import (
    Block,
    BlockStore,
    BucketMessages,
    process_buckets,
    build_messages,
)
from playmart.llm.columns import column
from playmart.llm.vocabulary import (
    Vocabulary,
    WordEncoder,
    group_token_ids_by_text,
    split_words,
)

# This byte never occurs in UTF-8, so it is a safe word delimiter.
_SEPARATOR = b"\xff"
# Bytes of stored input per bucket of the distinct-word table.
_BYTES_PER_BUCKET = 256 * 2**20
_IDS_PER_BATCH = 2**18


def encode(
    docs: DataFrame,
    tokenizer: str | None = None,
    text_col: str = "text",
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Replace each row's text with its token ``ids``, matching the tokenizers library's output.

    No special tokens are added, and nothing is truncated or padded. Null or empty text has no ids.
    Rows are encoded independently, so document ids and duplicate rows do not affect the result.

    Args:
        tokenizer: the path to a byte-level BPE file; defaults to the one in ``TOKENIZER_DIR``.
        packed: return the ids as bytes (little-endian unsigned 32-bit integers) instead of a list.
        decoded: also add the ``text`` that ``decode`` would return, computed in the same task.
    """
    vocabulary = Vocabulary(tokenizer)
    added_fields = StructType().add(
        "ids", BinaryType() if packed else ArrayType(IntegerType())
    )
    if decoded:
        added_fields.add("text", StringType())
    passthrough = docs.drop(text_col, *added_fields.names)
    input_cols = [split_words(column(text_col)), *map(column, passthrough.columns)]
    words = docs.select(*(col.alias(f"c{i}") for i, col in enumerate(input_cols)))
    blocks = BlockStore(words, _join_with_separator)
    buckets = blocks.buckets(_BYTES_PER_BUCKET)

    requests = blocks.send(partial(_build_encode_requests, buckets))
    responses = process_buckets(requests, partial(_encode_words, vocabulary))
    piece_table = vocabulary.piece_table() if decoded else None

    def build_output(block: Block) -> pa.Table:
        ids = _assemble_token_ids(buckets, vocabulary, block)
        table = pa.table(block.rows).append_column(
            "ids", _as_bytes(ids) if packed else ids
        )
        if decoded:
            table = table.append_column("text", _decode_ids(ids, piece_table))
        return table.remove_column(0)

    return blocks.join(
        responses,
        build_output,
        StructType([*passthrough.schema.toNullable(), *added_fields]),
    )


def decode(
    encoded: DataFrame, tokenizer: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into a ``text`` column.

    The ids are hash-joined to the table of token bytes. The vocabulary has a fixed size, so that
    table is shipped to every task, and the join is vectorized and needs no shuffle.

    A null or empty list decodes to an empty string. As in the tokenizers library, unknown and null
    ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are preserved.
    """
    piece_table = Vocabulary(tokenizer).piece_table()

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, piece_table)

    return encoded.withColumn(
        "text", F.arrow_udf(decode_batch, "string")(column(ids_col))
    )


def _join_with_separator(words: pa.ListArray) -> pa.Array:
    return pc.binary_join(words.cast(pa.list_(pa.binary())), _SEPARATOR)


class _DistinctWords:
    """A block's distinct words sorted by bucket, with the dictionary index of each occurrence."""

    def __init__(self, block: Block, buckets: int) -> None:
        word_lists = pc.split_pattern(block.rows[0], _SEPARATOR)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        bucket_ids = np.fromiter(map(zlib.crc32, words), np.int64) % buckets
        order = np.argsort(bucket_ids, kind="stable")
        self.words = dict_encoded.dictionary.take(order)
        self.buckets = bucket_ids[order]
        self.sizes = pc.binary_length(self.words).to_numpy()
        self.entries = np.argsort(order).astype(np.int32)[
            dict_encoded.indices.to_numpy()
        ]
        self.n_words = word_lists.value_lengths().to_numpy()


def _build_encode_requests(buckets: int, block: Block) -> Iterator[pa.RecordBatch]:
    distinct = _DistinctWords(block, buckets)
    payload = concat_bytes(pc.binary_join_element_wise(distinct.words, b"", _SEPARATOR))
    offsets = lengths_to_offsets(distinct.sizes + len(_SEPARATOR))
    yield build_messages(
        np.frombuffer(payload, np.uint8), block.id, distinct.buckets, offsets=offsets
    )


def _encode_words(
    vocabulary: Vocabulary, all_mail: Iterator[BucketMessages]
) -> Iterator[pa.RecordBatch]:
    """Respond with the words' concatenated token ids. Boundaries are recovered from word sizes."""
    encoder = WordEncoder(vocabulary)
    for messages in all_mail:
        ids = encoder.encode(
            pa.array(messages.data.split(_SEPARATOR)[:-1], pa.string())
        )
        block_ids = messages.senders(
            np.flatnonzero(np.frombuffer(messages.data, np.uint8) == _SEPARATOR[0])
        )
        yield build_messages(
            ids.values.to_numpy(),
            block_ids,
            messages.bucket,
            offsets=ids.offsets.to_numpy(),
        )


def _assemble_token_ids(
    buckets: int, vocabulary: Vocabulary, block: Block
) -> pa.ListArray:
    distinct = _DistinctWords(block, buckets)
    ids = np.frombuffer(block.answers, vocabulary.id_type).astype(np.int32)
    ids_by_word = vocabulary.part_ids(ids, distinct.sizes)
    return group_token_ids_by_text(ids_by_word.take(distinct.entries), distinct.n_words)


def _as_bytes(ids: pa.ListArray) -> pa.Array:
    offsets = pc.multiply_checked(
        ids.offsets, pa.scalar(ids.values.type.byte_width, pa.int32())
    )
    buffers = [None, offsets.buffers()[1], ids.values.buffers()[1]]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _decode_ids(ids: pa.ListArray, piece_table: pa.RecordBatch) -> pa.Array:
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    chunks = iter_slices_by_size(lengths, _IDS_PER_BATCH)
    return pa.concat_arrays(
        [_join_token_bytes(ids[chunk], lengths[chunk], piece_table) for chunk in chunks]
    )


def _join_token_bytes(
    ids: pa.ListArray, lengths: np.ndarray, piece_table: pa.RecordBatch
) -> pa.Array:
    indices = pc.index_in(ids.flatten(), piece_table["id"])
    text_bytes = pc.binary_join(
        to_list_array(lengths, piece_table["piece"].take(indices).fill_null(b"")), b""
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )
