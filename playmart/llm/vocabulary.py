"""A byte-level BPE tokenizer, applied to words so that a repeated word is encoded only once."""

from __future__ import annotations

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.batches import to_list_array, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# White space and the letters after it, or else all up to the next white space. The tokenizer cuts
# at each of these places too, so the words' ids are the text's ids. Letters that run into a
# character which this Java does not know yet are left for the tokenizer to cut.
_WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?!\p{Cn})|\S++)|\s++"

# The bytes that byte-level vocabularies spell as themselves. The others follow from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# What an encoder may remember before it starts afresh: about a million words and their ids.
_MEMORY_BYTES = 32 * 2**20
_WORDS_PER_CALL = 16_384
_WORDS_PER_TEXT = 64


def default_tokenizer() -> str:
    """The path of the standard vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def split_words(text: Column) -> Column:
    """The words that make up a text, each with the white space before it. Null has none."""
    return F.regexp_extract_all(
        F.coalesce(text.cast("string"), F.lit("")), F.lit(_WORD_PATTERN), 0
    )


class Vocabulary:
    """A file of the tokenizers library. It is read once and travels with the tasks.

    Raises:
        ValueError: if the tokenizer would not give a word the same ids in every context.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or default_tokenizer()
        self.definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(self.definition)
        if not _supports_per_word_encoding(settings):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer that leaves text unchanged"
            )
        tokens = self._tokens()
        self.largest_id = max(tokens)
        self.id_type = np.dtype("<u2" if self.largest_id < 2**16 else "<u4")
        # A learned token has a character for each byte that it covers; an added one is plain text.
        self._bytes_covered = np.zeros(self.largest_id + 1, np.int32)
        self._bytes_covered[list(tokens)] = list(map(len, tokens.values()))
        for token in settings["added_tokens"]:
            self._bytes_covered[token["id"]] = len(token["content"].encode())

    def part_ids(self, ids: np.ndarray, word_bytes: np.ndarray) -> pa.ListArray:
        """The ``ids`` of some consecutive words of the given sizes, as a list for each word."""
        offsets = np.searchsorted(
            lengths_to_offsets(self._bytes_covered[ids]), lengths_to_offsets(word_bytes)
        )
        return to_list_array(np.diff(offsets), ids)

    def piece_table(self) -> pa.RecordBatch:
        """Each ``id`` with the bytes of the ``piece`` that it stands for."""
        others = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_of = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        byte_of |= {chr(0x100 + place): byte for place, byte in enumerate(others)}

        def piece(token: str) -> bytes:
            spelt = [byte_of.get(character) for character in token]
            return token.encode() if None in spelt else bytes(spelt)

        ids, tokens = zip(*self._tokens().items())
        return pa.record_batch(
            {"id": pa.array(ids, pa.int32()), "piece": list(map(piece, tokens))}
        )

    def _tokens(self) -> dict[int, str]:
        settings = json.loads(self.definition)
        learned = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        return learned | {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }


def _supports_per_word_encoding(settings: dict) -> bool:
    def stays_whole(token: dict) -> bool:
        text = token["content"]
        sees_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (sees_context or text[0].isalpha() or any(map(str.isspace, text)))

    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and all(map(stays_whole, settings["added_tokens"]))
    )


class WordEncoder:
    """A task's table of the words that it has met, with their ids from the tokenizers library."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # A task has one core; the library would start a thread for each of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._vocabulary = vocabulary
        self._forget()

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word."""
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # Numbered after the known words, each of those keeps its number and new ones follow.
        n_known = len(self._words)
        numbered = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = numbered.dictionary
        starts = range(n_known, len(self._words), _WORDS_PER_CALL)
        learned = (
            self._tokenize(self._words.slice(start, _WORDS_PER_CALL))
            for start in starts
        )
        self._ids = pa.concat_arrays([self._ids, *learned])
        return self._ids.take(numbered.indices[n_known:])

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = to_list_array([], np.empty(0, self._vocabulary.id_type))

    def _tokenize(self, words: pa.StringArray) -> pa.ListArray:
        """Each text has a fixed cost, so words go in runs where their spaces keep them apart."""
        listed = words.to_numpy(zero_copy_only=False)
        is_spaced = np.array(
            [word[:1] == " " and not word.isspace() for word in listed]
        )
        texts = [
            *listed[~is_spaced],
            *map("".join, batched(listed[is_spaced], _WORDS_PER_TEXT)),
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(e.ids for e in encodings), self._vocabulary.id_type
        )

        order = np.argsort(is_spaced, kind="stable")
        by_word = self._vocabulary.part_ids(
            ids, pc.binary_length(words).to_numpy()[order]
        )
        return by_word.take(np.argsort(order))


def group_token_ids_by_text(by_word: pa.ListArray, n_words: np.ndarray) -> pa.ListArray:
    """The ids of texts of ``n_words`` words each, from those of their consecutive words."""
    return pa.ListArray.from_arrays(
        by_word.offsets.take(lengths_to_offsets(n_words)), by_word.values
    )
