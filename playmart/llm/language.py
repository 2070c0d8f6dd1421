"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, which assigns each word a
likelihood. Each document is a mixture of languages, with proportions estimated by
expectation-maximisation (EM). Languages are selected greedily in descending order of proportion,
as long as each one improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import (
    PIECE_BYTES,
    map_texts,
    lengths_to_offsets,
    iter_text_chunks,
    word_pieces,
)
from playmart.llm.columns import column, to_utf8_bytes, with_struct_fields

UNDETERMINED = "und"
# The model uses one megabyte per language, so this limits the data collected and broadcast.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = 3
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight of the background n-gram distribution, pooled over all languages.
_SMOOTHING = 0.01
# Cap, in nats, on one word's evidence against a language. Limits the effect of names and loanwords.
_MAX_EVIDENCE = 8.0
# EM has converged for a document once no proportion changes by more than this.
_TOLERANCE = 1e-3

_RESULT_TYPE = (
    "struct<lang_pred: string, score: double, lang_shares: map<string, double>>"
)


class LanguageModel(NamedTuple):
    """Log-probabilities of hashed n-grams, with one row per entry in the sorted ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit a model from the per-language n-gram counts of all texts.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` distinct languages.
    """
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"), to_utf8_bytes(text_col)
    )
    labelled = labelled.toDF("lang", "text").filter(F.isnotnull("lang"))
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, counts in _count_ngrams(batches).items():
            ngrams = np.flatnonzero(counts)
            cells = languages.index(lang) << _HASH_BITS | ngrams
            yield pa.record_batch({"cell": cells, "n": counts[ngrams]})

    cells = (
        labelled.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**_HASH_BITS), np.float32)
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    has_ngrams = counts.any(axis=1)
    frequencies = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 2.0**-_HASH_BITS) / (len(frequencies) + 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * background
    return LanguageModel(
        [languages[i] for i in np.flatnonzero(has_ngrams)], np.log(smoothed)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_shares``, ``lang_pred`` and ``score``, computed over each full text.

    ``lang_shares`` is the proportion of words in each language. ``lang_pred`` is the language with
    the largest share, with ties broken by sort order. ``score`` is that share multiplied by the
    confidence that no unselected language fits better, so it is low for multilingual texts and for
    short, ambiguous ones.

    A text that is null or has no letters gets ``und``, score 0 and no shares, as does every text if
    the model has no languages. Each result depends only on the text, not on other rows.

    Args:
        penalty: the log-likelihood gain required to add another language, on top of half the
            logarithm of the word count.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def identify(texts: list[bytes]) -> pa.Array:
        return _identify_batch(texts, languages, broadcast_log_probs.value, penalty)

    chunk_bytes = PIECE_BYTES // max(4, len(languages) // 8)
    return with_struct_fields(
        docs, map_texts(to_utf8_bytes(text_col), identify, _RESULT_TYPE, chunk_bytes)
    )


class _NGrams:
    """Hashed character n-grams for a batch of texts, ending at each letter and word terminator."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        lowered = [text.decode(errors="replace").lower() + " " for text in texts]
        code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
        letter_lookup = np.bincount(code_points) > 0
        letter_lookup[letter_lookup] = [
            chr(cp).isalpha() for cp in np.flatnonzero(letter_lookup)
        ]
        is_letter = letter_lookup[code_points]
        is_word_end = np.roll(is_letter, 1) & ~is_letter
        text_starts = lengths_to_offsets(list(map(len, lowered)))[:-1]
        self.n_words = np.add.reduceat(is_word_end, text_starts, dtype=np.int64)

        symbols = (code_points * is_letter)[is_letter | is_word_end]
        is_word_start = np.roll(symbols == 0, 1)
        self.word_starts = np.flatnonzero(is_word_start)
        self.by_order = []
        context = np.zeros_like(symbols)
        for order in range(_NGRAM_ORDERS):
            hashes = (context + symbols + np.uint32(order << 24)) * _HASH_MULTIPLIER
            hashes = (hashes ^ hashes >> 15) * _HASH_MULTIPLIER
            self.by_order.append((hashes >> 32 - _HASH_BITS).astype(np.intp))
            context = np.roll(hashes, 1) * ~is_word_start

    def evidence(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood per language, relative to its most likely language."""
        summed = (
            sum(row[ngrams] for ngrams in self.by_order) for row in log_probabilities
        )
        by_word = (
            np.stack([np.add.reduceat(row, self.word_starts) for row in summed])
            / _NGRAM_ORDERS
        )
        return np.maximum(by_word - by_word.max(axis=0), -_MAX_EVIDENCE)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    counts = defaultdict(lambda: np.zeros(2**_HASH_BITS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            chunks = iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            for _, parts in chain.from_iterable(map(word_pieces, chunks)):
                for ngrams in _NGrams(parts).by_order:
                    counts[lang.as_py()] += np.bincount(ngrams, minlength=2**_HASH_BITS)
    return counts


class _LanguageMixtures:
    """Per-document mixture models over a likelihood matrix of shape (languages, words)."""

    def __init__(self, likelihoods: np.ndarray, n_words: np.ndarray) -> None:
        self.likelihoods = likelihoods
        self.n_words = n_words

    def only(self, doc_mask: np.ndarray) -> _LanguageMixtures:
        word_mask = np.repeat(doc_mask, self.n_words)
        return _LanguageMixtures(
            self.likelihoods.compress(word_mask, axis=1), self.n_words[doc_mask]
        )

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, lengths_to_offsets(self.n_words)[:-1], axis=-1, dtype=np.float64
        )

    def estimate(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM on each document's allowed languages; return proportions and log-likelihoods."""
        shares = allowed / allowed.sum(axis=0)
        loglik = np.zeros(len(self.n_words))
        remaining = self
        active = np.arange(len(self.n_words))
        while len(active):
            priors = np.repeat(
                shares[:, active].astype(np.float32), remaining.n_words, axis=1
            )
            joint = remaining.likelihoods * priors
            marginal = joint.sum(axis=0)
            updated = remaining.per_document(joint / marginal) / remaining.n_words
            unconverged = np.abs(updated - shares[:, active]).max(axis=0) > _TOLERANCE
            shares[:, active], loglik[active] = updated, remaining.per_document(
                np.log(marginal)
            )
            if not unconverged.all():
                remaining = remaining.only(unconverged)
                active = active[unconverged]
        return shares / shares.sum(axis=0), loglik

    def select(self, monolingual_loglik: np.ndarray, penalty: float) -> np.ndarray:
        """Greedily select each document's languages and return their proportions."""
        full_shares, max_loglik = self.estimate(np.ones_like(monolingual_loglik))
        ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
        shares = (ranks == 0).astype(float)
        best_loglik = (monolingual_loglik * (ranks == 0)).sum(axis=0)
        min_gain = penalty + np.log(self.n_words) / 2
        active = np.ones(len(best_loglik), bool)
        for n_languages in range(2, len(monolingual_loglik) + 1):
            # The full mixture is an upper bound on log-likelihood, so most documents stop early.
            active &= max_loglik - best_loglik > min_gain
            if not active.any():
                break
            candidate_shares, loglik = self.only(active).estimate(
                ranks[:, active] < n_languages
            )
            improved = loglik - best_loglik[active] > min_gain[active]
            active[active] = improved
            shares[:, active], best_loglik[active] = (
                candidate_shares[:, improved],
                loglik[improved],
            )
        return shares


def _identify_batch(
    texts: list[bytes],
    languages: list[str],
    log_probabilities: np.ndarray,
    penalty: float,
) -> pa.StructArray:
    n_words, evidence = np.zeros(len(texts), int), []
    for rows, parts in word_pieces(texts) if languages else ():
        ngrams = _NGrams(parts)
        np.add.at(n_words, rows, ngrams.n_words)
        evidence.append(ngrams.evidence(log_probabilities))
    has_words = n_words > 0
    shares = np.zeros((len(languages), len(texts)))
    scores = np.zeros(len(texts))
    predicted_idx = np.full(len(texts), len(languages))
    if has_words.any():
        word_loglik = np.concatenate(evidence, axis=1)
        mixtures = _LanguageMixtures(np.exp(word_loglik), n_words[has_words])
        monolingual_loglik = mixtures.per_document(word_loglik)
        shares[:, has_words] = selected = mixtures.select(monolingual_loglik, penalty)
        odds = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
        scores[has_words] = selected.max(axis=0) * (
            (odds * (selected > 0)).sum(axis=0) / odds.sum(axis=0)
        )
        predicted_idx[has_words] = selected.argmax(axis=0)

    labels = pa.array([*languages, UNDETERMINED])
    present = shares.T > 0
    offsets = pa.array(lengths_to_offsets(present.sum(axis=1)), pa.int32())
    lang_shares = pa.MapArray.from_arrays(
        offsets, labels.take(present.nonzero()[1]), shares.T[present]
    )
    fields = [labels.take(predicted_idx), pa.array(scores), lang_shares]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_shares"])
