"""Detect benchmark contamination in training texts by streaming words through a suffix automaton.

Texts are normalised first: A to Z are lowercased, and non-alphanumeric ASCII characters separate
words. The corpus is never shuffled. A benchmark of any size is split into bounded-size chunks, and
each chunk's automaton is sent to the executors for one pass over the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playmart.llm.batches import ROW_BYTES, iter_tuples
from playmart.llm.columns import column, to_utf8_bytes, with_struct_fields
from playmart.llm.spans import SPANS_TYPE, covered, cut_spans, merge_spans
from playmart.llm.suffix_automaton import SuffixAutomaton
from playmart.scratch import materialize_and_release, materialize

_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
        "rest": pa.binary(),
        "rest_is_hit": pa.bool_(),
    }
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for counting a word sequence shared with a benchmark item as a match.

    Attributes:
        min_words: a shared sequence of at least this many words is a match.
        item_share: a shorter sequence also matches if it covers this fraction of its item.
        automaton_bytes: the maximum benchmark text size per automaton; a larger item gets its own.
            This bounds memory and determines the number of passes, but does not affect results.
    """

    min_words: int = 10
    item_share: float = 1.0
    automaton_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.item_share <= 1:
            raise ValueError(
                "min_words must be positive, and item_share above 0 and at most 1"
            )


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit`` (matched word count) and the matched ``item_ids``.

    ``item_ids`` is a sorted list of distinct string ids. Null or empty text has no words, and an
    item with no words matches nothing. An item with a null id can match but is not listed. Results
    depend only on the text, so duplicate rows get identical results.

    Args:
        benchmark: the ``item_id`` and ``text`` of each benchmark item; may be empty.
    """
    df = docs.select(F.struct("*").alias("row"), to_utf8_bytes(text_col).alias("text"))
    scanned, _ = _scan_for_overlaps(df, benchmark, thresholds)
    return with_struct_fields(
        scanned, F.col("found").dropFields("rest", "rest_is_hit"), given="row"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    max_overlap_ratio: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans matched by ``find_overlaps`` from each text, keeping the input columns.

    A row is dropped if its fraction of matched words exceeds ``max_overlap_ratio``, or if removing
    the spans creates a new match. Rows with no match, including null texts, are unchanged.
    """
    df = docs.select(F.struct("*").alias("row"), to_utf8_bytes(text_col).alias("text"))
    scanned, n_passes = _scan_for_overlaps(df, benchmark, thresholds)
    overlap = F.col("found")
    should_keep = (
        overlap["n_hit"] <= max_overlap_ratio * overlap["n_words"]
    ) & ~overlap["rest_is_hit"]
    cleaned = scanned.where(should_keep).select("row", "found.rest")
    if n_passes > 1:
        # Rescan, because the cleaned texts have only been checked against the last automaton.
        rescanned, _ = _scan_for_overlaps(
            materialize(cleaned).withColumn("text", to_utf8_bytes("rest")),
            benchmark,
            thresholds,
        )
        cleaned = rescanned.where(overlap["n_hit"] == 0)

    [resolved_text_col] = docs.select(column(text_col)).columns
    output_cols = {name: F.col("row")[name] for name in docs.columns}
    output_cols[resolved_text_col] = F.coalesce(
        F.col("rest").cast("string"), output_cols[resolved_text_col]
    )
    return cleaned.select(*(col.alias(name) for name, col in output_cols.items()))


def _build_automata(
    benchmark: DataFrame, thresholds: OverlapThresholds
) -> Iterator[SuffixAutomaton]:
    """Lazily yield one automaton per consecutive benchmark chunk, and always at least one."""
    items = []
    remaining_bytes = thresholds.automaton_bytes
    items_df = benchmark.select(F.col("item_id").cast("string"), to_utf8_bytes("text"))
    for item_id, text in items_df.toLocalIterator():
        if items and len(text) > remaining_bytes:
            yield SuffixAutomaton(items)
            items = []
            remaining_bytes = thresholds.automaton_bytes
        words = normalised_words(bytes(text))
        window_size = min(
            thresholds.min_words, math.ceil(thresholds.item_share * len(words))
        )
        items.append((item_id, words, window_size))
        remaining_bytes -= len(text) + ROW_BYTES
    yield SuffixAutomaton(items)


def _scan_for_overlaps(
    df: DataFrame, benchmark: DataFrame, thresholds: OverlapThresholds
) -> tuple[DataFrame, int]:
    """Return ``df`` with the overlaps of each binary ``text`` in ``found``, and the pass count.

    ``found.rest`` is null if nothing matched.
    """
    materialized = df
    df = df.withColumn("found", F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE)))
    for n_passes, automaton in enumerate(_build_automata(benchmark, thresholds), 1):
        if n_passes > 1:
            df = materialized = materialize_and_release(materialized, df)
        df = df.withColumn("found", _search_automaton(automaton))
    return df, n_passes


def _search_automaton(automaton: SuffixAutomaton) -> Column:
    def search_text(
        text: bytes, previous_spans: list | None, previous_item_ids: list | None
    ) -> tuple:
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        spans = [tuple(span.values()) for span in previous_spans or ()]
        items_by_window = {}
        for stop, window in automaton.occurrences(words):
            spans.append((stop - window.n_words, stop))
            items_by_window[window.number] = window.items
        spans = merge_spans(spans)
        item_ids = set(previous_item_ids or ()).union(*items_by_window.values())
        cleaned_text = cut_spans(text, spans, normalised) if spans else None
        has_new_match = bool(cleaned_text) and any(
            automaton.occurrences(normalised_words(cleaned_text))
        )
        return (
            len(words),
            covered(spans),
            spans,
            sorted(item_ids - {None}),
            cleaned_text,
            has_new_match,
        )

    def search_batch(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts, spans, item_ids], ["texts", "spans", "items"])
        return pa.array(
            [search_text(*row) for row in iter_tuples([batch])], _OVERLAP_TYPE
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    search_udf = F.arrow_udf(
        search_batch, from_arrow_type(_OVERLAP_TYPE)
    ).asNondeterministic()
    return search_udf("text", "found.hit_spans", "found.item_ids")
