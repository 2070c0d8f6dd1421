"""Dictionary encoding for frequent strings, such as user agents, to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dictionary is built from a sample. Sampling affects only the encoded size, never the results.
DICTIONARY_SAMPLE_FRACTION = 0.01
MAX_DICTIONARY_SIZE = 2000
_MAX_ENTRY_BYTES = 500
_CODE_WIDTH = len(str(MAX_DICTIONARY_SIZE))
_SEPARATOR = "\n"


class DictionaryEncoder:
    """Lossless encoder for string columns, fitted to the most frequent values in ``reference_df``.

    Parquet stores a repeated string once, but shuffles and sorts carry it in every row. A frequent
    string is encoded as its rank in the sorted dictionary. Any other string is kept in full,
    prefixed with the rank of the preceding entry. This preserves equality and sort order.
    """

    def __init__(self, reference_df: DataFrame, names: Sequence[str]) -> None:
        text, count = F.col("text"), F.col("count")
        sample_df = (
            reference_df.select(*names)
            .sample(DICTIONARY_SAMPLE_FRACTION, seed=1)
            .unpivot([], None, "name", "text")
        )
        is_valid_entry = F.is_valid_utf8(text) & ~text.contains(_SEPARATOR)
        candidates_df = sample_df.filter(
            is_valid_entry & (F.octet_length(text) <= _MAX_ENTRY_BYTES)
        )
        frequent_df = candidates_df.groupBy("name", "text").count().filter(count > 1)
        self._frequent: dict[str, list[str]] = {}
        for name, value, _ in sorted(
            frequent_df.orderBy(count.desc()).take(MAX_DICTIONARY_SIZE)
        ):
            self._frequent.setdefault(name, []).append(value)

    def shorten(self, df: DataFrame) -> DataFrame:
        """Dictionary-encode the fitted columns of ``df``, preserving nulls."""
        return self._converted(df, _encode_string)

    def restore(self, df: DataFrame) -> DataFrame:
        """Decode the columns encoded by ``shorten``."""
        return self._converted(df, _decode_string)

    def _converted(
        self, df: DataFrame, convert: Callable[[Column, list[str]], Column]
    ) -> DataFrame:
        converted_cols = {
            name: convert(F.col(name), texts) for name, texts in self._frequent.items()
        }
        return df.withColumns(converted_cols) if converted_cols else df


def _encode_string(text: Column, frequent: list[str]) -> Column:
    dictionary = _string_array_literal(frequent)
    steps = F.lit([2**bit for bit in reversed(range(len(frequent).bit_length()))])

    def binary_search_step(rank: Column, step: Column) -> Column:
        return F.when(
            F.get(dictionary, rank + step - 1) <= text, rank + step
        ).otherwise(rank)

    def format_code(rank: Column) -> Column:
        code = F.lpad(rank.cast("string"), _CODE_WIDTH, "0")
        prefixed_value = F.concat(code, F.lit(_SEPARATOR), text)
        return F.when(F.get(dictionary, rank - 1) == text, code).otherwise(
            prefixed_value
        )

    return F.aggregate(steps, F.lit(0), binary_search_step, format_code)


def _decode_string(short: Column, frequent: list[str]) -> Column:
    dictionary_value = F.get(_string_array_literal(frequent), short.try_cast("int") - 1)
    inline_value = F.substr(short.cast("binary"), F.lit(_CODE_WIDTH + 2)).cast("string")
    return F.when(F.octet_length(short) == _CODE_WIDTH, dictionary_value).otherwise(
        inline_value
    )


def _string_array_literal(texts: list[str]) -> Column:
    """Build an array literal by splitting a single string, avoiding a JVM call per element."""
    return F.split(F.lit(_SEPARATOR.join(texts)), _SEPARATOR)
