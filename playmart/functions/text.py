"""Text normalization and blocking keys for fuzzy matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import as_column


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def normalize_nfc(text: Column | str) -> Column:
    """Normalize to Unicode NFC using Spark's bundled ICU library. ASCII text skips the call."""
    text = as_column(text)
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), composed).otherwise(text)


def normalize(text: Column | str) -> Column:
    """Normalize to NFC, lowercase, collapse Unicode whitespace to single spaces, and trim."""
    return F.trim(
        F.regexp_replace(F.lower(normalize_nfc(text)), r"\p{IsWhite_Space}+", " ")
    )


def one_edit_blocking_keys(text: Column | str, scope: Column | str) -> Column:
    """Return hashes of the text and of each of its single-character deletions.

    Two strings in the same ``scope`` with an edit distance of at most 1 always share a key, so an
    equi-join on the keys finds them without an all-pairs comparison.
    """
    text = as_column(text)

    def hash_deletion_variant(position: Column) -> Column:
        variant = F.concat(F.left(text, position), F.substr(text, position + 2))
        return F.xxhash64(scope, variant)

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.length(text)), hash_deletion_variant)
    )


def extract_platform(user_agent: Column | str) -> Column:
    """Extract the first item in a user agent's first parentheses, defaulting to ``unknown``."""
    platform = F.trim(F.regexp_extract(user_agent, r"\(([^;)]*)", 1))
    return F.coalesce(null_if_empty(platform), F.lit("unknown"))
