"""Tests for dictionary encoding. All strings, including the invalid UTF-8 one, are synthetic."""

import pytest
from pyspark.sql import functions as F

from playmart.operators.short_texts import DictionaryEncoder
from tests.helpers import to_multiset, create_df

FREQUENT_TEXTS = ["", "0001", "Browser/1.0 (a long name)", "Zürich", "～", "\U0001f3b5"]
RARE_TEXTS = [
    None,
    " ",
    "0002",
    "0001\nx",
    "Browser",
    "Browser/1.0 (a long name) 2",
    "\U0001f3b6",
]


@pytest.fixture
def rows(spark):
    texts = [*FREQUENT_TEXTS, "two\nlines"] * 2000 + RARE_TEXTS
    invalid_utf8 = spark.range(2000).select(F.unhex(F.lit("41FFE2")).cast("string"))
    agents = create_df(spark, "agent string", [(text,) for text in texts]).union(
        invalid_utf8
    )
    return agents.withColumns(
        {"bytes": F.hex("agent"), "place": F.lit(None).cast("string")}
    )


def test_encoding_round_trips_and_shortens_frequent_strings(rows):
    encoder = DictionaryEncoder(rows, ["agent", "place"])
    decoded = encoder.restore(encoder.shorten(rows))
    assert to_multiset(decoded.select(F.hex("agent"), "place")) == to_multiset(
        rows.select("bytes", "place")
    )
    encoded = encoder.shorten(rows.filter(F.col("agent").isin(FREQUENT_TEXTS)))
    assert set(to_multiset(encoded.select(F.octet_length("agent")))) == {(4,)}


def test_encoding_preserves_equality_and_sort_order(rows):
    def collect_sorted_groups(df):
        groups = df.groupBy("agent").agg(F.collect_set("bytes")).orderBy("agent")
        return [members for _, members in groups.collect()]

    assert collect_sorted_groups(
        DictionaryEncoder(rows, ["agent"]).shorten(rows)
    ) == collect_sorted_groups(rows)
