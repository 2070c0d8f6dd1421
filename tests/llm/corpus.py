"""Small test corpora. All texts are synthetic."""

import random

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with operators' internal or output columns, or that require escaping.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "found",
    "result",
    "given",
    "node",
    "c0",
    "part",
    "a.b",
    "x`y",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two  WORDS\n",
    "don't you'll I'M 'tis x.'s 12,5% a1b2",
    "no break   here   \x85 \x1c\x1f end᠎ .",
    "naïve é İß \U0001f3b5\U0001f469‍\U0001f52c 日本語。",
    "before <|endoftext|> after<|endoftext|>x  <|endoftext|><|endof",
    "new\U00011f04letter aࡰ. \U000e0fff!",
    "\x00nul\x00 �﻿",
]


def words(count, seed, vocab_size=50_000):
    """Generate ``count`` random words. Long n-grams are effectively unique to each seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(count, seed, vocab_size=50_000):
    return " ".join(words(count, seed, vocab_size))


def documents(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts with sequential IDs added."""
    pairs = texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts))
    return create_df(spark, DOCS_SCHEMA, pairs)


def add_conflicting_columns(df, *extra_names):
    """Add a column for each conflicting name, using the name as its value."""
    names = [*CONFLICTING_COLUMNS, *extra_names]
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name.replace('`', '``')}`" for name in names)
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = []
    for node in nodes:
        adjacent = [
            comp for comp in components if any(has_edge(node, other) for other in comp)
        ]
        components = [comp for comp in components if comp not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return {node: min(comp) for comp in components for node in comp}
