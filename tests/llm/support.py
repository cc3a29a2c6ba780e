"""Helpers for building small test corpora. All text that these tests build is synthetic."""

import random

from pyspark.sql.functions import lit

from curbline.sources.local import inline_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  words\n",
    "12345 ?! …",
    "nul\0byte and\u00a0no-break\u2003space",
    "İstanbul ÉCOLE Straße 日本語のテキスト 🚗🚙",
]


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark, texts):
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return inline_table(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns({name: lit("theirs") for name in column_names})
