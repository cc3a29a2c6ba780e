"""Fuzzy matching of strings at edit distance 1, without pairwise comparisons.

Wildcard patterns such as ``F?RD`` serve as blocking keys. Distinct strings are one edit apart if
and only if they share a pattern, and a block holds at most one string per alphabet character.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    octet_length,
    overlay,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from curbline.operators.skew import lookup
from curbline.storage.scratch import materialize

_DIGEST_LENGTH = 64
_PATTERN = ["around", "wildcard_at"]


def find_substitution_edges(
    df: DataFrame, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return edges ``(a, b)`` between the ``id`` values of rows that are one substitution apart.

    Only rows that match on ``group_cols`` are linked. Each is linked to the smallest ``id`` with
    the same pattern, which gives the same connected components as linking every pair.
    """
    patterns = _expand_wildcard_patterns(
        df.where(col(text_col) != ""), text_col, widths=[1]
    )
    blocking_keys = [*_PATTERN, *group_cols]
    # The leading hash lets the sort resolve nearly every comparison on a single integer.
    min_id = F.min("id").over(
        Window.partitionBy(xxhash64(*blocking_keys), *blocking_keys)
    )
    return patterns.select(col("id").alias("a"), min_id.alias("b")).where(
        col("a") != col("b")
    )


def with_most_frequent_neighbor(
    counts: DataFrame, text_col: str, min_ratio: int
) -> DataFrame:
    """Add ``neighbor``, the most frequent string at edit distance 1.

    An edit inserts, deletes or substitutes one character. The neighbor must be at least
    ``min_ratio`` times as frequent, and is null if none qualifies. Ties go to the smallest string.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be greater than 1")
    derived_cols = [
        length(text_col).alias("length"),
        _hash_if_long(col(text_col)).alias("id"),
    ]
    counts = materialize(counts.select(text_col, "n", *derived_cols), "spellings")

    # One edit changes the length by at most one, which cheaply prunes most long strings.
    count_bounds = (
        counts.select(explode(sequence(col("length") - 1, col("length") + 1)), "n")
        .groupBy(col("col").alias("length"))
        .agg(F.min("n").alias("rarest"), F.max("n").alias("commonest"))
    )
    candidates = lookup(counts, count_bounds, ["length"], "inner")
    rare = candidates.where(col("n") * min_ratio <= col("commonest"))
    frequent = candidates.where(col("n") >= col("rarest") * min_ratio)

    sort_key = struct((-col("n")).alias("minus_n"), text_col)
    best_per_pattern = (
        _expand_wildcard_patterns(frequent, text_col, widths=[0, 1])
        .groupBy(*_PATTERN)
        .agg(F.min(sort_key).alias("best"))
    )
    # Force a sort-merge join: Spark's size estimate ignores the pattern fan-out and may broadcast.
    matches = (
        _expand_wildcard_patterns(rare, text_col, widths=[0, 1])
        .join(best_per_pattern.hint("merge"), _PATTERN)
        .where(-col("best.minus_n") >= col("n") * min_ratio)
        .groupBy("id")
        .agg(F.min("best")[text_col].alias("neighbor"))
    )
    return counts.join(matches, "id", "left").select(text_col, "n", "neighbor")


def _expand_wildcard_patterns(
    df: DataFrame, text_col: str, widths: list[int]
) -> DataFrame:
    """Explode each string into one row per wildcard position and ``width`` in characters."""
    last_start = length(text_col) + 1 - col("width")
    return (
        df.withColumn("width", explode(lit(widths)))
        .where(last_start >= 1)
        .withColumn("wildcard_at", explode(sequence(lit(1), last_start)))
        .withColumn("around", overlay(text_col, lit(""), "wildcard_at", "width"))
        .withColumn("around", _hash_if_long(col("around")))
    )


def _hash_if_long(text: Column) -> Column:
    """Replace long strings with their SHA-256 digest to bound key size."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
