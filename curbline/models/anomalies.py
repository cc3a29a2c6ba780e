"""Detect tickets whose values are individually plausible but anomalous in combination.

For each pair of related attributes, the observed count of a combination is compared with its
expected count under independence. Combinations far rarer than expected, such as a street-cleaning
code at midnight, get a high surprisal. A value is not anomalous just because it is rare.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log2,
    when,
)

from curbline.functions import clock
from curbline.functions.tickets import is_known_precinct
from curbline.operators.association import with_margins
from curbline.operators.counting import frequencies, count_by
from curbline.operators.reshape import union_by_name, with_columns_computed_once
from curbline.operators.skew import lookup_each
from curbline.session import run_concurrently
from curbline.sources.tables import read_table
from curbline.storage.scratch import materialize

_PAIRS = {
    "code_with_hour": ("code", "hour"),
    "code_with_place": ("code", "place"),
    "code_with_body": ("code", "body"),
    "place_with_issuer": ("place", "issuer"),
    "body_with_make": ("body", "make"),
}

# Added to the observed and expected counts so that one or two tickets cannot drive a score.
_SMOOTHING = 1

# Score precision. Each pair contributes under 63 bits, so at most about 300,000 distinct scores
# are ranked and broadcast, regardless of the number of tickets.
_DECIMALS = 3


def with_anomaly_scores(tickets: DataFrame) -> DataFrame:
    """Add ``score`` (total surprisal in bits) and ``reason`` (the highest-scoring pair)."""
    precinct_col = "violation_precinct"
    issuer_col = "issuer_precinct"
    features = with_columns_computed_once(
        tickets,
        code=col("violation_code"),
        hour=clock.hour("violation_time"),
        place=when(is_known_precinct(precinct_col), col(precinct_col)),
        issuer=when(is_known_precinct(issuer_col), col(issuer_col)),
        body=col("vehicle_body_type"),
        make=col("vehicle_make"),
    )
    surprisals = materialize(_compute_surprisal(features), "surprises")

    def build_pair_lookup(name: str) -> DataFrame:
        """Materialize each pair separately so free text in one can't block broadcasting others."""
        pair_scores = surprisals.where(col("pair") == name)
        return materialize(
            pair_scores.select(*_PAIRS[name], col("bits").alias(name)), name
        )

    lookup_tables = run_concurrently(tickets.sparkSession, build_pair_lookup, _PAIRS)
    features = lookup_each(features, zip(lookup_tables, _PAIRS.values(), strict=True))

    score = sum(coalesce(name, lit(0.0)) for name in _PAIRS)
    max_surprisal = greatest(*_PAIRS)
    reason = coalesce(*(when(col(name) == max_surprisal, name) for name in _PAIRS))
    return features.select(
        *tickets.columns,
        F.round(score, _DECIMALS).alias("score"),
        reason.alias("reason")
    )


def ticket_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickets by how anomalous their combination of code, time, precinct and vehicle is.

    Finds data entry errors that fixed rules miss. ``rnk`` is 1 for the most anomalous tickets, and
    tied scores share a rank. ``reason`` names the attribute pair to check first.
    """
    scored = materialize(
        with_anomaly_scores(read_table(spark, data_dir, "tickets")), "scored"
    )
    # Derive ranks from the score histogram to avoid sorting or shuffling the tickets.
    cumulative_count = F.sum("n").over(Window.orderBy(desc("score")))
    ranks = count_by(scored, "score").select(
        "score", (cumulative_count - col("n") + 1).alias("rnk")
    )
    return scored.join(broadcast(ranks), "score", "left").select(*scored.columns, "rnk")


def _compute_surprisal(df: DataFrame) -> DataFrame:
    """Return the rarer-than-expected combinations per ``pair``, with surprisal in ``bits``."""
    counts = frequencies(df, list(_PAIRS.values()))

    def get_pair_cells(name: str, left: str, right: str) -> DataFrame:
        key_cols = {"one": col(left).cast("string"), "other": col(right).cast("string")}
        return counts[left, right].dropna().withColumns({"pair": lit(name), **key_cols})

    cells = union_by_name(get_pair_cells(name, *pair) for name, pair in _PAIRS.items())
    bits = log2((col("expected") + _SMOOTHING) / (col("n") + _SMOOTHING))
    attributes = dict.fromkeys(
        attribute for pair in _PAIRS.values() for attribute in pair
    )
    return (
        with_margins(cells, "pair", "one", "other")
        .select("pair", *attributes, bits.alias("bits"))
        .where(col("bits") > 0)
    )
