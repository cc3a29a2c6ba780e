"""Sampling of labelled documents for classifier training."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    crc32,
    create_map,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from curbline.operators.skew import broadcast_if_few_rows
from curbline.sources.local import collect_small
from curbline.storage.scratch import materialize

# Approximate limit on the number of labels to sample and join to their documents.
MAX_LABELS = 100_000

# Buckets grow geometrically: each holds about 2% of the cumulative document count.
_BUCKETS_PER_DOUBLING = 32


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def join_sampled_labels(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Join documents to a deterministic sample of labelled ids, keeping the maximum label per id.

    Sampling before the join allows the labels to be broadcast, which avoids shuffling the text.
    """
    labels = labels.select("doc_id", label_col).dropna()
    is_sampled = pmod(xxhash64("doc_id"), lit(max(labels.count(), 1))) < max_labels
    sampled_labels = (
        labels.where(is_sampled)
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
    )
    joined = documents.drop(label_col).join(
        broadcast_if_few_rows(sampled_labels, 2 * max_labels), "doc_id"
    )
    return materialize(joined, "labelled")


def bounded_sample(labelled: DataFrame, max_bytes: int, stratum: Column) -> DataFrame:
    """Return a deterministic stratified sample of whole rows with up to ``max_bytes`` of ``text``.

    Each value of ``stratum`` gets an equal byte budget and keeps all its rows if they fit. Rows are
    hashed into buckets and only the bucket sizes are accumulated, which avoids sorting the rows. A
    stratum's first bucket, usually a single row, is included even if it exceeds the budget.
    """
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 1).cast("double") + 1
    bucket = floor(log2(row_hash) * _BUCKETS_PER_DOUBLING)
    stratum = stratum.cast("string")
    buckets = labelled.groupBy(stratum.alias("stratum"), bucket.alias("lot"))
    buckets = materialize(
        buckets.agg(F.sum(octet_length("text") + 1).alias("size")), "lots"
    )

    window = Window.partitionBy("stratum").orderBy("lot")
    stratum_budget = try_divide(
        lit(max_bytes), buckets.agg(count_distinct("stratum")).scalar()
    )
    is_selected = (F.sum("size").over(window) <= stratum_budget) | (
        row_number().over(window) == 1
    )
    selected_buckets = buckets.withColumn("fits", is_selected).where("fits")
    cutoffs = collect_small(selected_buckets.groupBy("stratum").agg(F.max("lot")))
    cutoff_by_stratum = create_map(*map(lit, chain.from_iterable(cutoffs))).cast(
        "map<string, bigint>"
    )
    return labelled.where(bucket <= cutoff_by_stratum[stratum])
