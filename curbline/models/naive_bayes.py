"""Naive Bayes over categorical columns, trained in a single counting pass.

The model is a count table, so it needs no category indexing, handles nulls and unseen values, and
gives the same predictions regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    log,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from curbline.operators.counting import frequencies, total
from curbline.operators.reshape import union_by_name
from curbline.operators.skew import lookup, shuffle_partitions
from curbline.storage.scratch import materialize

# Added to the observed and expected counts to limit the influence of rare values and labels.
_SMOOTHING = 2


class NaiveBayes:
    """A classifier that predicts the column ``label`` from the columns ``features``."""

    def __init__(self, train_df: DataFrame, features: Sequence[str], label: str):
        self._features = list(features)
        labelled = train_df.select(*features, col(label).alias("label")).dropna(
            subset="label"
        )
        counts = frequencies(
            labelled, [("label",), *((name, "label") for name in features)]
        )
        self._priors = _priors(counts[("label",)])
        feature_counts = union_by_name(
            counts[name, "label"].select(_feature_key(name), "label", "n")
            for name in features
        )
        self._evidence = materialize(
            _evidence(feature_counts.dropna(), self._priors), "evidence"
        )

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the most likely label (smallest on a tie), or null if there was no training data.

        Each distinct feature combination is scored once and joined back to the input rows.
        """
        combinations = _repartition_for_parallelism(
            df.select(*self._features).distinct(), *self._features
        )
        for name in self._features:
            evidence = self._evidence.withColumnRenamed("gains", f"gains_{name}")
            combinations = combinations.withColumn("clue", _feature_key(name)).join(
                evidence, "clue", "left"
            )

        def score_label(prior: Column, i: Column) -> Column:
            log_ratios = (
                coalesce(col(f"gains_{name}")[i], lit(0.0)) for name in self._features
            )
            return sum(log_ratios, log(prior["share"]))

        best_index = array_position("scores", array_max("scores")).cast("int") - 1
        join_key = struct(*self._features).alias("case")
        predictions = (
            combinations.withColumn("priors", self._priors)
            .withColumn("scores", transform("priors", score_label))
            .select(join_key, get("priors", best_index)["label"].alias(prediction_col))
        )
        joined = lookup(
            df.select("*", join_key), materialize(predictions, "answers"), ["case"]
        )
        return joined.drop("case")


def _repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition explicitly so Spark does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def _feature_key(feature: str) -> Column:
    """Build a ``feature=value`` join key, which is null if the value is null."""
    return concat(lit(f"{feature}="), col(feature).cast("string")).alias("clue")


def _priors(label_counts: DataFrame) -> Column:
    """Return an array of all labels in ascending order, each with its prior probability."""

    def to_prior(entry: Column) -> Column:
        return struct(
            entry["label"].alias("label"), (entry["n"] / col("whole")).alias("share")
        )

    labels = array_sort(collect_list(struct("label", "n")))
    summary = label_counts.agg(labels.alias("labels"), total().alias("whole"))
    return summary.select(transform("labels", to_prior)).scalar()


def _evidence(feature_counts: DataFrame, priors: Column) -> DataFrame:
    """Compute ``gains`` per feature value: each label's log-likelihood ratio, in prior order."""

    def log_likelihood_ratio(prior: Column) -> Column:
        observed = coalesce(try_element_at("seen", prior["label"]), lit(0))
        return log((observed + _SMOOTHING) / (col("n") * prior["share"] + _SMOOTHING))

    counts_by_label = map_from_entries(collect_list(struct("label", "n")))
    return (
        _repartition_for_parallelism(feature_counts, "clue")
        .groupBy("clue")
        .agg(counts_by_label.alias("seen"), total().alias("n"))
        .withColumn("priors", priors)
        .select("clue", transform("priors", log_likelihood_ratio).alias("gains"))
    )
