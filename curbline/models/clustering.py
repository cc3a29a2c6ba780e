"""Cluster precincts by their distribution of violation codes."""

from itertools import batched

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from curbline.functions.tickets import has_code, is_known_precinct
from curbline.operators.counting import count_by, total
from curbline.schema import REPORT_YEAR
from curbline.session import run_concurrently
from curbline.sources.tables import read_table, read_year
from curbline.storage.scratch import materialize

# Keep the lowest-cost fit from a batch of seeds. Try more only if every fit has an empty cluster.
_STARTS_COMPARED = 4
_MAX_STARTS = 48
_MAX_ITERATIONS = 500


def build_code_profiles(counts: DataFrame) -> DataFrame:
    """Aggregate counts by precinct and code into each precinct's ``n`` and per-code ``shares``."""
    all_codes = counts.agg(array_sort(collect_set("violation_code"))).scalar()
    counts_by_code = map_from_entries(collect_list(struct("violation_code", "n")))
    shares = transform(
        "codes",
        lambda code: coalesce(try_element_at("of_code", code), lit(0)) / col("n"),
    )
    return (
        counts.groupBy("precinct")
        .agg(total().alias("n"), counts_by_code.alias("of_code"))
        .withColumn("codes", all_codes)
        .select("precinct", "n", shares.alias("shares"))
    )


def assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add ``cluster``: ``k`` non-empty k-means clusters, or one per distinct profile if fewer."""
    if profiles.select("shares").distinct().count() <= k:
        return profiles.withColumn(
            "cluster", F.min("precinct").over(Window.partitionBy("shares"))
        )
    features = profiles.withColumn("features", array_to_vector("shares"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed, tol=1e-12, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
        )
        return kmeans.fit(features)

    for seeds in batched(range(_MAX_STARTS), _STARTS_COMPARED):
        models = run_concurrently(profiles.sparkSession, fit, seeds)
        valid_models = [model for model in models if all(model.summary.clusterSizes)]
        if valid_models:
            best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
            return best_model.transform(features).drop("features")
    raise RuntimeError(f"No start of k-means gave {k} non-empty clusters")


def precinct_profile_clusters(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 5
) -> DataFrame:
    """Cluster precincts by their distribution of violation codes.

    ``cluster_id`` is the lowest precinct number in the cluster. ``distance`` measures how atypical
    a precinct is: the Euclidean distance from its code shares to the cluster centroid.
    """
    tickets = read_year(spark, data_dir, year).where(has_code())
    known_precincts = read_table(spark, data_dir, "precincts").where(
        is_known_precinct("precinct")
    )
    counts = count_by(
        tickets, col("violation_precinct").alias("precinct"), "violation_code"
    )
    counts = materialize(
        counts.join(known_precincts, "precinct", "semi"), "precinct_codes"
    )
    # One row per known precinct, sorted so that the random initialization is reproducible.
    sorted_profiles = (
        build_code_profiles(counts).repartition(1).sortWithinPartitions("precinct")
    )
    profiles = materialize(sorted_profiles, "profiles")

    shares = assign_clusters(profiles, k).select(
        "*", posexplode("shares").alias("code", "share")
    )
    cluster_window = Window.partitionBy("cluster", "code")
    return (
        shares.withColumns(
            {
                "cluster_id": F.min("precinct").over(cluster_window),
                "deviation": col("share") - avg("share").over(cluster_window),
            }
        )
        .groupBy("precinct", "n", "cluster_id")
        .agg(F.round(sqrt(F.sum(F.pow("deviation", 2))), 12).alias("distance"))
    )
