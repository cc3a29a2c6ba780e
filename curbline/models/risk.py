"""Estimate the probability that a ticketed vehicle is ticketed again within six months.

A logistic regression is trained on a window six months earlier, where outcomes are known: features
cover the twelve months to 30 June and labels mark repeat tickets by 31 December. It is then applied
to the twelve months to 31 December, so no data after year end leaks into the scores.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    floor,
    log,
    struct,
    when,
)

from curbline.functions.dates import Period, calendar_year, day, fiscal_year
from curbline.functions.tickets import has_vehicle, known_state
from curbline.operators.counting import count_by
from curbline.schema import REPORT_YEAR, VEHICLE_KEY
from curbline.sources.local import inline_table
from curbline.sources.tables import read_table
from curbline.storage.scratch import materialize


def repeat_offence_risk(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Score how likely each of the year's vehicles is to be ticketed again by the next 30 June.

    ``ticketed_again`` is the actual outcome, for evaluating the scores.
    """
    train_history = fiscal_year(year)
    train_outcome = Period(date(year, 7, 1), date(year, 12, 31))
    test_history = calendar_year(year)
    test_outcome = Period(date(year + 1, 1, 1), date(year + 1, 6, 30))
    in_date_range = Period(train_history.first, test_outcome.last).contains(
        "issue_date"
    )
    vehicles = materialize(
        read_table(spark, data_dir, "tickets")
        .where(has_vehicle() & in_date_range)
        .groupBy(*VEHICLE_KEY)
        .agg(
            _aggregate_vehicle_history(train_history, train_outcome).alias("then"),
            _aggregate_vehicle_history(test_history, test_outcome).alias("now"),
        ),
        "vehicle_records",
    )
    train_df = vehicles.select("then.*").where(col("n") > 0)
    test_df = vehicles.select(*VEHICLE_KEY, "now.*").where(col("n") > 0)

    intercept, *coefs = _fit(train_df)
    log_odds = sum(
        (x * coef for x, coef in zip(_features(), coefs, strict=True)), intercept
    )
    return test_df.select(
        *VEHICLE_KEY, "n", "ticketed_again", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def _aggregate_vehicle_history(history: Period, outcome: Period) -> Column:
    """Aggregate a vehicle's tickets into features over ``history`` and a label over ``outcome``."""
    in_history = history.contains("issue_date")
    recency_days = datediff(
        day(history.last), F.max(when(in_history, col("issue_date")))
    )
    return struct(
        count_if(in_history).alias("n"),
        floor(recency_days / 30).alias("quiet_months"),
        known_state().alias("known_state"),
        bool_or(outcome.contains("issue_date")).alias("ticketed_again"),
    )


def _features() -> list[Column]:
    return [
        log("n"),
        col("quiet_months").cast("double"),
        col("known_state").cast("double"),
    ]


def _fit(records: DataFrame) -> list[float]:
    """Fit the intercept and coefficients, collapsing identical records into one weighted row."""
    weighted = count_by(records, struct(*records.columns).alias("record"))
    weighted = weighted.select("record.*", col("n").cast("double").alias("weight"))
    # A grid of low-weight pseudo-observations keeps the fit finite on sparse or homogeneous data.
    pseudo_rows = [
        (n, recency_months, has_known_state, ticketed_again, 0.05)
        for n in (1, 4)
        for recency_months in (0, 11)
        for has_known_state in (False, True)
        for ticketed_again in (False, True)
    ]
    train_df = weighted.union(
        inline_table(records.sparkSession, pseudo_rows, weighted.schema)
    ).select(
        array(*_features()).alias("inputs"),
        col("ticketed_again").cast("double").alias("label"),
        "weight",
    )
    # Only a few thousand rows at any scale. Sort them in one partition for a reproducible fit.
    train_df = materialize(
        train_df.repartition(1).sortWithinPartitions("inputs", "label"), "cells"
    )
    regression = LogisticRegression(family="binomial", weightCol="weight")
    model = regression.fit(train_df.withColumn("features", array_to_vector("inputs")))
    return [model.intercept, *model.coefficients.toArray().tolist()]
