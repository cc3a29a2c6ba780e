"""Predict a ticket's violation code and precinct, training only on earlier tickets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from curbline.functions import clock
from curbline.functions.dates import day
from curbline.functions.tickets import has_code, is_known_precinct, season
from curbline.models.naive_bayes import NaiveBayes
from curbline.operators.counting import commonest, frequencies, count_by
from curbline.operators.reshape import union_by_name
from curbline.operators.skew import lookup_each
from curbline.schema import REPORT_YEAR
from curbline.sources.tables import read_table
from curbline.storage.scratch import materialize

TRAIN_BEFORE = date(REPORT_YEAR + 1, 1, 1)

_CODE_FEATURES = ("hour", "violation_precinct", "vehicle_body_type", "season")


def violation_code_model(
    spark: SparkSession, data_dir: str, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train and test a violation code classifier on hour, precinct, body type and season.

    Returns the tickets issued on or after ``train_before``, with actual and predicted codes.
    """
    tickets = read_table(spark, data_dir, "tickets").where(has_code())
    tickets = tickets.select("*", clock.hour("violation_time").alias("hour"), season())
    is_train = col("issue_date") < day(train_before)
    model = NaiveBayes(tickets.where(is_train), _CODE_FEATURES, "violation_code")
    predictions = model.predict(tickets.where(~is_train), "predicted_code")
    return predictions.select(
        "summons_number", "issue_date", "violation_code", "predicted_code"
    )


def with_predicted_precinct(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_precinct`` using the best predictor available for each ticket.

    Uses the most frequent violation precinct for the ticket's issuing precinct, falling back to
    that for its plate, then for its violation code, and finally the most frequent overall.
    """
    target = "violation_precinct"
    issuer = "issuer_precinct"
    code = "violation_code"
    counts = frequencies(train_df, [(issuer, target), (code, target), (target,)])

    def build_mode_lookup(
        key: str, key_counts: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        return key_counts.groupBy(key).agg(commonest(target).alias(f"by_{key}")), [key]

    issuer_counts = counts[issuer, target].where(is_known_precinct(issuer))
    by_issuer = materialize(
        lookup_each(df, [build_mode_lookup(issuer, issuer_counts)]), "by_issuer"
    )
    has_issuer_match = isnotnull(f"by_{issuer}")
    # The plate lookup grows with the ticket count, so join only the few unmatched rows to it.
    plate_counts = count_by(train_df, "plate_id", target)
    fallback_df = lookup_each(
        by_issuer.where(~has_issuer_match),
        [
            build_mode_lookup(code, counts[code, target]),
            build_mode_lookup("plate_id", plate_counts),
        ],
    )

    global_mode = counts[(target,)].agg(commonest(target)).scalar()
    prediction = coalesce(f"by_{issuer}", "by_plate_id", f"by_{code}", global_mode)
    combined_df = union_by_name([by_issuer.where(has_issuer_match), fallback_df])
    return combined_df.select(*df.columns, prediction.alias("predicted_precinct"))


def precinct_imputation_model(
    spark: SparkSession, data_dir: str, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Impute missing or invalid violation precincts, and predict known ones for evaluation.

    Returns every ticket outside the training set. Later tickets with a known precinct serve as a
    holdout set for measuring accuracy.
    """
    tickets = read_table(spark, data_dir, "tickets")
    is_train = is_known_precinct("violation_precinct") & (
        col("issue_date") < day(train_before)
    )
    inference_df = tickets.where(~coalesce(is_train, lit(False))).select(
        "summons_number",
        "plate_id",
        "violation_code",
        "issuer_precinct",
        "violation_precinct",
    )
    return with_predicted_precinct(inference_df, tickets.where(is_train)).select(
        "summons_number", "issuer_precinct", "violation_precinct", "predicted_precinct"
    )
