"""Approximate analytics for very large exports, using bounded-size sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from curbline.functions import clock
from curbline.functions.tickets import (
    has_code,
    has_vehicle,
    issue_month,
    is_known_precinct,
)
from curbline.operators import sketches
from curbline.operators.counting import count_by_derived, quantiles, total
from curbline.operators.sampling import stratified_sample
from curbline.schema import REPORT_YEAR, VEHICLE_KEY
from curbline.sources.tables import read_table, read_year
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import scratch_path

# Sentinel ``issue_month`` value for the full-year rollup.
WHOLE_YEAR = 0


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality with about 1% error, in one pass without sorting."""
    return sketches.approx_cardinality(read_table(spark, data_dir, "tickets"))


def approx_heavy_plates(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find plates on at least ``1 / one_in`` of all tickets, without counting every plate."""
    return sketches.heavy_hitters(
        read_table(spark, data_dir, "tickets"), "plate_id", one_in
    )


def write_vehicle_sketches(tickets: DataFrame, output: str) -> DataFrame:
    """Write an HLL sketch (at most 16 KB) of one year's vehicles for each precinct and month."""
    vehicle_sketches = (
        tickets.where(has_vehicle() & is_known_precinct("violation_precinct"))
        .groupBy("violation_precinct", issue_month())
        .agg(
            count("*").alias("n"),
            sketches.distinct_summary(*VEHICLE_KEY).alias("vehicles"),
        )
    )
    with CommitLog(tickets.sparkSession, output).snapshot() as commit:
        stored = commit.write("vehicles", vehicle_sketches)
    return stored


def estimate_vehicles_from_sketches(vehicle_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly distinct vehicles per precinct using only the stored sketches."""
    return (
        vehicle_sketches.withColumn(
            "issue_month", explode(array("issue_month", lit(WHOLE_YEAR)))
        )
        .groupBy("violation_precinct", "issue_month")
        .agg(
            total().alias("n"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("n_vehicles"),
        )
    )


def approx_vehicles_per_precinct(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Estimate the distinct vehicles per precinct and month; month 0 is the full-year rollup."""
    output = output or scratch_path(spark, "vehicle_summaries")
    vehicle_sketches = write_vehicle_sketches(
        read_year(spark, data_dir, year), f"{output}/{year}"
    )
    return estimate_vehicles_from_sketches(vehicle_sketches)


def approx_time_quantiles(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the p10, p50 and p90 violation times per code, in minutes after midnight.

    A day has only 1,440 minutes, so a histogram is as compact as a sketch and gives exact results.
    """
    tickets = read_year(spark, data_dir, year).where(has_code())
    minute = clock.minute_of_day("violation_time")
    histogram = count_by_derived(
        tickets, "violation_time", "violation_code", minute=minute
    )
    levels = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return quantiles(
        histogram.dropna(), "violation_code", "minute", levels, total().alias("n")
    )


def stratified_ticket_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible weighted sample for the year, stratified by code to cover rare codes."""
    return stratified_sample(
        read_year(spark, data_dir, year), "violation_code", one_in, seed
    )
