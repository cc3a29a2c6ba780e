"""Forecast daily ticket volume per precinct several weeks ahead.

A forecast is the product of the precinct's recent weekly volume, the citywide weekday share and a
seasonal factor comparing the same weeks last year with the weeks before them. Individual precincts
are too noisy to estimate their own seasonality. A day with no tickets is treated as a gap in the
export: it is excluded from the seasonal factor, which is damped as more days are missing. Every
factor is derived from integer counts, so results are exactly reproducible.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    get,
    least,
    lit,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from curbline.functions.dates import Period
from curbline.operators.counting import total
from curbline.plans.precincts import daily_counts, fill_missing_days
from curbline.sources.tables import read_table
from curbline.storage.scratch import materialize

FORECAST_FROM = date(2018, 6, 3)

_RECENT_WEEKS = 8
_WEEKS_PER_YEAR = 52

# Uniform pseudocounts that smooth the weekday and seasonal factors when history is sparse.
_TICKETS_PER_WEEKDAY = 5
_TICKETS_PER_WEEK = 35


def forecast_volume(
    tickets: DataFrame, precincts: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Return daily actuals and forecasts per listed precinct, trained on data before ``start``."""
    if not 1 <= weeks <= _WEEKS_PER_YEAR:
        raise ValueError(f"weeks must be from 1 to {_WEEKS_PER_YEAR}")

    def get_period(week_offset: int, n_weeks: int) -> Period:
        first_day = start + timedelta(weeks=week_offset)
        return Period(first_day, first_day + timedelta(weeks=n_weeks, days=-1))

    def weekly_mean(week_offset: int, n_weeks: int) -> Column:
        return total(get_period(week_offset, n_weeks).contains("issue_date")) / n_weeks

    lookback = _WEEKS_PER_YEAR + _RECENT_WEEKS
    in_date_range = get_period(-lookback, lookback + weeks).contains("issue_date")
    counts = materialize(daily_counts(tickets.where(in_date_range)), "daily_counts")

    in_last_year = get_period(-_WEEKS_PER_YEAR, _WEEKS_PER_YEAR).contains("issue_date")
    weekday = F.weekday("issue_date")
    weekday_shares = (
        (total(in_last_year & (weekday == i)) + _TICKETS_PER_WEEKDAY)
        / (total(in_last_year) + _TICKETS_PER_WEEK)
        for i in range(7)
    )

    def get_mean_and_coverage(week_offset: int, n_weeks: int) -> tuple[Column, Column]:
        """Return the weekly mean over days with tickets, and the fraction of days with tickets."""
        in_period = get_period(week_offset, n_weeks).contains("issue_date")
        coverage = count_distinct(when(in_period, col("issue_date"))) / (7 * n_weeks)
        return (
            zeroifnull(try_divide(weekly_mean(week_offset, n_weeks), coverage)),
            coverage,
        )

    season_mean, season_coverage = get_mean_and_coverage(-_WEEKS_PER_YEAR, weeks)
    baseline_mean, baseline_coverage = get_mean_and_coverage(-lookback, _RECENT_WEEKS)
    seasonal_ratio = (season_mean + _TICKETS_PER_WEEK) / (
        baseline_mean + _TICKETS_PER_WEEK
    )
    seasonal = F.pow(seasonal_ratio, least(season_coverage, baseline_coverage)).alias(
        "seasonal"
    )
    citywide = counts.agg(array(*weekday_shares).alias("shares"), seasonal)
    factors = citywide.select(
        transform("shares", lambda share: share * col("seasonal"))
    ).scalar()

    level = weekly_mean(-_RECENT_WEEKS, _RECENT_WEEKS)
    levels = counts.groupBy("precinct").agg(level.alias("level"))
    forecast = coalesce("level", lit(0.0)) * get(factors, weekday)
    return (
        fill_missing_days(counts, precincts, get_period(0, weeks))
        .join(levels, "precinct", "left")
        .select("precinct", "issue_date", "n", forecast.alias("forecast"))
    )


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_FROM, weeks: int = 4
) -> DataFrame:
    """Forecast each precinct's daily tickets from weekly and seasonal patterns.

    ``n`` is the actual count, for evaluating the forecast.
    """
    tickets = read_table(spark, data_dir, "tickets")
    return forecast_volume(
        tickets, read_table(spark, data_dir, "precincts"), start, weeks
    )
