"""Precinct-level analysis of violation codes, ticket locations and daily volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    weekday,
)

from curbline.functions.dates import Period, calendar_year
from curbline.functions.tickets import has_code, is_known_precinct, known_state
from curbline.operators.association import find_overrepresented_cells
from curbline.operators.components import connected_components
from curbline.operators.counting import (
    commonest,
    count_by,
    roll_up_counts,
    total,
    total_over,
)
from curbline.operators.ranking import (
    top_items_per_group,
    shared_top_items,
    filter_to_top_groups,
)
from curbline.operators.reshape import explode_records
from curbline.schema import REPORT_YEAR, UNKNOWN_PRECINCT
from curbline.sources.tables import read_table, read_year
from curbline.storage.scratch import materialize

ISSUER_AND_CODE = ("issuer_precinct", "violation_code")


def filter_top_issuers(counts: DataFrame, k: int) -> DataFrame:
    """Filter counts per issuer and code to the top ``k`` known precincts by ticket volume."""
    return filter_to_top_groups(counts, "issuer_precinct", k, [UNKNOWN_PRECINCT])


def rank_pooled_codes(counts: DataFrame) -> DataFrame:
    """Rank a small set of precinct and code pairs by descending count, across all precincts."""
    rank_window = Window.orderBy(
        desc("n"), "issuer_precinct", asc_nulls_last("violation_code")
    )
    return counts.withColumn("rnk", row_number().over(rank_window))


def precinct_code_mix(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 3
) -> DataFrame:
    """Count tickets by violation code for the top issuing precincts, including null codes."""
    counts = count_by(read_year(spark, data_dir, year), *ISSUER_AND_CODE)
    return rank_pooled_codes(filter_top_issuers(counts, k))


def shared_precinct_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    k: int = 3,
    depths: Sequence[int] = (1, 3),
) -> DataFrame:
    """Find the top codes shared by at least two of the top issuing precincts.

    A code qualifies at a given depth if its dense rank within the precinct is at most that depth.
    """
    counts = count_by(read_year(spark, data_dir, year), *ISSUER_AND_CODE)
    return shared_top_items(filter_top_issuers(counts, k), *ISSUER_AND_CODE, depths)


def top_codes_per_precinct(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, depth: int = 3
) -> DataFrame:
    """Return each issuing precinct's most frequent codes and their share of its tickets."""
    counts = _count_known_issuer_codes(read_year(spark, data_dir, year))
    shares = counts.withColumn("share", col("n") / total_over("issuer_precinct"))
    return top_items_per_group(shares, *ISSUER_AND_CODE, depth).select(
        *ISSUER_AND_CODE, "n", "rnk", "share"
    )


def precinct_code_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    min_tickets: int = 5,
    min_lift: float = 2,
) -> DataFrame:
    """Find each precinct's overrepresented codes, measured by lift over the citywide rate."""
    counts = _count_known_issuer_codes(read_year(spark, data_dir, year))
    return find_overrepresented_cells(counts, *ISSUER_AND_CODE, min_lift).where(
        col("n") >= min_tickets
    )


def get_adjacent_pairs(borders: DataFrame) -> DataFrame:
    """Return the distinct pairs of adjacent precincts in both directions."""
    precinct = col("precinct")
    neighbor = col("neighbor")
    directions = [
        {"precinct": precinct, "neighbor": neighbor},
        {"precinct": neighbor, "neighbor": precinct},
    ]
    return borders.select(explode_records(directions)).distinct()


def cross_precinct_flows(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the tickets each precinct issues in its own, adjacent and non-adjacent precincts."""
    join_keys = ["issuer_precinct", "violation_precinct"]
    tickets = read_year(spark, data_dir, year)
    flows = count_by(
        tickets.where(
            is_known_precinct(join_keys[0]) & is_known_precinct(join_keys[1])
        ),
        *join_keys,
    )
    borders = get_adjacent_pairs(read_table(spark, data_dir, "precinct_borders")).toDF(
        *join_keys
    )

    is_cross_precinct = col("issuer_precinct") != col("violation_precinct")
    return (
        flows.join(borders.withColumn("touching", lit(True)), join_keys, "left")
        .groupBy("issuer_precinct")
        .agg(
            total().alias("n"),
            total(~is_cross_precinct).alias("n_home"),
            total(is_cross_precinct & isnotnull("touching")).alias("n_neighbor"),
            total(is_cross_precinct & isnull("touching")).alias("n_far"),
            commonest("violation_precinct", is_cross_precinct).alias(
                "top_away_precinct"
            ),
        )
    )


def out_of_state_share(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each precinct's share of out-of-state tickets and their most frequent state.

    The home state is the most frequent state citywide. The placeholder state counts as in-state.
    """
    tickets_with_state = read_year(spark, data_dir, year).where(
        isnotnull("registration_state")
    )
    counts = count_by(tickets_with_state, "violation_precinct", "registration_state")
    counts = materialize(counts, "precinct_states")
    home_state = roll_up_counts(counts, "registration_state").agg(
        commonest("registration_state", known_state())
    )

    is_out_of_state = known_state() & (col("registration_state") != col("home"))
    return (
        counts.where(is_known_precinct("violation_precinct"))
        .withColumn("home", home_state.scalar())
        .groupBy("violation_precinct")
        .agg(
            total().alias("n"),
            total(is_out_of_state).alias("n_visitors"),
            (total(is_out_of_state) / total()).alias("visitor_share"),
            commonest("registration_state", is_out_of_state).alias("top_visitor_state"),
        )
    )


def daily_counts(tickets: DataFrame) -> DataFrame:
    """Count tickets by violation precinct (aliased to ``precinct``) and ``issue_date``."""
    return count_by(tickets, col("violation_precinct").alias("precinct"), "issue_date")


def fill_missing_days(
    counts: DataFrame, precincts: DataFrame, period: Period
) -> DataFrame:
    """Return a count for every listed precinct and day in the period, filling gaps with 0."""
    date_spine = precincts.select(
        "precinct", explode(period.days()).alias("issue_date")
    )
    return date_spine.join(counts, ["precinct", "issue_date"], "left").fillna({"n": 0})


def precinct_daily_trend(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return daily counts per precinct with a seven-day moving average and a running total."""
    counts = daily_counts(read_year(spark, data_dir, year))
    series = fill_missing_days(
        counts, read_table(spark, data_dir, "precincts"), calendar_year(year)
    )
    date_window = Window.partitionBy("precinct").orderBy("issue_date")
    return series.withColumns(
        {
            "avg_7d": avg("n").over(date_window.rowsBetween(-6, 0)),
            "n_to_date": F.sum("n").over(date_window),
        }
    )


def precinct_daily_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    min_tickets: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Find days when a precinct's ticket count exceeds ``factor`` times its weekday baseline.

    The baseline, ``usual``, is the year's median for that weekday, including days with no tickets.
    """
    tickets = read_year(spark, data_dir, year).where(
        is_known_precinct("violation_precinct")
    )
    per_weekday = (
        count_by(tickets, "violation_precinct", "issue_date")
        .groupBy("violation_precinct", weekday("issue_date").alias("weekday"))
        .agg(
            sort_array(collect_list(struct("n", "issue_date")), asc=False).alias("days")
        )
    )
    # Each array holds at most 53 days, sorted by descending count. Days with no tickets are
    # absent but would sort last, so an out-of-range index means a count of 0.
    n_days = get(lit(calendar_year(year).days_per_weekday()), "weekday")
    median_indices = [((n_days - offset) / 2).cast("int") for offset in (0, 1)]
    median = sum(coalesce(get("days.n", index), lit(0)) for index in median_indices) / 2
    return (
        per_weekday.select("violation_precinct", inline("days"), median.alias("usual"))
        .where((col("n") >= min_tickets) & (col("n") > col("usual") * factor))
        .select("violation_precinct", "issue_date", "n", "usual")
    )


def hotspot_zones(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Group adjacent hotspot precincts into zones using connected components.

    A precinct is a hotspot if its ticket count exceeds the mean across listed precincts. Each
    zone's ID is its lowest precinct number.
    """
    tickets = read_year(spark, data_dir, year)
    counts = count_by(tickets, col("violation_precinct").alias("precinct"))
    known_precincts = read_table(spark, data_dir, "precincts").where(
        is_known_precinct("precinct")
    )
    volumes = (
        known_precincts.select("precinct")
        .join(counts, "precinct", "left")
        .fillna({"n": 0})
    )
    volumes = materialize(volumes, "precinct_volumes")
    hotspots = volumes.where(col("n") > volumes.agg(avg("n")).first()[0])

    edges = (
        read_table(spark, data_dir, "precinct_borders")
        .join(hotspots, "precinct", "semi")
        .join(hotspots.withColumnRenamed("precinct", "neighbor"), "neighbor", "semi")
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "precinct"
    )
    zone_window = Window.partitionBy(coalesce("component", "precinct"))
    return hotspots.join(components, "precinct", "left").select(
        "precinct",
        "n",
        F.min("precinct").over(zone_window).alias("zone_id"),
        count("*").over(zone_window).alias("zone_size"),
        F.sum("n").over(zone_window).alias("zone_n"),
    )


def _count_known_issuer_codes(tickets: DataFrame) -> DataFrame:
    valid_tickets = tickets.where(is_known_precinct("issuer_precinct") & has_code())
    return count_by(valid_tickets, *ISSUER_AND_CODE)
