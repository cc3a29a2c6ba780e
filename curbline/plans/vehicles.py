"""Per-vehicle ticket analysis.

A shared fleet plate can account for a large share of all tickets. To avoid skew, these jobs
pre-aggregate or split a vehicle's tickets rather than shuffling them all to a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    expr,
    getbit,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    unix_date,
)

from curbline.functions.dates import calendar_year, day
from curbline.functions.tickets import (
    has_code,
    has_vehicle,
    issue_month,
    issued_at,
    is_known_precinct,
)
from curbline.operators.association import association_rules
from curbline.operators.components import connected_components
from curbline.operators.counting import (
    commonest,
    count_by,
    quantiles,
    roll_up_counts,
    total,
)
from curbline.operators.near_text import find_substitution_edges
from curbline.operators.pricing import cumulative_share, money_as_double
from curbline.operators.sequence import with_sequence_columns
from curbline.operators.skew import lookup
from curbline.plans.precincts import get_adjacent_pairs
from curbline.plans.revenue import get_average_fines
from curbline.schema import REPORT_YEAR, VEHICLE_KEY
from curbline.sources.tables import filter_by_year, read_table, read_year
from curbline.storage.scratch import materialize


def repeat_offenders(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, min_tickets: int = 5
) -> DataFrame:
    """List vehicles with at least ``min_tickets`` in the year, their top code and estimated fines."""
    date_range_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    per_code = (
        read_year(spark, data_dir, year)
        .where(has_vehicle())
        .withColumns({"first_date": col("issue_date"), "last_date": col("issue_date")})
        .groupBy(*VEHICLE_KEY, "violation_code")
        .agg(count("*").alias("n"), *date_range_aggs)
    )
    avg_fines = get_average_fines(read_table(spark, data_dir, "fines"))
    amount = coalesce(F.sum(col("n") * col("avg_fine")), lit(0))
    return (
        lookup(per_code, avg_fines, ["violation_code"])
        .groupBy(*VEHICLE_KEY)
        .agg(
            total().alias("n"),
            *date_range_aggs,
            count("violation_code").alias("n_codes"),
            commonest("violation_code").alias("top_code"),
            amount.cast("double").alias("amount"),
        )
        .where(col("n") >= min_tickets)
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Measure how concentrated estimated revenue is among the most ticketed vehicles.

    Vehicles are binned by ticket count for the year: 1, 2 to 3, 4 to 7 and so on.
    ``share_from_here`` is the cumulative revenue share of this bin and all higher bins.
    """
    avg_fines = get_average_fines(read_table(spark, data_dir, "fines"))
    per_vehicle = (
        lookup(
            read_year(spark, data_dir, year).where(has_vehicle()),
            avg_fines,
            ["violation_code"],
        )
        .groupBy(*VEHICLE_KEY)
        .agg(count("*").alias("n"), coalesce(F.sum("avg_fine"), lit(0)).alias("amount"))
    )
    bin_start = F.pow(2, length(F.bin("n")) - 1).cast("bigint").alias("min_tickets")
    per_bin = per_vehicle.groupBy(bin_start).agg(
        count("*").alias("n_vehicles"),
        total().alias("n"),
        F.sum("amount").alias("amount"),
    )
    share = cumulative_share("amount", Window.orderBy(desc("min_tickets")))
    return money_as_double(per_bin.withColumn("share_from_here", share))


def vehicle_cohorts(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute monthly retention for vehicle cohorts, defined by first ticket month in the year.

    ``share`` is the fraction of the cohort that was ticketed in ``issue_month``.
    """
    tickets = (
        read_year(spark, data_dir, year)
        .where(has_vehicle())
        .select(*VEHICLE_KEY, issue_month())
    )
    # Encode each vehicle's active months as a bitmask, which allows map-side aggregation.
    per_vehicle = tickets.groupBy(*VEHICLE_KEY).agg(
        F.min("issue_month").alias("first_month"),
        bit_or(expr("shiftleft(1, issue_month)")).alias("months"),
    )
    active_months = (
        count_by(per_vehicle, "first_month", "months")
        .withColumn("issue_month", explode(sequence("first_month", lit(12))))
        .where(getbit("months", "issue_month") == 1)
    )
    cohort_size = F.max("n").over(Window.partitionBy("first_month"))
    return (
        roll_up_counts(active_months, "first_month", "issue_month")
        .withColumn("share", col("n") / cohort_size)
        .withColumnRenamed("n", "n_vehicles")
    )


def double_ticketing(
    spark: SparkSession, data_dir: str, *, max_minutes: int = 60
) -> DataFrame:
    """Find repeat tickets for the same vehicle and violation code within ``max_minutes``.

    Each ticket is compared with the previous one, ordered by time and then summons number,
    including across midnight. The summons numbers must differ, so duplicate rows count once.
    Tickets missing a required field are excluded.
    """
    offence_key = [*VEHICLE_KEY, "violation_code"]
    tickets = read_table(spark, data_dir, "tickets").dropna(
        subset=[*offence_key, "summons_number"]
    )
    order_cols = ["issued_at", "summons_number"]
    # Tickets without a valid time sort first and have a null gap, so no separate filter is needed.
    events = tickets.withColumn("issued_at", issued_at()).select(
        *offence_key, *order_cols
    )
    gap = _minutes_since_previous()
    return (
        with_sequence_columns(events, offence_key, order_cols, previous=order_cols)
        .where(
            (gap <= max_minutes)
            & (col("summons_number") != col("previous_summons_number"))
        )
        .select(
            *offence_key,
            "summons_number",
            "issued_at",
            col("previous_summons_number").alias("previous_summons"),
            gap.cast("int").alias("gap_minutes"),
        )
    )


def shared_plate_suspects(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    max_minutes: int = 10,
) -> DataFrame:
    """Detect plates shared by several vehicles, such as fleet or cloned plates, by impossible travel.

    A jump is two consecutive tickets for a plate in different, non-adjacent precincts at most
    ``max_minutes`` apart. Per-vehicle metrics are unreliable for plates with frequent jumps.
    """
    tickets = read_year(spark, data_dir, year)
    valid_tickets = tickets.where(
        has_vehicle() & is_known_precinct("violation_precinct")
    )
    order_cols = ["issued_at", "violation_precinct"]
    events = valid_tickets.withColumn("issued_at", issued_at()).select(
        *VEHICLE_KEY, *order_cols
    )

    precinct_cols = ["previous_violation_precinct", "violation_precinct"]
    rapid_transitions = with_sequence_columns(
        events, VEHICLE_KEY, order_cols, previous=order_cols
    ).where(
        (_minutes_since_previous() <= max_minutes)
        & (col(precinct_cols[0]) != col(precinct_cols[1]))
    )
    adjacent_pairs = get_adjacent_pairs(
        read_table(spark, data_dir, "precinct_borders")
    ).toDF(*precinct_cols)
    return (
        lookup(rapid_transitions, adjacent_pairs, precinct_cols, "anti")
        .groupBy(*VEHICLE_KEY)
        .agg(
            count("*").alias("n_jumps"),
            F.min("issued_at").alias("first_jump"),
            F.max("issued_at").alias("last_jump"),
        )
    )


def reticket_gaps(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Summarize the number of days until a vehicle's next ticket, per violation code.

    The next ticket must be on a later day but may have any code and fall in any year. Quantiles
    are exact and exclude tickets with no subsequent ticket.
    """
    since_year_start = col("issue_date") >= day(calendar_year(year).first)
    tickets = read_table(spark, data_dir, "tickets").where(
        has_vehicle() & since_year_start
    )
    # Pre-aggregate to one row per vehicle, day and code to bound the window partition size.
    daily_counts = count_by(tickets, *VEHICLE_KEY, "issue_date", "violation_code")

    date_desc_window = Window.partitionBy(*VEHICLE_KEY).orderBy(
        unix_date("issue_date").desc()
    )
    next_date = F.min("issue_date").over(
        date_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    gaps = filter_by_year(
        daily_counts.withColumn("gap", datediff(next_date, "issue_date")), year
    )
    return quantiles(
        roll_up_counts(gaps.where(has_code()), "violation_code", "gap"),
        "violation_code",
        "gap",
        {"median_gap": 0.5, "p90_gap": 0.9},
        total().alias("n"),
        total(isnotnull("gap")).alias("n_followed"),
        total(col("gap") <= 30).alias("n_within_30"),
    )


def code_association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    one_in: int = 200,
    min_vehicles: int = 2,
) -> DataFrame:
    """Mine association rules for violation codes that co-occur on the same vehicle.

    Each rule has one or two antecedent codes and the consequent ``then_code``. A rule is reported
    if its support is at least ``1 / one_in`` and at least ``min_vehicles`` have all its codes.
    """
    tickets = read_year(spark, data_dir, year).where(has_vehicle() & has_code())
    # collect_set deduplicates map-side, so baskets stay small even for heavily ticketed vehicles.
    baskets = tickets.groupBy(*VEHICLE_KEY).agg(
        collect_set("violation_code").alias("items")
    )
    rules = association_rules(baskets, one_in, min_vehicles)
    return rules.withColumnsRenamed({"then": "then_code", "n": "n_vehicles"})


def plate_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plates that are likely typos of each other, to link tickets for the same vehicle.

    Plates with the same state and make share an edge if they differ in one character. Each cluster
    is a connected component, labelled with its most ticketed plate.
    """
    blocking_keys = ["registration_state", "vehicle_make"]
    plate_key = ["plate_id", *blocking_keys]
    counts = count_by(
        read_table(spark, data_dir, "tickets").dropna(subset=plate_key), *plate_key
    )
    plates = materialize(
        counts.withColumn("id", monotonically_increasing_id()), "plates"
    )

    components = connected_components(
        find_substitution_edges(plates, "plate_id", blocking_keys)
    )
    members = lookup(
        plates, components.withColumnRenamed("node", "id"), ["id"], "inner"
    )
    clusters = members.groupBy("component").agg(
        commonest("plate_id").alias("cluster_plate"), count("*").alias("cluster_size")
    )
    labelled_plates = lookup(members, clusters, ["component"], "inner")
    return labelled_plates.select(*plate_key, "n", "cluster_plate", "cluster_size")


def _minutes_since_previous() -> Column:
    return (
        (col("issued_at") - col("previous_issued_at"))
        .cast("interval minute")
        .cast("bigint")
    )
