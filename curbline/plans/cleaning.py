"""Clean tickets, quarantine invalid rows and persist the results for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from curbline.functions import clock
from curbline.functions.text import normalize_text
from curbline.functions.tickets import (
    day_part,
    issue_month,
    is_known_precinct,
    known_state,
    season,
)
from curbline.operators.counting import (
    count_by,
    count_by_derived,
    quantiles,
    roll_up_counts,
    total,
)
from curbline.operators.near_text import with_most_frequent_neighbor
from curbline.operators.profiling import find_duplicate_keys, count_row_copies
from curbline.operators.ranking import sort_by_count_desc, top_values
from curbline.operators.repair import (
    impute_with_group_mode,
    has_missing_value,
    replace_with_mode,
)
from curbline.operators.reshape import explode_records
from curbline.operators.skew import lookup
from curbline.schema import PLACEHOLDER_STATE, REPORT_YEAR, TICKET_COLUMNS
from curbline.sources.tables import filter_by_year, read_table, read_year
from curbline.storage import files
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import materialize, scratch_path

# Vehicle attribute columns, mapped to the placeholder values that are treated as missing.
_VEHICLE_ATTRIBUTES = {
    "registration_state": [PLACEHOLDER_STATE],
    "vehicle_body_type": [],
    "vehicle_make": [],
}

_MONTH_DAYS = 31


def state_frequency(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the year's tickets by raw registration state, sorted by descending count.

    ``n`` counts rows and ``n_filled`` non-null states, so they differ only for the null state.
    """
    by_state = read_year(spark, data_dir, year).groupBy("registration_state")
    counts = by_state.agg(
        count("*").alias("n"), count("registration_state").alias("n_filled")
    )
    return sort_by_count_desc(counts, "registration_state")


def repair_states(
    tickets: DataFrame, state_counts: DataFrame | None = None
) -> DataFrame:
    """Replace the placeholder state with the most frequent known state."""
    return replace_with_mode(
        tickets, "registration_state", [PLACEHOLDER_STATE], state_counts
    )


def state_repair(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Replace the placeholder state with the mode and return state counts in descending order."""
    state_col = "registration_state"
    counts = count_by(read_year(spark, data_dir, year), state_col)
    return sort_by_count_desc(
        roll_up_counts(repair_states(counts, state_counts=counts), state_col), state_col
    )


def vehicle_attribute_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing state, body type or make with the mode for the ticket's plate.

    Returns only tickets that had missing values. ``n_filled`` is the number of values imputed.
    """
    tickets = read_table(spark, data_dir, "tickets")
    vehicles = tickets.select("summons_number", "plate_id", *_VEHICLE_ATTRIBUTES)
    return impute_with_group_mode(vehicles, "plate_id", _VEHICLE_ATTRIBUTES)


def make_spelling_repair(
    spark: SparkSession, data_dir: str, *, min_ratio: int = 20
) -> DataFrame:
    """Map misspelled makes to their canonical spelling, so typos do not split counts in a ranking.

    A spelling is treated as a typo if it is one edit away from another that is at least
    ``min_ratio`` times as frequent. Corrections are not applied transitively.
    """
    return _build_spelling_repairs(read_table(spark, data_dir, "tickets"), min_ratio)


def top_repaired_makes(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR, k: int = 5
) -> DataFrame:
    """Return the year's top ``k`` makes, using spelling corrections derived from all years."""
    spelling_counts = _count_spellings(read_year(spark, data_dir, year))
    repaired = spelling_counts.join(
        make_spelling_repair(spark, data_dir).drop("n"), "spelling"
    )
    return top_values(roll_up_counts(repaired, "repaired_make"), "repaired_make", k)


def stray_date_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    block_bits: int = 10,
    max_days: int = 366,
    min_tickets: int = 5,
) -> DataFrame:
    """Suggest replacements for missing or outlier issue dates, based on nearby summons numbers.

    Summons numbers are sequential, so a block of ``2 ** block_bits`` numbers spans only a few
    days. The block's median date is suggested if at least ``min_tickets`` of its rows have a date.

    ``reason`` is ``missing`` for a null date, ``implausible`` for a date more than a month outside
    the range of all block medians, and ``late_entry`` otherwise. A ``late_entry`` date may be
    correct, since the summons number could have been assigned long after the ticket was issued.
    """
    tickets = read_table(spark, data_dir, "tickets").where(isnotnull("summons_number"))
    block = shiftright("summons_number", block_bits).alias("block")
    ticket_dates = tickets.select("summons_number", "issue_date", block)
    histogram = count_by(
        ticket_dates.where(isnotnull("issue_date")), "block", "issue_date"
    )
    medians = quantiles(
        histogram, "block", "issue_date", {"likely_date": 0.5}, total().alias("n")
    )
    medians = materialize(medians.where(col("n") >= min_tickets), "usual_dates")

    bound_aggs = (
        F.min("likely_date").alias("first"),
        F.max("likely_date").alias("last"),
    )
    bounds = medians.agg(struct(*bound_aggs)).scalar()
    in_range = col("issue_date").between(
        bounds["first"] - _MONTH_DAYS, bounds["last"] + _MONTH_DAYS
    )
    reason = (
        when(in_range, "late_entry").when(~in_range, "implausible").otherwise("missing")
    )
    days_from_median = datediff("issue_date", "likely_date")
    return (
        lookup(ticket_dates, medians, ["block"], "inner")
        .where(isnull("issue_date") | (F.abs(days_from_median) > max_days))
        .withColumns({"days_off": days_from_median, "reason": reason})
        .select("summons_number", "issue_date", "likely_date", "days_off", "reason")
    )


def with_faults(tickets: DataFrame) -> DataFrame:
    """Add ``faults``, a comma-separated list of the validation rules each ticket fails."""
    duplicates = find_duplicate_keys(tickets, "summons_number").withColumn(
        "repeated", lit(True)
    )
    rules = {
        "no_key": isnull("summons_number"),
        "repeated_key": col("repeated"),
        "no_date": isnull("issue_date"),
        "no_code": isnull("violation_code"),
        "bad_state": ~known_state(),
        "bad_precinct": ~is_known_precinct("violation_precinct")
        | ~is_known_precinct("issuer_precinct"),
        "bad_time": ~clock.is_valid("violation_time"),
    }
    failed_rules = concat_ws(
        ",", *(when(failed, name) for name, failed in rules.items())
    )
    flagged = lookup(tickets, duplicates, ["summons_number"])
    return flagged.select(*tickets.columns, failed_rules.alias("faults"))


def validate_tickets(tickets: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined tickets in one pass, then read back and return both.

    The write is committed only if their combined row count matches the input row count.
    """
    status = when(col("faults") == "", "clean").otherwise("quarantine")
    validated = with_faults(tickets).withColumn("verdict", status)
    with CommitLog(tickets.sparkSession, output).snapshot() as commit:
        stored = commit.write("tickets", validated, "verdict")
        n_read, n_stored = tickets.count(), stored.count()
        if n_stored != n_read:
            raise RuntimeError(
                f"Validation read {n_read} tickets but stored {n_stored}"
            )
    valid_tickets = stored.where(col("verdict") == "clean").drop("verdict", "faults")
    return valid_tickets, stored.where(col("verdict") == "quarantine").drop("verdict")


def ticket_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate and store the tickets, and return the quarantined rows."""
    tickets = read_table(spark, data_dir, "tickets")
    _, quarantine = validate_tickets(
        tickets, output or scratch_path(spark, "validation")
    )
    return quarantine


def build_prepared_tickets(tickets: DataFrame, year: int) -> DataFrame:
    """Return one year's tickets with repaired states and derived time columns."""
    return repair_states(filter_by_year(tickets, year)).select(
        *TICKET_COLUMNS,
        clock.hour("violation_time").alias("hour"),
        clock.minute("violation_time").alias("minute"),
        day_part(),
        issue_month(),
        season(),
    )


def write_prepared_year(tickets: DataFrame, year: int, output: str) -> None:
    """Write a snapshot of one year's tickets with repaired states and derived time columns.

    The previous snapshot stays current until the new one is committed. Other years are unaffected.
    """
    with CommitLog(tickets.sparkSession, f"{output}/{year}").snapshot() as commit:
        commit.write("tickets", build_prepared_tickets(tickets, year))


def read_prepared(
    spark: SparkSession, output: str, year: int | None = None
) -> DataFrame:
    """Read the current snapshot of prepared tickets for ``year``, or for all years by default."""
    years = (
        files.list_matching_names(spark, f"{output}/[0-9]*") if year is None else [year]
    )
    logs = [CommitLog(spark, f"{output}/{stored_year}") for stored_year in years]
    current_commits = [commit for log in logs for commit in log.current()]
    return CommitLog(spark, output).read("tickets", current_commits)


def prepared_ticket_table(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Materialize and return the year's repaired tickets with time columns, for downstream use."""
    output = output or scratch_path(spark, "prepared")
    write_prepared_year(read_table(spark, data_dir, "tickets"), year, output)
    return read_prepared(spark, output, year)


def cleaned_ticket_table(
    spark: SparkSession,
    data_dir: str,
    *,
    min_ratio: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Clean the full export and write it with an audit log of every changed value.

    The steps, in order, are to deduplicate rows, correct misspelled makes, impute missing vehicle
    attributes by plate and replace the placeholder state. ``n_copies`` is the number of times a row
    appears in the export, and ``changed`` lists its repaired columns. The output tables are
    ``tickets`` and ``changes``.
    """
    tickets = read_table(spark, data_dir, "tickets")
    is_changed = {
        name: ~col(name).eqNullSafe(col("old")[name]) for name in _VEHICLE_ATTRIBUTES
    }
    changed_columns = concat_ws(
        ",", *(when(is_changed[name], name) for name in is_changed)
    )
    cleaned = _clean_tickets(tickets, min_ratio).withColumn("changed", changed_columns)
    change_records = explode_records(
        {"column_name": name, "old_value": col("old")[name], "new_value": col(name)}
        for name in is_changed
    )
    changes = cleaned.where(col("changed") != "").select(
        *TICKET_COLUMNS, change_records
    )

    with CommitLog(
        spark, output or scratch_path(spark, "cleaned")
    ).snapshot() as commit:
        stored = commit.write(
            "tickets", cleaned.select(*TICKET_COLUMNS, "n_copies", "changed")
        )
        commit.write(
            "changes", changes.where(~col("old_value").eqNullSafe(col("new_value")))
        )
        n_read, (n_stored,) = (
            tickets.count(),
            stored.agg(zeroifnull(F.sum("n_copies"))).first(),
        )
        if n_stored != n_read:
            raise RuntimeError(
                f"Cleaning read {n_read} tickets but accounts for {n_stored}"
            )
    return stored


def _clean_tickets(tickets: DataFrame, min_ratio: int) -> DataFrame:
    """Deduplicate and repair tickets, keeping the original vehicle attributes in ``old``."""
    df = materialize(count_row_copies(tickets, "summons_number"), "distinct_tickets")
    normalized = df.withColumns(
        {
            "old": struct(*_VEHICLE_ATTRIBUTES),
            "spelling": normalize_text("vehicle_make"),
        }
    )
    df = lookup(
        normalized, _build_spelling_repairs(df, min_ratio).drop("n"), ["spelling"]
    )
    df = df.drop("spelling", "vehicle_make").withColumnRenamed(
        "repaired_make", "vehicle_make"
    )
    df = materialize(df, "respelled")

    imputed = materialize(
        impute_with_group_mode(df, "plate_id", _VEHICLE_ATTRIBUTES), "filled"
    )
    complete_rows = df.where(~has_missing_value(_VEHICLE_ATTRIBUTES))
    return repair_states(complete_rows.unionByName(imputed.drop("n_filled")))


def _build_spelling_repairs(tickets: DataFrame, min_ratio: int) -> DataFrame:
    neighbors = with_most_frequent_neighbor(
        _count_spellings(tickets), "spelling", min_ratio
    )
    repaired_make = coalesce("neighbor", "spelling").alias("repaired_make")
    return neighbors.select("spelling", "n", repaired_make)


def _count_spellings(tickets: DataFrame) -> DataFrame:
    counts = count_by_derived(
        tickets, "vehicle_make", spelling=normalize_text("vehicle_make")
    )
    return counts.where(col("spelling") != "")
