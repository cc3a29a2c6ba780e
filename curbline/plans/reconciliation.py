"""Reconcile the export with other sources: deduplicate by summons number and restate totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from curbline.functions.dates import calendar_year
from curbline.operators.counting import count_by, total
from curbline.operators.pricing import money_as_double
from curbline.operators.profiling import find_duplicate_keys
from curbline.operators.reshape import union_by_name
from curbline.operators.skew import aggregate_by_key, lookup
from curbline.plans.revenue import get_average_fines
from curbline.plans.ticket_store import KEY, VERSION_COLUMNS, get_latest_versions
from curbline.schema import REPORT_YEAR, TICKET_COLUMNS
from curbline.sources import csv_exports
from curbline.sources.tables import read_table
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import materialize, scratch_path

_MOVEMENTS = ("before", "late", "moved_in", "moved_out", "merged", "after")


def master_ticket_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the export, the CSV exports and the feed into one row per summons number.

    The latest feed record takes precedence. Otherwise, the row with the fewest nulls is kept,
    preferring the export over CSV on ties. Writes ``tickets`` and the quarantine table
    ``set_aside``, which holds rejected lines and candidates with a null key. The tables are
    committed only if they account for every candidate.
    """
    lines = csv_exports.parse_lines(read_table(spark, data_dir, "ticket_lines"))
    load_result = csv_exports.store_lines(lines, scratch_path(spark, "load"))
    feed = read_table(spark, data_dir, "ticket_feed")
    sources = {
        "export": read_table(spark, data_dir, "tickets"),
        "csv": load_result.tickets(),
        "feed": materialize(
            aggregate_by_key(feed, "feed_id", lambda df: df.distinct()), "records"
        ),
    }
    candidates = union_by_name(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    null_key_rows = candidates.where(isnull(KEY)).withColumn("reason", lit("no_key"))
    rejected = load_result.rejected().withColumn("source", lit("csv"))
    deduplicated = aggregate_by_key(
        candidates.where(isnotnull(KEY)), KEY, _deduplicate_candidates
    )

    with CommitLog(spark, output or scratch_path(spark, "master")).snapshot() as commit:
        master = commit.write("tickets", deduplicated)
        quarantined = commit.write(
            "set_aside", union_by_name([null_key_rows, rejected])
        )
        n_duplicate_keys = find_duplicate_keys(master, KEY).count()
        (n_counted,) = master.agg(zeroifnull(F.sum("n_candidates"))).first()
        n_missing = (
            candidates.count()
            - n_counted
            - quarantined.where("reason = 'no_key'").count()
        )
        if n_duplicate_keys or n_missing:
            raise RuntimeError(
                f"{n_duplicate_keys} numbers repeat and {n_missing} candidates are missing"
            )
    return master


def annual_restatement(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile each code's annual ticket count and revenue before and after applying the feed.

    ``n_late`` counts late-arriving tickets, ``n_moved_in`` and ``n_moved_out`` count corrections
    from or to another code or year, and ``n_merged`` counts removed duplicates. The job fails
    unless ``n_before`` plus these adjustments equals the independently computed ``n_after``.
    """
    # The group key is null outside the year. Using a struct keeps a null code as its own group.
    in_scope = calendar_year(year).contains("issue_date")
    group_key = when(in_scope, struct("violation_code"))
    feed = read_table(spark, data_dir, "ticket_feed").select(
        KEY, *VERSION_COLUMNS, group_key.alias("new")
    )
    latest_feed = materialize(get_latest_versions(feed).select(KEY, "new"), "winners")

    tickets = read_table(spark, data_dir, "tickets")
    matched = lookup(
        tickets.select(KEY, group_key.alias("old")), latest_feed, [KEY], "inner"
    )
    replaced = materialize(count_by(matched, KEY, "old", "new"), "replaced")
    same_group, old_group, new_group, n = col("old").eqNullSafe(col("new")), *map(
        col, ("old", "new", "n")
    )
    upserts = latest_feed.join(
        replaced.groupBy(KEY).agg(bool_or(same_group).alias("stays")), KEY, "left"
    )

    def build_entries(df: DataFrame, group: Column, **measures: Column) -> DataFrame:
        measure_cols = (
            measure.cast("bigint").alias(name) for name, measure in measures.items()
        )
        return df.where(group.isNotNull()).select(
            group["violation_code"].alias("code"), *measure_cols
        )

    entries = [
        build_entries(
            count_by(tickets.where(in_scope), group_key.alias("old")),
            old_group,
            before=n,
            after=n,
        ),
        build_entries(
            replaced,
            old_group,
            moved_out=when(~same_group, n),
            merged=when(same_group, n - 1),
            after=-n,
        ),
        build_entries(
            upserts,
            new_group,
            late=isnull("stays"),
            moved_in=~col("stays"),
            after=lit(1),
        ),
    ]
    counts = union_by_name(entries).groupBy(col("code").alias("violation_code"))
    counts = counts.agg(
        *(zeroifnull(F.sum(name)).alias(f"n_{name}") for name in _MOVEMENTS)
    )
    counts = materialize(counts, "restatement")
    expected_after = expr("n_before + n_late + n_moved_in - n_moved_out - n_merged")
    if mismatch := counts.where(expected_after != col("n_after")).first():
        raise RuntimeError(
            f"The movements of violation_code {mismatch.violation_code} do not add up"
        )

    rates = get_average_fines(read_table(spark, data_dir, "fines"))
    amounts = {
        f"amount_{suffix}": col(f"n_{suffix}") * col("avg_fine")
        for suffix in ("before", "after")
    }
    revenue = counts.join(rates, "violation_code", "left").withColumns(amounts)
    return money_as_double(revenue.drop("avg_fine"))


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the latest feed record per summons number, falling back to the most complete row.

    Both aggregations combine on the map side, so hot keys add no extra cost.
    """
    versions = candidates.groupBy(*TICKET_COLUMNS).agg(
        count("*").alias("n"),
        F.max(when(col("source") == "feed", struct(*VERSION_COLUMNS))).alias(
            "published"
        ),
        bool_or(col("source") == "export").alias("exported"),
    )
    feed_version = col("published")
    in_export = col("exported")
    source = (
        when(feed_version.isNotNull(), "feed")
        .when(in_export, "export")
        .otherwise("csv")
    )
    row = struct(*TICKET_COLUMNS, source.alias("source")).alias("row")
    n_nulls = sum(isnull(name).cast("int") for name in TICKET_COLUMNS)
    nulls_last = [
        sort_key for name in TICKET_COLUMNS for sort_key in (isnull(name), col(name))
    ]

    latest = F.max(when(feed_version.isNotNull(), struct(feed_version, row)))
    most_complete = F.min(struct(n_nulls, ~in_export, *nulls_last, row))
    deduplicated = versions.groupBy(KEY).agg(
        coalesce(latest["row"], most_complete["row"]).alias("row"),
        total().alias("n_candidates"),
        count("*").alias("n_versions"),
    )
    return deduplicated.select("row.*", "n_candidates", "n_versions")
