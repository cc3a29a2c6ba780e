"""Load and audit the raw CSV exports, which are archived line by line in ``ticket_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from curbline.functions import csv_fields
from curbline.operators.counting import total
from curbline.operators.reshape import with_columns_computed_once
from curbline.schema import REPORT_YEAR, TICKET_COLUMNS
from curbline.sources import csv_exports, csv_inference
from curbline.sources.tables import read_table, read_year
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import scratch_path


def restore_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as files in a scratch folder and return its path."""
    lines = read_table(spark, data_dir, "ticket_lines")
    return csv_exports.restore_files(lines, scratch_path(spark, "exports"))


def ticket_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load CSV exports with headers into the typed ticket table, quarantining malformed lines.

    Reads the files in ``folder`` if given, otherwise the archived exports.
    """
    folder = folder or restore_archive(spark, data_dir)
    return csv_exports.load_exports(
        spark, folder, output or scratch_path(spark, "load")
    ).tickets()


def ticket_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Export the year's tickets as CSV files with headers, and return the round-tripped rows.

    Tickets that cannot be serialized as a CSV line, such as those with embedded line breaks, are
    written to the ``set_aside`` table alongside ``files`` and returned with ``exported`` false.
    The export is committed only if the combined row count matches the input. CSV does not
    distinguish empty strings from nulls.
    """
    tickets = read_year(spark, data_dir, year)
    is_exportable = csv_exports.is_exportable()
    with CommitLog(spark, output or scratch_path(spark, "export")).snapshot() as commit:
        csv_exports.write_export(tickets.where(is_exportable), commit.path("files"))
        rejected = commit.write("set_aside", tickets.where(~is_exportable))
        reloaded = ticket_csv_load(spark, data_dir, folder=commit.path("files"))
        n_read = tickets.count()
        n_stored = reloaded.count() + rejected.count()
        if n_stored != n_read:
            raise RuntimeError(f"The export read {n_read} tickets but holds {n_stored}")
    return reloaded.withColumn("exported", lit(True)).unionByName(
        rejected.withColumn("exported", lit(False))
    )


def csv_file_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count each export's lines by parse status, and quarantine rejected lines with their reason.

    A line is ``skipped`` if it is empty or a header, ``bad_shape`` if it does not have exactly ten
    well-formed fields, and ``bad_value`` if a number or date fails to parse. The date range covers
    only ``good`` lines. Reads the files in ``folder`` if given, otherwise the archived exports.
    """
    status = col("status")
    valid_date = when(status == csv_exports.GOOD, col("issue_date"))
    # A unique ID keeps each rejected line in its own group; other lines are aggregated into counts.
    rejected_line_id = when(isnotnull("line_text"), monotonically_increasing_id())
    status_counts = (
        csv_exports.parse_lines(_read_export_lines(spark, data_dir, folder))
        .withColumn("own_row", rejected_line_id)
        .groupBy("file_name", "line_text", "own_row", "status")
        .agg(
            count("*").alias("n"),
            F.min(valid_date).alias("first"),
            F.max(valid_date).alias("last"),
        )
        .drop("own_row")
    )
    stored = csv_exports.store_lines(
        status_counts, output or scratch_path(spark, "audit")
    )
    return stored.lines.groupBy("file_name").agg(
        total().alias("n_lines"),
        *(total(status == name).alias(f"n_{name}") for name in csv_exports.STATUSES),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, bigint, date or string) for each column of each file."""
    records = csv_exports.split_lines(lines).where(col("well_formed") & ~col("skipped"))
    values = records.select(
        "file_name", posexplode(array(*TICKET_COLUMNS)).alias("at", "text")
    )
    text, number = col("text"), col("number")
    values = with_columns_computed_once(
        values, number=csv_fields.to_integer(text, max_digits=None)
    )

    n_values = count(text)
    data_type = (
        when(n_values == 0, "string")
        .when(count_if(number.between(-(2**31), 2**31 - 1)) == n_values, "int")
        .when(count(number) == n_values, "bigint")
        .when(count(csv_fields.to_iso_date(text)) == n_values, "date")
        .otherwise("string")
    )
    return (
        values.groupBy("file_name", "at")
        .agg(data_type.alias("data_type"), n_values.alias("n_values"))
        .select(
            "file_name",
            (col("at") + 1).alias("ordinal"),
            get(lit(list(TICKET_COLUMNS)), "at").alias("column_name"),
            "data_type",
            "n_values",
        )
    )


def csv_schema_inference(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Infer each export's column types from all its values to detect schema drift.

    Reads the files in ``folder`` if given, otherwise the archived exports.
    """
    return infer_file_schemas(_read_export_lines(spark, data_dir, folder))


def csv_folder_exploration(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    min_share: float = csv_inference.MIN_SHARE,
    date_column: str = "Issue Date",
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load CSV files with any schema into one typed table, and profile it overall and for one year.

    Each column gets the narrowest type that fits at least ``min_share`` of its values. Values that
    fail to cast become null and are counted in ``n_misfit``. Reads the files in ``folder`` if
    given, otherwise the archived exports. Downstream analyses can open the table with
    ``InferredTable(spark, output)``.
    """
    folder = folder or restore_archive(spark, data_dir)
    output = output or scratch_path(spark, "inferred")
    return csv_inference.load_inferred(spark, folder, output, min_share).profile(
        date_column, year
    )


def _read_export_lines(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    if folder:
        return csv_exports.read_lines(spark, folder)
    return read_table(spark, data_dir, "ticket_lines")
