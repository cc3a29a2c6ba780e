"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.dates import calendar_year
from curbline.schema import TABLE_SCHEMAS

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Read the tickets issued in one calendar year."""
    return filter_by_year(read_table(spark, data_dir, "tickets"), year)


def filter_by_year(tickets: DataFrame, year: int) -> DataFrame:
    """Keep the tickets issued in one calendar year."""
    return tickets.where(calendar_year(year).contains("issue_date"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    # The file stream source accepts a single file only when given as a glob pattern.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)
