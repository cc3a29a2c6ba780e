"""Run SQL statements against temporary views."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from curbline.schema import EXPORT_HEADER, TICKET_COLUMNS


def with_export_names(tickets: DataFrame) -> DataFrame:
    """Select the ticket columns, renamed to the CSV headers (with spaces) that analysts know."""
    return tickets.select(*TICKET_COLUMNS).toDF(*EXPORT_HEADER)


def run_statements(
    spark: SparkSession,
    statements: Sequence[tuple[str, str]],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``(name, SQL)`` pairs in order and return the last result.

    Each result is registered as a temporary view for later statements, replacing any view of that
    name. Views are lazily evaluated, so Spark optimizes the whole chain as one query.
    ``parameters`` binds values to the ``:name`` parameter markers in the SQL.
    """
    if not statements:
        raise ValueError("At least one statement is needed")
    for view_name, query in statements:
        result = spark.sql(query, args=dict(parameters or {}))
        result.createOrReplaceTempView(view_name)
    return result
