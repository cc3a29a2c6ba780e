"""Load CSV files with unknown schemas into one table, inferring column types from all values.

Columns are matched across files by exact header name. A file is rejected if its header is malformed
or has an empty or duplicate name. A line is rejected if it is malformed or its field count differs.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_from_entries,
    posexplode,
    struct,
    transform,
    when,
)

from curbline.functions import csv_fields
from curbline.functions.dates import calendar_year
from curbline.operators.reshape import explode_records, with_columns_computed_once
from curbline.operators.skew import lookup
from curbline.sources import csv_exports
from curbline.sources.local import collect_small, inline_table
from curbline.storage.commits import CommitLog
from curbline.storage.scratch import materialize

# Minimum fraction of non-null values that must parse as a type. At 1, one failure rules it out.
MIN_SHARE = 0.99

# Candidate types in order of precedence, each with a parser that returns null on failure.
_TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "int": lambda text: csv_fields.to_integer(text, max_digits=None).try_cast("int"),
    "bigint": lambda text: csv_fields.to_integer(text, max_digits=None),
    "date": csv_fields.to_date,
    "string": lambda text: text,
}

_COLUMNS_SCHEMA = "position int, column_name string, data_type string"
_PROFILE_SCHEMA = "scope string, column_name string, data_type string, n_rows long, n_null long, n_misfit long"


def load_inferred(
    spark: SparkSession, folder: str, output: str, min_share: float = MIN_SHARE
) -> "InferredTable":
    """Publish a folder of CSV files as one typed table, along with rejected files and lines."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    header = col("header")
    is_valid_header = (
        array_distinct(array_compact(header)).eqNullSafe(header) & header.isNotNull()
    )
    files = csv_exports.read_first_lines(spark, folder).withColumn(
        "header", _parse_fields()
    )

    with CommitLog(spark, output).snapshot() as commit:
        files = commit.write("files", files.withColumn("accepted", is_valid_header))
        headers = files.where("accepted").select("file_name", "header")
        names = _collect_column_names(headers)
        lines = _align_to_columns(csv_exports.read_lines(spark, folder), headers, names)
        lines = materialize(lines, "lines")
        commit.write("rejected_lines", lines.where(isnull("values")).drop("values"))

        valid_lines = lines.where(isnotnull("values"))
        types = _infer_column_types(valid_lines, len(names), Fraction(str(min_share)))
        commit.write("rows", _cast_columns(valid_lines, types))
        columns = zip(range(len(names)), names, types, strict=True)
        commit.write(
            "columns", inline_table(spark, columns, _COLUMNS_SCHEMA).coalesce(1)
        )
    return InferredTable(spark, output)


class InferredTable:
    """The table that ``load_inferred`` last published under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)
        self._commits = self._log.current()
        self._columns = sorted(
            collect_small(self._log.read("columns", self._commits, _COLUMNS_SCHEMA))
        )

    def rows(self) -> DataFrame:
        """Return all rows with their original column names."""
        return self._named(self._read("rows"))

    def rows_of_year(self, date_column: str, year: int) -> DataFrame:
        """Return the rows dated in ``year``, or no rows if ``date_column`` is not a date column."""
        return self._named(self._read("rows").where(self._in_year(date_column, year)))

    def misfits(self) -> DataFrame:
        """Return ``file_name``, ``column_name`` and ``value`` for each value that failed to cast."""
        names = lit([column.column_name for column in self._columns]).cast(
            "array<string>"
        )
        cast_failures = self._read("rows").select("file_name", explode("misfits"))
        return cast_failures.select(
            "file_name", get(names, "key").alias("column_name"), "value"
        )

    def rejected_files(self) -> DataFrame:
        """Return the ``file_name`` and first ``line_text`` of each file with an invalid header."""
        return (
            self._read("files").where(~col("accepted")).select("file_name", "line_text")
        )

    def rejected_lines(self) -> DataFrame:
        """Return ``file_name`` and ``line_text`` for malformed lines and those of rejected files."""
        return self._read("rejected_lines")

    def profile(self, date_column: str, year: int) -> DataFrame:
        """Profile column types, nulls and cast failures per ``scope``: all rows and one year."""
        if not self._columns:
            return inline_table(self._log.spark, [], _PROFILE_SCHEMA)
        scopes = {"all": lit(True), "year": self._in_year(date_column, year)}
        return self._read("rows").select(
            explode_records(
                {
                    "scope": scope,
                    "column_name": name,
                    "data_type": data_type,
                    "n_rows": count_if(in_scope),
                    "n_null": count_if(in_scope & isnull(f"c{i}")),
                    "n_misfit": count_if(in_scope & map_contains_key("misfits", i)),
                }
                for scope, in_scope in scopes.items()
                for i, name, data_type in self._columns
            )
        )

    def _read(self, table: str) -> DataFrame:
        return self._log.read(table, self._commits)

    def _named(self, df: DataFrame) -> DataFrame:
        return df.select([col(f"c{i}").alias(name) for i, name, _ in self._columns])

    def _in_year(self, date_column: str, year: int) -> Column:
        date_columns = {
            name: f"c{i}" for i, name, data_type in self._columns if data_type == "date"
        }
        if date_column not in date_columns:
            return lit(False)
        return calendar_year(year).contains(date_columns[date_column])


def _parse_fields() -> Column:
    return transform(csv_fields.split_fields(col("line_text")), csv_fields.unescape)


def _collect_column_names(headers: DataFrame) -> list[str]:
    header_fields = headers.select(posexplode("header").alias("position", "name"))
    min_positions = header_fields.groupBy("name").agg(
        F.min("position").alias("position")
    )
    return [
        name
        for _, name in sorted(collect_small(min_positions.select("position", "name")))
    ]


def _align_to_columns(
    lines: DataFrame, headers: DataFrame, names: list[str]
) -> DataFrame:
    """Return each non-header line as ``values`` ordered by ``names``, or as raw text if rejected."""
    fields, header = col("fields"), col("header")
    positions = transform(
        lit(names).cast("array<string>"), lambda name: array_position(header, name)
    )
    headers = materialize(headers.withColumn("places", positions), "headers")
    lines = lookup(lines, headers, ["file_name"])
    lines = with_columns_computed_once(lines, fields=_parse_fields())

    is_well_formed = (array_size(fields) == array_size(header)).eqNullSafe(True)
    values = transform("places", lambda position: get(fields, position.cast("int") - 1))
    return lines.where(~(is_well_formed & fields.eqNullSafe(header))).select(
        "file_name",
        when(~is_well_formed, col("line_text")).alias("line_text"),
        when(is_well_formed, values).alias("values"),
    )


def _infer_column_types(
    df: DataFrame, n_columns: int, min_share: Fraction
) -> list[str]:
    cells = df.select(posexplode("values").alias("position", "text")).dropna()
    parse_counts = cells.groupBy("position").agg(
        *(
            count(parser(col("text"))).alias(name)
            for name, parser in _TYPE_PARSERS.items()
        )
    )
    types = ["string"] * n_columns
    for row in collect_small(parse_counts):
        types[row.position] = next(
            name for name in _TYPE_PARSERS if row[name] >= min_share * row["string"]
        )
    return types


def _cast_columns(df: DataFrame, types: list[str]) -> DataFrame:
    """Cast values into columns named by position, since header names may differ only in case."""
    raw_columns = [get("values", i) for i in range(len(types))]
    typed_df = df.withColumns(
        {f"c{i}": _TYPE_PARSERS[dtype](raw_columns[i]) for i, dtype in enumerate(types)}
    )
    cast_failures = [
        when(isnull(f"c{i}") & text.isNotNull(), struct(lit(i), text))
        for i, text in enumerate(raw_columns)
    ]
    entries = array_compact(
        array(*cast_failures).cast("array<struct<position: int, text: string>>")
    )
    return typed_df.withColumn("misfits", map_from_entries(entries)).drop(
        "line_text", "values"
    )
