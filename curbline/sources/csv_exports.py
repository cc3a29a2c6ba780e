"""Ticket CSV exports with headers, parsed line by line to isolate malformed records.

A folder contains either plain export files or the layout written by ``restore_files``, where each
export is partitioned under ``export=<file name hash>/`` so that it can be written in parallel. In
that layout, a lookup table stores the file names and embedded line breaks are percent-encoded.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    shiftright,
    url_decode,
    when,
    year,
)
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from curbline.functions import csv_fields
from curbline.operators.reshape import with_columns_computed_once
from curbline.operators.skew import broadcast_if_small
from curbline.schema import EXPORT_HEADER, TICKET_COLUMNS, TICKET_SCHEMA
from curbline.sources.tables import BYTES_PER_BATCH
from curbline.sources.views import with_export_names
from curbline.storage import files
from curbline.storage.commits import CommitLog

# Possible parse statuses of a line.
SKIPPED, BAD_SHAPE, BAD_VALUE, GOOD = STATUSES = (
    "skipped",
    "bad_shape",
    "bad_value",
    "good",
)

PARSED_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        *TICKET_SCHEMA,
        StructField("line_text", StringType()),
        StructField("status", StringType()),
    ]
)

# Restored files percent-encode the characters that the text reader would split on or drop.
_ESCAPES = {"%": "%25", "\r": "%0D", "\n": "%0A", "\ufeff": "%EF%BB%BF"}
_NAMES = "_exports/names"
_NAMES_SCHEMA = "export string, file_name string, line_text string"

# Archived lines are restored in chunks of 2^14 consecutive line numbers.
_RESTORED_RUN_BITS = 14

# Spark CSV options for the export format: a header row, doubled quotes and no trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_PARSERS = {LongType(): csv_fields.to_integer, DateType(): csv_fields.to_date}


@dataclass(frozen=True)
class LoadedExports:
    """The stored output of ``parse_lines``, partitioned by status."""

    lines: DataFrame

    def tickets(self, *extra_columns: str) -> DataFrame:
        """Return one typed ticket per valid line."""
        return self.lines.where(col("status") == GOOD).select(
            *TICKET_COLUMNS, *extra_columns
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their source file and rejection reason."""
        rejected = self.lines.where(col("status").isin(BAD_SHAPE, BAD_VALUE))
        return rejected.select("file_name", "line_text", col("status").alias("reason"))


def snake_case(header_name: str) -> str:
    """Convert a header name to snake_case, e.g. ``Plate ID`` to ``plate_id``."""
    return re.sub(r"\W+", "_", header_name).strip("_").lower()


def load_exports(spark: SparkSession, folder: str, output: str) -> LoadedExports:
    """Parse a folder of exports in one pass, publishing tickets and rejects under ``output``."""
    return store_lines(parse_lines(read_lines(spark, folder)), output)


def store_lines(parsed_lines: DataFrame, output: str) -> LoadedExports:
    """Publish parsed lines as a snapshot, partitioned by status."""
    with CommitLog(parsed_lines.sparkSession, output).snapshot() as commit:
        stored_lines = commit.write("lines", parsed_lines, "status")
    return LoadedExports(stored_lines)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line in a folder as ``file_name`` and ``line_text``. Large files are split."""
    return _load_lines(spark, spark.read, folder)


def stream_lines(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the same rows as ``read_lines``, picking up new files as they arrive."""
    return _load_lines(
        spark, spark.readStream.option("maxBytesPerTrigger", bytes_per_batch), folder
    )


def restore_files(lines: DataFrame, folder: str) -> str:
    """Write archived lines back to a new folder of exports, and return the folder."""
    # Repartition by chunk to parallelize large exports without fragmenting small ones.
    chunk_id = shiftright("line_id", _RESTORED_RUN_BITS)
    export_id = sha2("file_name", 256).alias("export")
    text = col("line_text")
    for char, escaped in _ESCAPES.items():
        text = replace(text, lit(char), lit(escaped))
    chunks = lines.repartition("file_name", chunk_id).select(
        export_id, "line_id", text.alias("line_text")
    )
    sorted_lines = chunks.sortWithinPartitions("export", "line_id").drop("line_id")
    first_lines = lines.groupBy("file_name").agg(
        min_by("line_text", "line_id").alias("line_text")
    )
    sorted_lines.write.partitionBy("export").text(folder)
    first_lines.select(export_id, "*").write.parquet(f"{folder}/{_NAMES}")
    return folder


def read_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first line of each file in a folder as ``file_name`` and ``line_text``."""
    if _is_restored(spark, folder):
        return _read_restored_names(spark, folder).drop("export")
    # A task reads its file split sequentially, so the generated IDs follow line order.
    first_splits = spark.read.text(folder).where(col("_metadata.file_block_start") == 0)
    position = monotonically_increasing_id().alias("id")
    numbered_lines = first_splits.select(_decode_file_name(), "value", position)
    return numbered_lines.groupBy("file_name").agg(
        min_by("value", "id").alias("line_text")
    )


def is_exportable() -> Column:
    """Return whether a ticket can round-trip through a single CSV line."""
    validators = {
        StringType(): lambda value: ~value.rlike("[\r\n]"),
        LongType(): lambda value: value.between(1 - 10**18, 10**18 - 1),
        DateType(): lambda value: year(value).between(1, 9999),
    }
    failures = (
        validators[field.dataType](col(field.name)).eqNullSafe(False)
        for field in TICKET_SCHEMA
    )
    return ~reduce(or_, failures)


def write_export(tickets: DataFrame, folder: str) -> None:
    """Write tickets to a new folder of CSV files in the export format, including headers."""
    with_export_names(tickets).write.csv(folder, **CSV_OPTIONS)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_export`` output, including multiline values. Fail on malformed records."""
    # By default the reader auto-detects the line separator and treats NUL as an escape character.
    read_options = {
        "multiLine": True,
        "lineSep": "\n",
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.csv(
        folder, TICKET_SCHEMA, mode="FAILFAST", **CSV_OPTIONS, **read_options
    )


def read_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read any CSV with a header, inferring types in an extra pass and using snake_case names.

    Intended for exploring files with an unknown schema. ``options`` go to Spark's CSV reader.
    """
    df = spark.read.csv(path, inferSchema=True, **{**CSV_OPTIONS, **options})
    return df.toDF(*map(snake_case, df.columns))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``skipped``, ``well_formed`` and each ticket column as a string (null if empty)."""
    line, fields = col("line_text"), col("fields")
    tokenized = with_columns_computed_once(lines, fields=csv_fields.split_fields(line))
    names = map(snake_case, EXPORT_HEADER)
    raw_columns = {
        name: csv_fields.unescape(get(fields, i)) for i, name in enumerate(names)
    }
    return with_columns_computed_once(
        tokenized,
        skipped=(line == "") | line.startswith(f"{EXPORT_HEADER[0]},"),
        well_formed=array_size(fields).eqNullSafe(len(EXPORT_HEADER)),
        **raw_columns,
    ).drop("fields")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns and a ``status``, keeping the raw text of rejected lines."""
    typed_columns = {
        field.name: _PARSERS[field.dataType](col(field.name))
        for field in TICKET_SCHEMA
        if field.dataType in _PARSERS
    }
    parsed_lines = with_columns_computed_once(
        split_lines(lines),
        **{f"typed_{name}": value for name, value in typed_columns.items()},
    )

    def get_parsed(name: str) -> Column:
        return col(f"typed_{name}" if name in typed_columns else name)

    parse_failed = reduce(
        or_,
        (col(name).isNotNull() & get_parsed(name).isNull() for name in typed_columns),
    )
    status = (
        when(col("skipped"), SKIPPED)
        .when(~col("well_formed"), BAD_SHAPE)
        .when(parse_failed, BAD_VALUE)
        .otherwise(GOOD)
    )
    return parsed_lines.withColumn("status", status).select(
        "file_name",
        *(get_parsed(name).alias(name) for name in TICKET_COLUMNS),
        when(col("status").isin(BAD_SHAPE, BAD_VALUE), col("line_text")).alias(
            "line_text"
        ),
        "status",
    )


def _load_lines(spark: SparkSession, reader, folder: str) -> DataFrame:
    if not _is_restored(spark, folder):
        return reader.text(folder).select(
            _decode_file_name(), col("value").alias("line_text")
        )
    text = col("value")
    for char, escaped in reversed(_ESCAPES.items()):
        text = replace(text, lit(escaped), lit(char))
    file_names = broadcast_if_small(
        _read_restored_names(spark, folder).drop("line_text")
    )
    encoded_lines = reader.schema("value string, export string").text(folder)
    return encoded_lines.join(file_names, "export").select(
        "file_name", text.alias("line_text")
    )


def _is_restored(spark: SparkSession, folder: str) -> bool:
    return bool(files.list_matching_names(spark, f"{folder}/{_NAMES}"))


def _read_restored_names(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_NAMES_SCHEMA).parquet(f"{folder}/{_NAMES}")


def _decode_file_name() -> Column:
    """Decode the source file name. Spark percent-encodes it but leaves plus signs unescaped."""
    encoded = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return url_decode(encoded).alias("file_name")
