"""The ``warc`` data source, which reads web archives with one row per record.

Whole files are packed into partitions by size. Predicates on header columns are pushed down and
evaluated before a record's block is read. Blocks are decoded only if ``payload`` is in the schema.
"""

import io
import json
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from curbline.llm import shared_files, warc_records
from curbline.llm.batches import slices
from curbline.operators.reshape import explode_records
from curbline.storage import files

# Maps each header column to its WARC header name.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to_record": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADERS, "string"),
    "page_id": "bigint",
    "content_length": "bigint",
    "headers": "map<string, string>",
    "file": "string",
    "payload": "binary",
}

_BATCH_BYTES = 4 * 2**20
_BYTES_PER_ROW = 1024

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | None = None,
) -> DataFrame:
    """Read records from archives, or from all ``.warc`` and ``.warc.gz`` files under directories.

    ``columns`` must be keys of ``COLUMN_TYPES``. Missing headers and unparseable numbers are null.
    ``payload`` is the body for HTTP messages and the whole block otherwise. To push down ``where``,
    this enables filter pushdown for Python data sources on the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    paths = [paths] if isinstance(paths, str) else paths
    records = spark.read.load(
        format=WarcDataSource.name(),
        schema=_schema_ddl(columns),
        paths=json.dumps([files.qualify_path(spark, path) for path in paths]),
        partitionBytes=spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        pushdown=True,
    )
    # Spark does not push downstream filters through a generator, so all scans get the same filters.
    return (records if where is None else records.where(where)).select(
        explode_records([{name: col(name) for name in columns}])
    )


class WarcDataSource(DataSource):
    """A Python data source for WARC files.

    Options: ``path`` or ``paths`` (a JSON list), ``partitionBytes`` and ``pushdown``.

    Spark 4.1 shares the most recently pushed filters across all scans of a loaded table. Enable
    ``pushdown`` only if every scan of the table uses the same filters, or use ``read_warc``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema_ddl(COLUMN_TYPES)

    def reader(self, schema: StructType) -> "WarcReader":
        paths = json.loads(self.options.get("paths", "[]"))
        if "path" in self.options:
            paths.append(self.options["path"])
        pushdown = self.options.get("pushdown", "false").lower() == "true"
        return WarcReader(
            paths, schema, int(self.options.get("partitionBytes", 2**27)), pushdown
        )


@dataclass
class ArchivePartition(InputPartition):
    """The archive files read by a single task."""

    locations: list[str]


class WarcReader(DataSourceReader):
    """Plans the partitions and reads the records for a single scan."""

    def __init__(
        self, paths: list[str], schema: StructType, partition_bytes: int, pushdown: bool
    ):
        if unknown_columns := set(schema.names) - COLUMN_TYPES.keys():
            raise ValueError(f"A WARC record has no column {sorted(unknown_columns)}")
        self._paths = paths
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._headers = {
            name: HEADERS[name].lower() for name in schema.names if name in HEADERS
        }
        self._numbers = [field.name for field in schema if field.dataType == LongType()]
        self._pushdown = pushdown
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self._filters = [predicate for predicate in filters if self._takes(predicate)]
        return [predicate for predicate in filters if not self._takes(predicate)]

    def partitions(self) -> list[ArchivePartition]:
        archives = sorted(
            archive for path in self._paths for archive in _list_archives(path)
        )
        file_slices = slices([size for _, size in archives], self._partition_bytes)
        return [
            ArchivePartition([name for name, _ in archives[file_slice]])
            for file_slice in file_slices
        ] or [ArchivePartition([])]

    def read(self, partition: ArchivePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for location in partition.locations:
            for row in self._rows(location):
                rows.append(row)
                batch_bytes += len(row.get("payload", b"")) + _BYTES_PER_ROW
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _takes(self, predicate: Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._takes(predicate.child)
        return self._pushdown and ".".join(predicate.attribute) in self._headers

    def _rows(self, location: str) -> Iterator[dict]:
        with io.BufferedReader(shared_files.open_file(location)) as file:
            for record in warc_records.read_records(file):
                row = {
                    name: record.headers.get(header)
                    for name, header in self._headers.items()
                }
                row |= {name: _parse_int(row[name]) for name in self._numbers}
                if all(
                    _evaluate_predicate(predicate, row) for predicate in self._filters
                ):
                    if "payload" in self._schema.names:
                        row["payload"] = _extract_payload(record.headers, record.block)
                    yield row | {"headers": record.headers, "file": location}


def _schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


def _list_archives(location: str) -> Iterator[tuple[str, int]]:
    """Yield the location and size of a file, or of each archive under a directory."""
    file_system, path = shared_files.resolve(location)
    if (info := file_system.get_file_info(path)).is_file:
        yield location, info.size
        return
    for info in file_system.get_file_info(fs.FileSelector(path, recursive=True)):
        if info.is_file and info.path.endswith((".warc", ".warc.gz")):
            yield f"{location.rstrip('/')}/{info.path.removeprefix(path).lstrip('/')}", info.size


def _evaluate_predicate(predicate: Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    match predicate:
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case datasource.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _parse_int(text: str | None) -> int | None:
    if text and len(text) <= 20 and text.removeprefix("-").isdecimal():
        return int(text) if -(2**63) <= int(text) < 2**63 else None
    return None


def _extract_payload(headers: dict[str, str], read_block: Callable[[], bytes]) -> bytes:
    is_http = headers.get("content-type", "").startswith("application/http")
    return warc_records.http_payload(read_block()) if is_http else read_block()
