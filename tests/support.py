"""Test helpers for building small tables and comparing results."""

import importlib
import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.catalog import JOBS
from curbline.schema import TABLE_SCHEMAS
from curbline.storage import files

# A synthetic ticket with no data quality issues.
_DEFAULT_TICKET = {
    "summons_number": 1,
    "plate_id": "TEST0001",
    "registration_state": "ZQ",
    "issue_date": date(2017, 6, 1),
    "violation_code": 21,
    "vehicle_body_type": "WAGN",
    "vehicle_make": "GADIZ",
    "violation_precinct": 5,
    "issuer_precinct": 5,
    "violation_time": "0742P",
}


def ticket(**changes):
    return {**_DEFAULT_TICKET, **changes}


def record(feed_id, published_at=datetime(2018, 7, 1), **changes):
    return {"feed_id": feed_id, "published_at": published_at, **ticket(**changes)}


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    """Create a DataFrame from dictionaries using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write each list of dictionaries as a Parquet file in `folder` and return the folder path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{folder}/{table_name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def tickets_between(folder, start_date, end_date):
    dated_rows = (row for row in read_rows(folder, "tickets") if row["issue_date"])
    return [row for row in dated_rows if start_date <= row["issue_date"] <= end_date]


def tickets_of_2017(folder):
    return tickets_between(folder, date(2017, 1, 1), date(2017, 12, 31))


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with float columns last in the sort key."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    sort_indices = non_float_indices + [
        i for i in range(table.num_columns) if i not in non_float_indices
    ]
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def query_duckdb(folder, query):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source_path = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source_path}'")
        return pa.table(connection.sql(query))


def get_reference_sql(job_name):
    """Return the job's reference SQL query, or None if it has none."""
    try:
        module = importlib.import_module(f"{JOBS[job_name].__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, job_name.upper(), None)


def assert_matches_sql(result_df, folder, query):
    """Assert that column names, types and rows match the DuckDB result, within float tolerance."""
    actual = result_df.toArrow()
    expected = query_duckdb(folder, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_values.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_input_rows(spark, action):
    """Run an action and return the total number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark, action):
    """Run an action and return the metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    # Spark quickly evicts skipped stages. They read no input, so they are safe to omit.
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def fail_once_at_commit(monkeypatch, number):
    """Inject a one-time failure into commit `number`, after its tables are written."""
    original_create = files.create_empty_file
    failed_paths = []

    def create_or_fail(spark, location):
        if not failed_paths and int(Path(location).name.split("-")[0]) == number:
            failed_paths.append(location)
            raise ConnectionError("Storage is unreachable")
        original_create(spark, location)

    monkeypatch.setattr(files, "create_empty_file", create_or_fail)


# Force large-data code paths on small tables: disable auto-broadcast and lower the hot key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.curbline.hotKeyRows": "5",
}


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
