"""Input table schemas and sentinel values."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REPORT_YEAR = 2017

# Sentinels the issuing system writes when the actual value is unknown.
PLACEHOLDER_STATE = "99"
UNKNOWN_PRECINCT = 0

# A plate is unique only within the state that issued it.
VEHICLE_KEY = ("plate_id", "registration_state")


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TICKET_SCHEMA = _struct(
    summons_number=LongType(),
    plate_id=StringType(),
    registration_state=StringType(),
    issue_date=DateType(),
    violation_code=LongType(),
    vehicle_body_type=StringType(),
    vehicle_make=StringType(),
    violation_precinct=LongType(),
    issuer_precinct=LongType(),
    violation_time=StringType(),
)
TICKET_COLUMNS = tuple(TICKET_SCHEMA.names)

# The ticket column names as they appear in a CSV export header.
EXPORT_HEADER = (
    "Summons Number",
    "Plate ID",
    "Registration State",
    "Issue Date",
    "Violation Code",
    "Vehicle Body Type",
    "Vehicle Make",
    "Violation Precinct",
    "Issuer Precinct",
    "Violation Time",
)

TABLE_SCHEMAS = {
    "tickets": TICKET_SCHEMA,
    "ticket_lines": _struct(
        line_id=LongType(), file_name=StringType(), line_text=StringType()
    ),
    "ticket_feed": StructType(
        _struct(feed_id=LongType(), published_at=TimestampNTZType()).fields
        + TICKET_SCHEMA.fields
    ),
    "fines": _struct(
        violation_code=LongType(),
        fine_dense=DecimalType(10, 2),
        fine_other=DecimalType(10, 2),
    ),
    "precincts": _struct(
        precinct=LongType(), district=StringType(), high_density=BooleanType()
    ),
    "precinct_borders": _struct(precinct=LongType(), neighbor=LongType()),
}
