"""Convert small datasets between driver-side Python objects and Spark DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_LOCAL_ROWS = 100_000


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows. Spark knows its size and needs no task to read it."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(df: DataFrame, max_rows: int = MAX_LOCAL_ROWS) -> list[Row]:
    """Collect all rows to the driver, raising rather than truncating beyond ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"The result has more than {max_rows} rows; write it to a table instead"
        )
    return rows
