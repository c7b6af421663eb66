"""Input table schemas and schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_CELL = "pickup_h3_index"
DROPOFF_CELL = "dropoff_h3_index"

TRIP_TYPES = {
    "taxi_id": "bigint",
    PICKUP_TIME: "timestamp_ntz",
    DROPOFF_TIME: "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "payment_type": "int",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    PICKUP_CELL: "string",
    DROPOFF_CELL: "string",
    "meter_note": "string",
    "received_at": "timestamp_ntz",
}

# The trip columns that the reports require. Together they form the deduplication key.
CORE_COLUMNS = (
    "taxi_id",
    PICKUP_TIME,
    "trip_distance",
    "fare_amount",
    PICKUP_CELL,
    DROPOFF_CELL,
)
CORE_TYPES = {name: TRIP_TYPES[name] for name in CORE_COLUMNS}

TEXT_TIME_TRIP_TYPES = CORE_TYPES | {PICKUP_TIME: "string"}
ERASURE_TYPES = {"taxi_id": "bigint"}
ZONE_CELL_TYPES = {"h3_index": "bigint", "zone": "string", "borough": "string"}
FILE_LINE_TYPES = {"file_name": "string", "line_no": "bigint", "line": "string"}

_CONVERTIBLE_FROM = {
    "bigint": IntegralType,
    "int": IntegralType,
    "double": NumericType,
    "string": StringType,
    "timestamp_ntz": (TimestampNTZType, TimestampType),
}


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def conform_to_schema(
    df: DataFrame,
    types: Mapping[str, str],
    source: str,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Cast compatible columns to ``types``, leaving all other columns unchanged.

    Raises a ``SchemaError`` listing every ``required`` column (by default all of ``types``) that
    is missing or has an incompatible type. Time-zone-aware timestamps become wall-clock times in
    the session time zone.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    compatible_columns = {
        name
        for name in types
        if isinstance(actual_types.get(name), _CONVERTIBLE_FROM[types[name]])
    }
    errors = [
        (
            f"column {name} is {actual_types[name].simpleString()}, not {types[name]}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name in (types if required is None else required)
        if name not in compatible_columns
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    casts = {
        name: F.col(name).cast(types[name])
        for name in compatible_columns
        if actual_types[name].simpleString() != types[name]
    }
    return df.withColumns(casts) if casts else df
