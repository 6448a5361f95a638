"""Declared schemas of the input tables.

Many numeric columns are declared as strings because the exports encode missing values as `\\N`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CIRCUITS = _build_schema(
    circuit_id=ID,
    circuit_ref=STRING,
    circuit_name=STRING,
    circuit_location=STRING,
    country=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
    alt=STRING,
    circuit_url=STRING,
)
CONSTRUCTORS = _build_schema(
    constructor_id=ID,
    constructor_ref=STRING,
    constructor_name=STRING,
    constructor_nationality=STRING,
    constructor_url=STRING,
)
FINISH_STATUSES = _build_schema(status_id=ID, status_text=STRING)
DRIVERS = _build_schema(
    driver_id=ID,
    driver_ref=STRING,
    driver_number=STRING,
    driver_code=STRING,
    forename=STRING,
    surname=STRING,
    dob=STRING,
    driver_nationality=STRING,
    driver_url=STRING,
)
RACES = _build_schema(
    race_id=ID,
    circuit_id=ID,
    race_year=INT,
    race_round=INT,
    race_name=STRING,
    race_date=STRING,
    race_url=STRING,
    fp1_date=STRING,
    fp1_time=STRING,
    fp2_date=STRING,
    fp2_time=STRING,
    fp3_date=STRING,
    fp3_time=STRING,
    quali_date=STRING,
    quali_time=STRING,
    sprint_date=STRING,
    sprint_time=STRING,
)
RACE_RESULTS = _build_schema(
    result_id=ID,
    race_id=ID,
    driver_id=ID,
    constructor_id=ID,
    status_id=ID,
    grid=INT,
    race_position_order=INT,
    points=DOUBLE,
    fastest_lap=STRING,
    fastest_lap_rank=STRING,
    fastest_lap_time=STRING,
    fastest_lap_speed=STRING,
    published_at=TIMESTAMP,
)
QUALIFYING = _build_schema(
    qualify_id=ID,
    race_id=ID,
    driver_id=ID,
    constructor_id=ID,
    quali_position=INT,
    q1=STRING,
    q2=STRING,
    q3=STRING,
    published_at=TIMESTAMP,
)

# Wide table columns in export order. Each takes its type from the source column of the same name.
WIDE_COLUMNS = (
    "result_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "circuit_id",
    "status_id",
    "qualify_id",
    "race_year",
    "race_round",
    "race_name",
    "race_date",
    "race_url",
    "fp1_date",
    "fp1_time",
    "fp2_date",
    "fp2_time",
    "fp3_date",
    "fp3_time",
    "quali_date",
    "quali_time",
    "sprint_date",
    "sprint_time",
    "circuit_ref",
    "circuit_name",
    "circuit_location",
    "country",
    "lat",
    "lng",
    "alt",
    "circuit_url",
    "grid",
    "race_position_order",
    "points",
    "fastest_lap",
    "fastest_lap_rank",
    "fastest_lap_time",
    "fastest_lap_speed",
    "driver_ref",
    "driver_number",
    "driver_code",
    "forename",
    "surname",
    "dob",
    "driver_nationality",
    "driver_url",
    "constructor_ref",
    "constructor_name",
    "constructor_nationality",
    "constructor_url",
    "quali_position",
    "q1",
    "q2",
    "q3",
    "status_text",
    "published_at",
)
_SOURCE_SCHEMAS = (
    CIRCUITS,
    CONSTRUCTORS,
    FINISH_STATUSES,
    DRIVERS,
    RACES,
    RACE_RESULTS,
    QUALIFYING,
)


def wide_schema(columns: Sequence[str]) -> StructType:
    """Return the schema for the given columns of the wide table."""
    fields = {field.name: field for schema in _SOURCE_SCHEMAS for field in schema}
    return StructType([fields[name] for name in columns])


RAW_ENTRIES = wide_schema(WIDE_COLUMNS)
ENTRY_LINES = _build_schema(line_id=ID, file_name=STRING, line_no=INT, line_text=STRING)

# Fields of a delivered CSV line, in header order.
DELIVERED_ENTRY = _build_schema(
    result_id=ID,
    race_year=INT,
    race_date=STRING,
    race_name=STRING,
    country=STRING,
    driver_nationality=STRING,
    constructor_nationality=STRING,
    grid=INT,
    alt=STRING,
    q1=STRING,
    points=DOUBLE,
    race_position_order=INT,
)
CLEANED_ENTRIES = _build_schema(
    result_id=ID,
    race_year=INT,
    country=STRING,
    driver_nationality=STRING,
    constructor_nationality=STRING,
    grid=INT,
    alt=DOUBLE,
    q1_millsec=DOUBLE,
    race_month=INT,
    top_3=STRING,
)
PREDICTION_LOG = _build_schema(
    prediction_id=ID,
    model_name=STRING,
    result_id=ID,
    race_id=ID,
    constructor_id=ID,
    true_label=INT,
    score=DOUBLE,
    predicted_label=INT,
    scored_at=TIMESTAMP,
)

TABLE_SCHEMAS = {
    "circuits": CIRCUITS,
    "constructors": CONSTRUCTORS,
    "finish_statuses": FINISH_STATUSES,
    "drivers": DRIVERS,
    "races": RACES,
    "race_results": RACE_RESULTS,
    "qualifying": QUALIFYING,
    "raw_entries": RAW_ENTRIES,
    "entry_lines": ENTRY_LINES,
    "archived_entries": CLEANED_ENTRIES,
    "prediction_log": PREDICTION_LOG,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def validate_schema(
    df: DataFrame, table_name: str, require_all: bool = False
) -> DataFrame:
    """Validate column types against the table's declared schema and return `df` unchanged.

    Extra columns are allowed, as are missing ones unless `require_all` is set. Integer features in
    `archived_entries` may be doubles, which imputation and schema inference can produce.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in TABLE_SCHEMAS[table_name]:
        expected = field.dataType.simpleString()
        allowed = (
            {expected, "double"}
            if (table_name, expected) == ("archived_entries", "int")
            else {expected}
        )
        if require_all and field.name not in actual_types:
            errors.append(f"column {field.name} is absent")
        elif actual_types.get(field.name, expected) not in allowed:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df
