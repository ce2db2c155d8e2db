"""Schema definitions and validation for the five input tables.

Only column names and types are declared. Inputs may contain nulls, duplicate IDs or rows, and
orphaned foreign keys; each operator documents how it handles them.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from reeltally.errors import SchemaError

SCHEMAS: dict[str, dict[str, str]] = {
    "users": {
        "user_id": "bigint",
        "created_at": "timestamp_ntz",
    },
    "payments": {
        "user_payment_id": "bigint",
        "user_id": "bigint",
        "payment_date": "timestamp_ntz",
        "is_trial": "int",
        "partner_id": "bigint",
        "recorded_at": "timestamp_ntz",
    },
    "commissions": {
        "partner_commission_id": "bigint",
        "partner_id": "bigint",
        "commission": "double",
    },
    "activity": {
        "user_id": "bigint",
        "title_id": "bigint",
        "play_start": "timestamp_ntz",
        "play_end": "timestamp_ntz",
        "device": "string",
        "recorded_at": "timestamp_ntz",
    },
    "titles": {
        "title_id": "bigint",
        "duration": "double",
        "title_name": "string",
        "genre": "string",
    },
}

# The daily report does not use these columns, so a source may omit them. A job that uses one
# declares it as required and fails if it is missing.
OPTIONAL_COLUMNS = frozenset({"recorded_at", "device", "title_name", "genre"})

# A source may store a timestamp's date under these names as a partition or sort column.
# This enables partition pruning or data skipping for date filters.
DAY_COLUMNS = {
    "payment_date": "payment_day",
    "play_start": "watching_day",
    "recorded_at": "recorded_day",
}

_COMPATIBLE_TYPES = {
    "bigint": (IntegralType,),
    "int": (IntegralType, BooleanType),
    "double": (NumericType,),
    "timestamp_ntz": (TimestampNTZType, TimestampType, DateType),
    "string": (StringType, VarcharType, CharType),
}


def schema_ddl(table: str) -> str:
    """Return the declared schema of `table` as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def conform_to_schema(
    raw_df: DataFrame, table: str, required_columns: Collection[str] = ()
) -> DataFrame:
    """Select and cast the declared columns of `table`, keeping any stored day columns.

    Missing optional columns are filled with nulls unless listed in `required_columns`.

    Raises:
        SchemaError: If any columns are missing or have incompatible types. Lists all of them.
    """
    actual_types = {field.name.lower(): field.dataType for field in raw_df.schema}
    select_exprs, day_columns, errors = [], [], []
    for name, expected_type in SCHEMAS[table].items():
        if (
            name not in actual_types
            and name in OPTIONAL_COLUMNS
            and name not in required_columns
        ):
            select_exprs.append(f"CAST(NULL AS {expected_type}) AS {name}")
        elif name not in actual_types:
            errors.append(f"{table}.{name} is missing")
        elif not _is_compatible_type(actual_types[name], expected_type):
            errors.append(
                f"{table}.{name} is {actual_types[name].simpleString()}, expected {expected_type}"
            )
        else:
            select_exprs.append(f"CAST({name} AS {expected_type}) AS {name}")
        if name in DAY_COLUMNS and actual_types.get(DAY_COLUMNS[name]) == DateType():
            day_columns.append(DAY_COLUMNS[name])
    if errors:
        raise SchemaError("; ".join(errors))
    return raw_df.selectExpr(*select_exprs, *day_columns)


def nan_to_null(df: DataFrame, table: str) -> DataFrame:
    """Replace NaN with null so that operators only need to handle one kind of missing value."""
    double_columns = [
        name for name, data_type in SCHEMAS[table].items() if data_type == "double"
    ]
    return (
        df.replace(float("nan"), None, subset=double_columns) if double_columns else df
    )


def _is_compatible_type(actual_type: DataType, expected_type: str) -> bool:
    if isinstance(actual_type, DecimalType) and actual_type.scale == 0:
        actual_type = LongType()
    return isinstance(actual_type, (NullType, *_COMPATIBLE_TYPES[expected_type]))
