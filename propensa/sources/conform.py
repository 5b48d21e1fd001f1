"""Enforce a source's declared schema before processing starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

# Maps each declared type to the other types that can be cast to it without loss.
COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an incompatible type."""


def conform(
    df: DataFrame, schema: StructType, source_name: str, keep_others: bool = False
) -> DataFrame:
    """Validate and cast columns to ``schema``, keeping extra columns if ``keep_others`` is set.

    Passing the schema to the reader instead would fill a missing column with nulls, and jobs
    would then succeed with empty results.
    """
    actual_fields = {field.name.lower(): field for field in df.schema}
    errors = []
    for field in schema:
        actual_field = actual_fields.get(field.name)
        if actual_field is None:
            errors.append(f"{field.name} is absent")
        elif not _is_compatible_type(field.dataType, actual_field.dataType):
            type_names = (
                actual_field.dataType.simpleString(),
                field.dataType.simpleString(),
            )
            errors.append(f"{field.name} is {type_names[0]}, not {type_names[1]}")
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}.")
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    declared_columns = (
        F.col(actual_fields[field.name].name).cast(field.dataType).alias(field.name)
        for field in schema
    )
    extra_columns = [
        f"`{name}`"
        for name in actual_fields
        if keep_others and name not in schema.names
    ]
    return df.select(*declared_columns, *extra_columns)


def lower_case_names(df: DataFrame) -> DataFrame:
    """Rename every column to lower case."""
    return df.toDF(*(name.lower() for name in df.columns))


def _is_compatible_type(declared: DataType, actual: DataType) -> bool:
    if isinstance(declared, DecimalType) and isinstance(actual, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= declared.precision - declared.scale
        )
        return integer_digits_fit and actual.scale <= declared.scale
    type_name = declared.simpleString()
    return actual.simpleString() in {type_name, *COMPATIBLE_TYPES.get(type_name, ())}
