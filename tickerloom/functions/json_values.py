"""Strict JSON parsing and serialization.

Objects are parsed into a map of top-level keys to variants, called `fields` here. Unlike a struct, the map
distinguishes a missing field from a null one and the number 1 from the string "1", which field-level merges rely on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    parse_json,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from tickerloom.functions.numbers import finite, parse_decimal
from tickerloom.functions.times import (
    ISO_OUTPUT_FORMAT,
    from_epoch_seconds,
    parse_instant,
)

READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": ISO_OUTPUT_FORMAT,
}

# Spark stops parsing after the first JSON value and ignores trailing content. Wrapping the input in an array that must
# end with this sentinel forces it to parse everything, so trailing content is an error. The sentinel is random so that
# no input can close the array early by including it.
END_MARKER = uuid.uuid4().hex
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _append_end_marker(json_text: Column) -> Column:
    return concat(lit("["), json_text, lit(f',{{"{END_MARKER}":0}}]'))


def _deduplicate_keys(fields: Column) -> Column:
    keys = map_keys(fields)
    last_entries = F.filter(
        map_entries(fields),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), fields).otherwise(
        map_from_entries(last_entries)
    )


def with_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into a `fields` column, which is null unless the input is exactly one well-formed JSON object.

    The JSON is parsed once, however many filters and columns use the result. Duplicate keys keep their last value.
    For nested objects, Spark supports this only through a session config, which this function enables.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")

    def extract_single_object(values: Column) -> Column:
        is_single_object = (size(values) == 2) & map_contains_key(
            get(values, 1), END_MARKER
        )
        return when(is_single_object, _deduplicate_keys(get(values, 0)))

    parsed = from_json(
        _append_end_marker(col(json_col)), "array<map<string,variant>>", READ_OPTIONS
    )
    return df.select(
        "*",
        explode_outer(transform(array(parsed), extract_single_object)).alias("fields"),
    )


def with_sorted_keys(df: DataFrame, json_col: str) -> DataFrame:
    """Rewrite the well-formed JSON objects in `json_col` with sorted keys. Duplicate keys keep their last value."""
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    return df.withColumn(json_col, to_json(parse_json(json_col)))


def is_json(json_text: Column) -> Column:
    """Check whether a string is exactly one well-formed JSON value of any type. Use on `with_json_fields` output."""
    values = try_parse_json(_append_end_marker(json_text))
    return try_variant_get(values, f"$[1]['{END_MARKER}']", "int").isNotNull()


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def as_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column, data_type: str = "double") -> Column:
    """Return the variant's value if it is a finite JSON number, otherwise null. Integer types truncate the fraction."""
    number = value.try_cast(data_type)
    return when(is_number(value), finite(number) if data_type == "double" else number)


def cast_strict(value: Column, data_type: str) -> Column:
    """Cast a variant to `data_type`, or return null if its JSON type does not match."""
    if data_type == "timestamp":
        return as_instant(value)
    return as_string(value) if data_type == "string" else as_number(value, data_type)


def cast_number_lenient(value: Column) -> Column:
    """Cast a variant to a double if it is a finite number or numeric string, otherwise return null."""
    return parse_decimal(value.try_cast("string"))


def as_instant(value: Column) -> Column:
    """Convert a variant of numeric epoch seconds or an ISO 8601 string to a timestamp, otherwise return null."""
    epoch_timestamp = from_epoch_seconds(value.try_cast("double"))
    return when(is_number(value), epoch_timestamp).otherwise(
        parse_instant(value.try_cast("string"))
    )


def apply_schema(fields: Column, schema: str) -> Column:
    """Cast `fields` to a struct with the given DDL schema. Only the mismatched values become null, at any depth."""
    struct_type = StructType.fromDDL(schema)
    return struct(
        *(
            fields[field.name].try_cast(field.dataType).alias(field.name)
            for field in struct_type
        )
    )


def to_json_object(*cols: Column | str) -> Column:
    """Serialize the columns as a JSON object with explicit nulls and ISO 8601 timestamps in UTC."""
    return to_json(struct(*cols), WRITE_OPTIONS)
