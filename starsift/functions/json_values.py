"""Strict parsing of raw JSON lines, preserving the JSON type of each value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    contains,
    from_json,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    when,
)

# Disable the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(
    line: Column | str, schema: str, mode: str = "PERMISSIVE"
) -> Column:
    """Parse a line with a struct or map ``schema``, returning null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores the rest. Wrapping the line in an array turns
    trailing text into a syntax error or a second element, unless that text closes the array itself. A second
    check wraps the line in an object to reject that case.
    """
    values = from_json(
        concat(lit("["), line, lit("]")),
        f"array<{schema}>",
        STRICT_JSON_OPTIONS | {"mode": mode},
    )
    single_value = transform(
        array(values), lambda parsed: when(size(parsed) == 1, parsed[0])
    )[0]
    is_single_value = json_object_keys(
        concat(lit('{"line":'), line, lit("}"))
    ).isNotNull()
    return when(~contains(line, lit("]")) | is_single_value, single_value)


def parse_json_number_entries(line: Column) -> Column:
    """Parse a JSON object into ordered ``(key, value)`` entries, with null for non-numeric values.

    Variants also preserve types, but a single value that fails to convert nulls the whole object. Instead,
    every string is prefixed with a letter so that only JSON numbers can be cast to double.
    """
    prefixed_line = regexp_replace(line, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    return transform(
        map_entries(parse_json_object(prefixed_line, "map<string, string>")),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("key"),
            entry["value"].try_cast("double").alias("value"),
        ),
    )


def json_string(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string, otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it holds a JSON number, otherwise return null."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )
