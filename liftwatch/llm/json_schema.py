"""Validate JSON values against a JSON Schema using built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    to_json,
    transform,
    when,
)

# Regex that identifies each JSON type from a value's canonical serialization.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^(true|false)",
    "null": "^null",
    "number": r"^-?\d",
}
_SUPPORTED_KEYWORDS = {
    *(
        "type",
        "enum",
        "minimum",
        "maximum",
        "minLength",
        "maxLength",
        "pattern",
        "items",
        "minItems",
        "maxItems",
    ),
    *(
        "properties",
        "required",
        "additionalProperties",
        "$schema",
        "title",
        "description",
        "default",
        "examples",
    ),
}


def schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """What is wrong with a variant, as an array of texts like ``$.city: required``. An absent value has no faults.

    A schema with a keyword that isn't checked is refused, so that nothing passes unseen.
    """
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties must be true or false at {path}")
    canonical = to_json(value)

    def cast_if_type(json_type: str, spark_type: str) -> Column:
        return when(
            canonical.rlike(_TYPE_PATTERNS[json_type]), value.try_cast(spark_type)
        )

    number = cast_if_type("number", "double")
    text = cast_if_type("string", "string")
    items = cast_if_type("array", "array<variant>")
    fields = cast_if_type("object", "map<string, variant>")
    properties = schema.get("properties", {})

    def has_type(json_type: str) -> Column:
        return (
            (number % 1).eqNullSafe(0)
            if json_type == "integer"
            else canonical.rlike(_TYPE_PATTERNS[json_type])
        )

    def equals(choice: object) -> Column:
        if type(choice) in (int, float):
            return number.eqNullSafe(choice)
        return canonical == to_json(parse_json(lit(json.dumps(choice))))

    validators = {
        "type": lambda types: reduce(
            or_,
            map(has_type, [types] if isinstance(types, str) else types),
            value.isNull(),
        ),
        "enum": lambda choices: reduce(or_, map(equals, choices), value.isNull()),
        "minimum": lambda minimum: number >= minimum,
        "maximum": lambda maximum: number <= maximum,
        "minLength": lambda min_length: length(text) >= min_length,
        "maxLength": lambda max_length: length(text) <= max_length,
        "pattern": text.rlike,
        "minItems": lambda min_items: array_size(items) >= min_items,
        "maxItems": lambda max_items: array_size(items) <= max_items,
        "additionalProperties": lambda allowed: lit(allowed)
        | forall(map_keys(fields), lambda k: k.isin(*properties)),
    }
    keyword_errors = [
        when(~validators[keyword](schema[keyword]), f"{path}: {keyword}")
        for keyword in validators
        if keyword in schema
    ]
    required_errors = [
        when(~map_contains_key(fields, n), f"{path}.{n}: required")
        for n in schema.get("required", ())
    ]
    nested_errors = [
        schema_violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    if "items" in schema:
        item_errors = flatten(
            transform(
                items,
                lambda item: schema_violations(item, schema["items"], f"{path}[]"),
            )
        )
        nested_errors.append(coalesce(array_distinct(item_errors), array()))
    return concat(
        array_compact(array(*keyword_errors, *required_errors)).cast("array<string>"),
        *nested_errors,
    )
