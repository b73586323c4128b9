"""Canonical JSON serialisation and JSON Schema validation of tool call arguments."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each constraint keyword to the JSON type it applies to and the predicate a value must satisfy.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def to_canonical_json(value: Any) -> str:
    """Serialise a value to JSON with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_arguments(text: str | None) -> dict | None:
    """Parse a JSON object, reading whole numbers as integers. Null or blank text parses as ``{}``.

    Returns None for any other input, and for duplicate keys, non-finite numbers and lone surrogates.
    """
    try:
        value = json.loads(
            (text or "").strip() or "{}",
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_parse_number,
        )
        to_canonical_json([value]).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def require_supported_schema(schema: Schema) -> None:
    """Raise ValueError if a schema has keywords or types unknown to ``find_schema_violations``."""
    if isinstance(schema, bool):
        return
    unsupported = (
        schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    )
    unsupported |= set(_allowed_types(schema)) - _JSON_TYPES.keys()
    if unsupported:
        raise ValueError(f"not supported in a schema: {', '.join(sorted(unsupported))}")
    nested_schemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]
    for subschema in (
        *nested_schemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        require_supported_schema(subschema)


def find_schema_violations(
    value: Any, schema: Schema, path: str = "$"
) -> Iterator[str]:
    """Yield the JSON path and failing keyword of each schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path} not allowed"]
        return
    if not any(
        type(value) in _JSON_TYPES[type_name] for type_name in _allowed_types(schema)
    ):
        yield f"{path} type"
    if "enum" in schema and not any(
        _json_equals(value, choice) for choice in schema["enum"]
    ):
        yield f"{path} enum"
    if "anyOf" in schema and all(
        any(find_schema_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    for keyword, (type_name, is_valid) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[type_name]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key} required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key, item in sorted(value.items()):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from find_schema_violations(item, subschema, f"{path}.{key}")


def _allowed_types(schema: Mapping[str, Any]) -> list[str]:
    type_names = schema.get("type", _JSON_TYPES)
    return [type_names] if isinstance(type_names, str) else list(type_names)


def _json_equals(left: Any, right: Any) -> bool:
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    fields = dict(pairs)
    if len(fields) < len(pairs):
        raise ValueError("repeated key")
    return fields
