"""Canonical JSON encoding, and validation for the subset of JSON Schema used in tool definitions."""

import json
import operator
import re
from collections.abc import Iterator, Mapping

from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_JSON_TYPES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
# Maps each range or length keyword to the JSON type it applies to and the comparison that must hold.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping | bool


def parse_json(text: str) -> object:
    """Parse JSON text, converting whole numbers to integers. Raises `ValueError` if it has no canonical form."""
    try:
        value = json.loads(text, parse_float=_parse_number)
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def to_canonical_json(value: object) -> str:
    """Encode a value as canonical JSON: sorted keys, no extra whitespace, and only the escapes JSON requires."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def is_reference(value: object) -> bool:
    """Return whether a value is `{"$ref": id}`, a reference to the result of the call with that id."""
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )


def find_references(value: object) -> set[str]:
    """Return the call ids referenced in a value, at any nesting depth."""
    ref_ids, stack = set(), [value]
    while stack:
        item = stack.pop()
        if is_reference(item):
            ref_ids.add(item["$ref"])
        elif isinstance(item, dict | list):
            stack.extend(item.values() if isinstance(item, dict) else item)
    return ref_ids


def unknown_keywords(schema: Schema) -> set[str]:
    """Return the schema keywords that `iter_schema_violations` does not support, ignoring annotations."""
    if isinstance(schema, bool):
        return set()
    subschemas = [*schema.get("properties", {}).values(), *schema.get("anyOf", ())]
    subschemas += [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    return (
        set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS - set(_BOUND_KEYWORDS)
    ).union(*map(unknown_keywords, subschemas))


def iter_schema_violations(value: object, schema: Schema) -> Iterator[str]:
    """Yield the schema keywords that a value violates. References are skipped because they are not yet resolved."""
    if schema is False:
        yield "additionalProperties"
    if isinstance(schema, bool) or is_reference(value):
        return
    actual_types = _JSON_TYPES[type(value)]
    expected_type = schema.get("type")
    if expected_type and actual_types.isdisjoint(
        [expected_type] if isinstance(expected_type, str) else expected_type
    ):
        yield "type"
    if "enum" in schema and not any(
        _json_equal(value, option) for option in schema["enum"]
    ):
        yield "enum"
    if "const" in schema and not _json_equal(value, schema["const"]):
        yield "const"
    if "anyOf" in schema and all(
        any(iter_schema_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield "anyOf"
    for keyword in _BOUND_KEYWORDS.keys() & schema.keys():
        target_type, compare = _BOUND_KEYWORDS[keyword]
        if target_type in actual_types and not compare(
            value if target_type == "number" else len(value), schema[keyword]
        ):
            yield keyword
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield "pattern"
    if isinstance(value, list):
        for item in value:
            yield from iter_schema_violations(item, schema.get("items", True))
    if isinstance(value, dict):
        if not value.keys() >= set(schema.get("required", ())):
            yield "required"
        for key, item in value.items():
            yield from iter_schema_violations(
                item,
                schema.get("properties", {}).get(
                    key, schema.get("additionalProperties", True)
                ),
            )


def _parse_number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _json_equal(left: object, right: object) -> bool:
    return left == right and isinstance(left, bool) == isinstance(right, bool)
