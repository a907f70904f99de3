"""Validate JSON values against a JSON Schema using column expressions over Spark's variant type."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns matching the start of each JSON type's canonical text or, for integers, the entire text.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": r'^"',
    "number": r"^[-0-9]",
    "integer": r"^-?[0-9]+(\.0)?$",
    "boolean": r"^[tf]",
    "null": r"^n",
}
_SUPPORTED_KEYWORDS = """
    type enum const minimum maximum minLength maxLength pattern minItems maxItems items
    properties required additionalProperties $schema title description default examples format
""".split()


def _error_unless(condition: Column, *message_parts: Column | str) -> Column:
    message = F.concat(*(F.lit(part) for part in message_parts))
    return F.when(~condition, F.array(message))


def _object_checks(value: Column, schema: Mapping, path: Column) -> Iterator[Column]:
    members = F.try_variant_get(value, "$", "map<string, variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield _error_unless(
            F.map_contains_key(members, name), path, f".{name}: required"
        )
    for name, subschema in properties.items():
        yield find_violations(
            F.try_element_at(members, F.lit(name)),
            subschema,
            F.concat(path, F.lit(f".{name}")),
        )
    if (extra_schema := schema.get("additionalProperties", True)) is not True:
        extras = F.filter(
            F.map_entries(members), lambda member: ~member.key.isin(*properties)
        )
        yield F.flatten(
            F.transform(
                extras,
                lambda member: find_violations(
                    member.value, extra_schema, F.concat_ws(".", path, member.key)
                ),
            )
        )


def _checks(value: Column, schema: Mapping, path: Column) -> Iterator[Column]:
    """Yield an array of error messages per keyword; null if the check passes or does not apply to the value's type."""
    text = F.to_json(value)
    string = F.when(
        text.rlike(_TYPE_PATTERNS["string"]), F.try_variant_get(value, "$", "string")
    )
    items = F.try_variant_get(value, "$", "array<variant>")
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield _error_unless(
            text.rlike("|".join(_TYPE_PATTERNS[name] for name in type_names)),
            path,
            ": type",
        )
    for keyword, allowed in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema:
            choices = (
                F.to_json(F.parse_json(F.lit(json.dumps(choice)))) for choice in allowed
            )
            yield _error_unless(
                F.when(text.isNotNull(), text.isin(*choices)), path, f": {keyword}"
            )
    if "pattern" in schema:
        yield _error_unless(string.rlike(schema["pattern"]), path, ": pattern")
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", text.try_cast("double")),
        ("minLength", "maxLength", F.length(string)),
        ("minItems", "maxItems", F.array_size(items)),
    ):
        if min_keyword in schema:
            yield _error_unless(actual >= schema[min_keyword], path, f": {min_keyword}")
        if max_keyword in schema:
            yield _error_unless(actual <= schema[max_keyword], path, f": {max_keyword}")
    if "items" in schema:
        yield F.flatten(
            F.transform(
                items,
                lambda item, i: find_violations(
                    item, schema["items"], F.format_string("%s[%d]", path, i)
                ),
            )
        )
    yield from _object_checks(value, schema, path)


def find_violations(
    value: Column, schema: Mapping | bool, path: Column | str = "$"
) -> Column:
    """Return an array of a variant's validation errors, such as ``$.limit: maximum``; empty for a missing value.

    Raises ``ValueError`` if the schema uses an unsupported keyword, so no constraint is silently skipped.
    """
    no_errors = F.array().cast("array<string>")
    if isinstance(schema, bool):
        return F.coalesce(
            _error_unless(value.isNull() | F.lit(schema), path, ": not allowed"),
            no_errors,
        )
    if unsupported := sorted(set(schema).difference(_SUPPORTED_KEYWORDS)):
        raise ValueError(f"Unsupported JSON Schema keywords: {', '.join(unsupported)}")
    return F.concat(
        no_errors,
        *(
            F.coalesce(check, no_errors)
            for check in _checks(value, schema, F.lit(path))
        ),
    )
