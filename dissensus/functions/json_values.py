"""Strict JSON parsing: values that don't fully match the expected schema parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_FLAT_ARRAY_PATTERN = r"\A[ \t\r\n]*+\[[-0-9, \t\r\n]*+\][ \t\r\n]*+\z"


def parse_int_array(text: Column) -> Column:
    """Parse a complete JSON array of 32-bit integers."""
    # The pattern rejects null elements and trailing text, both of which from_json accepts.
    return F.when(
        text.rlike(_FLAT_ARRAY_PATTERN),
        F.from_json(text, "array<int>", _STRICT_JSON_OPTIONS),
    )


def parse_strict_object(text: Column, value_type: str) -> Column:
    """Parse a single JSON object into a map, returning null if there is trailing content.

    from_json stops after the first value. To detect trailing content, the text is wrapped in an
    array whose second element must be a sentinel derived from a hash of the text.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"'), sentinel, F.lit('":null}]'))
    parsed = F.from_json(
        wrapped, f"array<map<string, {value_type}>>", _STRICT_JSON_OPTIONS
    )

    def unwrap(elements: Column) -> Column:
        is_valid = (F.size(elements) == 2) & F.map_contains_key(
            F.get(elements, 1), sentinel
        )
        return F.when(is_valid, F.get(elements, 0))

    # Bind the result to a lambda variable so the text is parsed only once, however often it is referenced.
    return F.transform(F.array(parsed), unwrap)[0]


def deduplicate_map_entries(mapping: Column) -> Column:
    """Return a map's entries, keeping the last occurrence of each duplicate key."""
    keys = F.map_keys(mapping)
    entries = F.map_entries(mapping)

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last)).otherwise(entries)


def _drop_duplicate_keys(mapping: Column, depth: int) -> Column:
    """Serialize a map with `$`-prefixed strings to JSON, keeping the last value per key down to `depth` levels."""

    def serialize_entry(entry: Column) -> Column:
        key = F.regexp_extract(
            F.to_json(F.array(F.substr(entry["key"], F.lit(2)))), r"(?s)\[(.*)\]", 1
        )
        value = F.when(entry["value"].startswith("$"), '""')
        if depth > 1:
            nested = _drop_duplicate_keys(
                F.from_json(
                    entry["value"], "map<string, string>", _STRICT_JSON_OPTIONS
                ),
                depth - 1,
            )
            value = value.when(entry["value"].startswith("{"), nested)
        return F.concat(
            key, F.lit(":"), value.otherwise(F.coalesce(entry["value"], F.lit("null")))
        )

    def serialize_object(parsed: Column) -> Column:
        return F.concat(
            F.lit("{"),
            F.array_join(
                F.transform(deduplicate_map_entries(parsed), serialize_entry), ","
            ),
            F.lit("}"),
        )

    return F.transform(F.array(mapping), serialize_object)[0]


def parse_nested_numbers(text: Column, depth: int) -> Column:
    """Parse objects nested `depth` levels with numeric leaves. Values overridden by a duplicate key can be any type.

    If the text doesn't match the schema, it is parsed level by level and retried without the overridden values.
    That parsing strips the quotes from strings, so each string is first prefixed with `$` to identify it.
    """
    value_type = "map<string, " * (depth - 1) + "double" + ">" * (depth - 1)
    prefixed = parse_strict_object(
        F.regexp_replace(text, _STRING_PATTERN, r'"\$$1"'), "string"
    )
    fallback = F.transform(
        F.array(_drop_duplicate_keys(prefixed, depth)),
        lambda deduped: parse_strict_object(deduped, value_type),
    )
    return F.coalesce(parse_strict_object(text, value_type), fallback[0])
