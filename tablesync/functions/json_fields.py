"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` alone is too permissive for validation: it reads ``1`` and ``"1"`` as the same string,
cannot distinguish a missing field from a null one, and ignores content after the first value. The
input is therefore preprocessed: a tilde is inserted after each string's opening quote, and ``null``
becomes the string ``null~``. Each field is then read as a string *token* that encodes its type.

Two parser limits are not configurable: it rejects very long field names and cannot read deeply
nested values as tokens. For inputs long enough to hit these limits, long names are rewritten as
values, and nested containers are emptied once the input has been validated.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_remove,
    btrim,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    struct,
    substr,
    transform,
    when,
)

from tablesync.functions.rows import first_matching_label, let

_MARKER = "~"
NULL_TOKEN = "null" + _MARKER

# Also match unterminated strings; otherwise each escaped quote in one would start a new search.
_STRING_OR_NULL = r'(?s)"((?:[^"\\]++|\\.?)*+)"?|(null)(?!\s*:)'

_MAX_SAFE_LENGTH = 1500
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_STRING = r'"(?:[^"\\]|\\.){0,%d}+"' % _MAX_SAFE_LENGTH
_UP_TO_LONG_NAME = rf'(?s)\G((?:[^"]++|{_STRING}(?!\s*:)|{_SHORT_STRING})*+)({_STRING})'
_UP_TO_BRACKET = rf'(?s)(?:[^"\[\]{{}}]++|{_STRING})*+.'
# A field with a long name is split into two consecutive fields holding its name and its value.
_LONG_NAME, _LONG_NAMED = "name", "value"

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# Spark's numeric casts are strict enough, but casts to these types are too permissive for JSON.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "boolean": "(true|false)",
    "date": f"{_MARKER}({_DATE})",
    "timestamp_ntz": _MARKER
    + "("
    + _DATE
    + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)",
}
_NUMERIC_TYPES = ("bigint", "int", "smallint", "tinyint", "decimal", "double", "float")


def extract_named_tokens(json_text: Column, field_names: Sequence[str]) -> Column:
    """Return a struct with the token of each requested field, or null for missing fields.

    Duplicate keys resolve to the last value. The struct is null unless ``json_text`` is exactly one
    JSON object. Use ``get_token`` to access its fields.
    """
    fields_ddl = ", ".join(f"`{_MARKER}{name}`: string" for name in field_names)
    return _parse_single_object(json_text, f"struct<{fields_ddl}, `end`: string>")


def get_token(tokens: Column, name: str) -> Column:
    return tokens[_MARKER + name]


def extract_all_tokens(json_text: Column) -> Column:
    """Return an array with the ``name`` and ``token`` of every field.

    Duplicate keys resolve to the last value. The array is null unless ``json_text`` is exactly one
    JSON object.
    """

    def reverse_fields(fields: Column) -> Column:
        def resolve_name(name: Column, index: Column) -> Column:
            return when(name == _LONG_NAMED, map_values(fields)[index - 1]).otherwise(
                name
            )

        names = transform(map_keys(fields), resolve_name)
        return array(reverse(names), reverse(map_values(fields)))

    def deduplicate_fields(names_and_tokens: Column) -> Column:
        names = names_and_tokens[0]
        tokens = names_and_tokens[1]

        def build_entry(name: Column) -> Column:
            token = element_at(tokens, array_position(names, name).cast("int"))
            return struct(
                token_value(name, "string").alias("name"), token.alias("token")
            )

        return transform(array_remove(array_distinct(names), _LONG_NAME), build_entry)

    return let(
        let(_parse_single_object(json_text, "map<string, string>"), reverse_fields),
        deduplicate_fields,
    )


def _parse_single_object(json_text: Column, object_type: str) -> Column:
    def empty_nested_if_valid(rewritten: Column) -> Column:
        return when(
            _parse_with_sentinel(rewritten, "struct<`end`: string>").isNotNull(),
            _empty_nested_containers(rewritten),
        )

    marked = regexp_replace(json_text, _STRING_OR_NULL, f'"$2{_MARKER}$1"')
    rewritten = regexp_replace(
        marked, _UP_TO_LONG_NAME, f'$1"{_LONG_NAME}":$2,"{_LONG_NAMED}"'
    )
    is_long = octet_length(json_text) > _MAX_SAFE_LENGTH
    return _parse_with_sentinel(
        when(is_long, let(rewritten, empty_nested_if_valid)).otherwise(marked),
        object_type,
    )


def _empty_nested_containers(valid_object: Column) -> Column:
    """Return the JSON object with all nested arrays and objects emptied."""

    def consume_segment(acc: Column, segment: Column) -> Column:
        bracket = right(segment, lit(1))
        depth = acc.depth + when(bracket.isin("[", "{"), 1).otherwise(-1)
        text = (
            when(acc.depth <= 1, concat(acc.text, segment))
            .when(depth == 1, concat(acc.text, bracket))
            .otherwise(acc.text)
        )
        return struct(depth.alias("depth"), text.alias("text"))

    trimmed = btrim(valid_object, lit(" \t\r\n"))
    initial = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(
        regexp_extract_all(trimmed, lit(_UP_TO_BRACKET), 0), initial, consume_segment
    ).text


def _parse_with_sentinel(marked: Column, object_type: str) -> Column:
    """Parse the marked JSON with a sentinel object appended.

    The sentinel's field name has no marker, so the input cannot spoof it. Finding the sentinel as
    the second element proves that the input contained exactly one value.
    """
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":1}]}'))

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["broken"].isNull() & get(parsed["items"], 1)["end"].isNotNull()
        )
        return when(is_valid, get(parsed["items"], 0))

    schema = f"items array<{object_type}>, broken string"
    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def token_type(token: Column) -> Column:
    """Return the name of the token's JSON type."""
    type_conditions = {
        "null": token == NULL_TOKEN,
        "string": token.startswith(_MARKER),
        "object": token.startswith("{"),
        "array": token.startswith("["),
        "boolean": token.isin("true", "false"),
    }
    return first_matching_label(type_conditions, otherwise="number")


def token_value(token: Column, sql_type: str) -> Column:
    """Cast the token to ``sql_type``. Nulls, type mismatches and out-of-range values yield null."""
    if sql_type == "string":
        return when(token.startswith(_MARKER), substr(token, lit(2)))
    if sql_type in _TYPE_PATTERNS:
        text = regexp_extract(token, rf"\A{_TYPE_PATTERNS[sql_type]}\z", 1)
        return when(token != NULL_TOKEN, text.try_cast(sql_type))
    if sql_type.partition("(")[0] in _NUMERIC_TYPES:
        return when(token != NULL_TOKEN, token.try_cast(sql_type))
    raise ValueError(f"Columns of type {sql_type} cannot be read from JSON payloads")
