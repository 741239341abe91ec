"""Strict JSON parsing. By default, ``from_json`` ignores trailing text and returns partial results."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.once import null_unless

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_END_SENTINEL = uuid.uuid4().hex

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^":]++|:\s*+(?![-0-9]))*+:\s*+)({_NUMBER_PATTERN})'
)
_TEXT_FIELDS_ONLY_PATTERN = r'\A(?>[^:]*: ?["n])*+[^:]*\z'


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as the DDL type ``schema``. Return null unless the entire input is one JSON value of that type.

    The input is wrapped as the first of two entries in an object. The second has a random sentinel key, so the
    parser finds exactly these two keys only when there is no trailing content after the value.
    """
    wrapped = F.concat(
        F.lit('{"entries":{"value":'), text, F.lit(',"' + _END_SENTINEL + '":null}}')
    )
    parsed = null_unless(
        F.from_json(
            wrapped,
            f"entries map<string,{schema}>, rejected string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda result: result["rejected"].isNull()
        & (F.map_keys(result["entries"]) == F.lit(["value", _END_SENTINEL])),
    )
    return parsed["entries"]["value"]


def parse_object_array(text: Column, object_schema: str) -> Column:
    """Parse ``text`` as a single JSON array containing only objects. Return null for any other input."""
    return null_unless(
        parse_json_strict(text, f"array<{object_schema}>"),
        lambda items: F.forall(items, F.isnotnull),
    )


def has_only_text_fields(text: Column) -> Column:
    """Check cheaply whether every JSON field is a string or null. False negatives are possible."""
    return text.rlike(_TEXT_FIELDS_ONLY_PATTERN)


def quote_numbers(text: Column) -> Column:
    """Quote numeric field values so that ``1.50`` and ``1e3`` keep their original formatting when read as strings."""
    return F.when(has_only_text_fields(text), text).otherwise(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    )


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def filter_json_strings(values: Column) -> Column:
    """Return the JSON strings in an array of variants."""
    return F.filter(values, is_string).cast("array<string>")
