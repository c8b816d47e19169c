"""Decoding and encoding of JSON events. Malformed input never raises an error."""

import json
import re
import secrets
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids and the timestamp are read as strings to accept both quoted and unquoted numbers. The
# transaction id is read as a double to accept 4000, 4000.0 and values beyond 32 bits.
PAYLOAD_TYPE = "struct<itemid:string, visitorid:string, event:string, transactionid:double, timestamp:string>"

MILLIS_PATTERN = r"\A[0-9]{1,13}\z"
MAX_EXACT_DOUBLE = float(2**53)
# Disable Spark's non-standard JSON extensions and allow very long ids sent as unquoted numbers.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": "100000",
}

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_INTEGER = "-?(?:0|[1-9][0-9]*+)"
JSON_EXPONENT = "[eE][+-]?[0-9]++"
# Matches a string field sent as an unquoted number with a decimal point or exponent, which the parser would reformat.
BARE_DECIMAL = (
    r'("(?:itemid|visitorid|event)"\s*+:\s*+)'
    rf"({JSON_INTEGER}(?:\.[0-9]++(?:{JSON_EXPONENT})?|{JSON_EXPONENT}))(?=\s*+[,}}])"
)
# Randomly generated per process and never persisted, so producers cannot forge it.
NUMBER_SENTINEL = secrets.randbits(52)


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse `text` as an object or array of objects; return null unless it is exactly one JSON value matching `schema`.

    `from_json` alone ignores trailing garbage and returns an object with null fields for malformed
    input. To detect both, the text is wrapped in an array and must be directly followed by a sentinel:
    a value of the same type whose first field holds `NUMBER_SENTINEL`.
    """
    sentinel_field = (
        field_match[1] if (field_match := re.search(r"struct<(\w+)", schema)) else "end"
    )
    is_array = schema.startswith("array")
    sentinel = {sentinel_field: NUMBER_SENTINEL}

    def ends_with_sentinel(values: Column) -> Column:
        last = F.get(F.get(values, 1), 0) if is_array else F.get(values, 1)
        return (F.size(values) == 2) & (
            last[sentinel_field].try_cast("bigint") == NUMBER_SENTINEL
        )

    with_quoted_decimals = (
        F.regexp_replace(text, BARE_DECIMAL, '$1"$2"')
        if PAYLOAD_TYPE in schema
        else text
    )
    wrapped_json = F.concat(
        F.lit("["),
        with_quoted_decimals,
        F.lit(f",{json.dumps([sentinel] if is_array else sentinel)}]"),
    )
    return F.get(
        _null_unless(
            F.from_json(wrapped_json, f"array<{schema}>", JSON_OPTIONS),
            ends_with_sentinel,
        ),
        0,
    )


def parse_object_array(
    text: Column | str, element_schema: str = PAYLOAD_TYPE
) -> Column:
    """Parse `text` as an array of objects, returning null for any other input."""
    return _null_unless(
        parse_json_strict(text, f"array<{element_schema}>"),
        lambda elements: ~F.exists(elements, F.isnull),
    )


def split_json_array(json_array: Column | str) -> Column:
    """Split a well-formed JSON array into one JSON string per element, preserving numeric literals.

    Numbers are temporarily encoded as sentinel-prefixed strings so the parser does not round them.
    """
    next_number_pattern = rf'\G((?:{JSON_STRING}|[^"0-9-]++)*+)([0-9-][0-9eE.+-]*+)'
    escaped_json = F.regexp_replace(
        json_array, next_number_pattern, f'$1"{NUMBER_SENTINEL}:$2"'
    )
    elements = F.from_json(escaped_json, "array<string>", JSON_OPTIONS)
    return F.transform(
        elements,
        lambda element: F.regexp_replace(
            element, f'"{NUMBER_SENTINEL}:([^"]++)"', "$1"
        ),
    )


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `value` if it satisfies `predicate`, else null. Filtering a one-element array evaluates `value` only once."""
    return F.get(F.filter(F.array(value), predicate), 0)


def may_contain(text: Column, *substrings: str) -> Column:
    """Return false only if JSON `text` cannot contain any of the plain `substrings`. This prefilter is far cheaper than parsing.

    Any character can be written as a Unicode escape, so text containing one always passes.
    """
    return reduce(or_, (text.contains(substring) for substring in (*substrings, "\\u")))


def epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds, returning null unless `text` is a positive integer of at most 13 plain digits."""
    millis = text.try_cast("bigint")
    return F.when(text.rlike(MILLIS_PATTERN) & (millis > 0), millis)


def to_exact_bigint(number: Column) -> Column:
    """Cast a double to bigint if it is an integer in the exactly representable range, else return null."""
    return F.when(
        (F.abs(number) < MAX_EXACT_DOUBLE) & (number == F.rint(number)),
        number.try_cast("bigint"),
    )


def translate(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair)), key
    )


def encode_event() -> Column:
    """Serialize an archive row as a JSON message, with the timestamp in epoch milliseconds.

    JSON does not support NaN or infinity, so non-finite transaction ids are written as null.
    """
    transaction_id = F.col("transactionid")
    fields = F.struct(
        "itemid",
        "visitorid",
        "event",
        F.when(F.abs(transaction_id) < float("inf"), transaction_id).alias(
            "transactionid"
        ),
        F.unix_millis("timestamp").alias("timestamp"),
    )
    return F.to_json(fields, {"ignoreNullFields": "false"})


def set_json_timestamp(json_object: Column, millis: Column) -> Column:
    """Set the top-level `timestamp` of a well-formed JSON object, preserving all other fields verbatim.

    Values are not parsed. The text is split into tokens after each bracket, brace and comma outside
    string literals, then reassembled without the tokens of the old timestamp field.
    """
    timestamp_key_pattern = "".join(
        rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in "timestamp"
    )

    def consume_token(state: Column, token: Column) -> Column:
        starts_field = (state["depth"] == 1) & token.rlike(r'\A\s*"')
        keep = F.when(
            starts_field, ~token.rlike(rf'\A\s*"{timestamp_key_pattern}"')
        ).otherwise(state["keep"])
        delimiter = F.substring(token, -1, 1)
        depth = state["depth"] + F.when(delimiter == ",", 0).when(
            delimiter.isin("{", "["), 1
        ).otherwise(-1)
        text = F.concat_ws("", state["text"], F.when(keep, token))
        return F.struct(depth.alias("depth"), keep.alias("keep"), text.alias("text"))

    unclosed_json = F.regexp_replace(json_object, r"\}\s*\z", ",")
    tokens = F.regexp_extract_all(
        unclosed_json, F.lit(rf'(?:{JSON_STRING}|[^"\[\]{{}},]++)*+[\[\]{{}},]'), 0
    )
    initial_state = F.struct(
        F.lit(0).alias("depth"), F.lit(False).alias("keep"), F.lit("{").alias("text")
    )
    return F.concat(
        F.aggregate(tokens, initial_state, consume_token)["text"],
        F.lit('"timestamp":'),
        millis.cast("string"),
        F.lit("}"),
    )
