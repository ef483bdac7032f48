"""Expressions for JSON records with unknown schemas, represented as Spark variants ("documents")."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterforge.functions.expressions import nested_literal, evaluate_once

# Maps the first three letters of a Spark variant type name to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}
# Match integers that may overflow 64 bits. The prefix is the text since the last match, skipping over strings.
_MANY_DIGITS = r"\d{19}"
_LONG_INTEGER = r"(?<![\w.+-])-?[1-9]\d{18,}+(?![.eE]|\s*:)"
_LONG_INTEGER_WITH_PREFIX = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_INTEGER})[^"])*+)({_LONG_INTEGER})'
)


@cache
def parse_object(column: str) -> Column:
    """Parse a string into a variant. Return null unless it contains exactly one JSON object.

    Very large integers are kept as strings because Spark would round them. Use `parse_shape` to identify them.
    """
    return _parse_json_object(column, long_integer='"$2"')


@cache
def parse_shape(column: str) -> Column:
    """Like `parse_object`, but preserve every value's JSON type by replacing very large integers with 0."""
    return _parse_json_object(column, long_integer=" 0")


def canonical_json(document_col: str, text_col: str) -> Column:
    """Serialize `document_col`, parsed from `text_col`, so that results match exactly when objects are equal."""
    serialized = F.to_json(document_col)
    shape = F.when(
        F.col(text_col).rlike(_MANY_DIGITS),
        F.nullif(F.to_json(parse_shape(text_col)), serialized),
    )
    return F.concat(serialized, F.coalesce(shape, F.lit("")))


def get_json_value(
    document: Column, keys: Sequence[str], data_type: str = "string"
) -> Column:
    """Return the value at a path of literal keys, or null if a key is missing or a parent is not an object."""
    if not any('"' in key for key in keys):
        return F.try_variant_get(
            document, "$" + "".join(f'["{key}"]' for key in keys), data_type
        )
    for key in keys:
        document = _members(document)[key]
    return document.try_cast(data_type)


def flatten_entries(document: Column) -> Column:
    """Return a document's `(key, value)` pairs, flattening nested objects one level to `parent.key`."""

    def flatten_entry(parent: Column) -> Column:
        children = F.transform(
            F.map_entries(_members(parent.value)),
            lambda child: F.struct(
                F.concat(parent.key, F.lit("."), child.key).alias("key"),
                child.value.alias("value"),
            ),
        )
        return F.coalesce(children, F.array(parent))

    return F.flatten(F.transform(F.map_entries(_members(document)), flatten_entry))


@cache
def flat_fields(column: str) -> Column:
    """Return `flatten_entries` as a string map. A nested `a.b` takes precedence over a literal `a.b` key."""

    def entries_to_map(entries: Column) -> Column:
        has_unique_keys = F.size(F.array_distinct(entries.key)) == F.size(entries)
        deduplicated = F.filter(
            entries, lambda entry, i: F.array_position(entries.key, entry.key) == i + 1
        )
        return F.map_from_entries(
            F.when(has_unique_keys, entries).otherwise(deduplicated)
        )

    return evaluate_once(flatten_entries(F.col(column)), entries_to_map).cast(
        "map<string,string>"
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: `string`, `number`, `boolean`, `null`, `array` or `object`."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    return F.coalesce(
        nested_literal(_JSON_TYPES, "map<string,string>")[type_prefix], F.lit("number")
    )


def _parse_json_object(column: str, long_integer: str) -> Column:
    """Parse a single JSON object, replacing each very large integer with `long_integer`.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash appended as a sentinel. Trailing content corrupts or displaces the sentinel.
    """
    rewritten_text = F.regexp_replace(
        column, _LONG_INTEGER_WITH_PREFIX, f"$1{long_integer}"
    )
    text = F.when(F.col(column).rlike(_MANY_DIGITS), rewritten_text).otherwise(
        F.col(column)
    )
    sentinel = F.xxhash64(column)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def extract_object(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return F.when(
        F.ltrim(column, F.lit(" \t\r\n")).startswith("{"),
        evaluate_once(parsed_array, extract_object),
    )


def _members(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")
