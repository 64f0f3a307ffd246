"""Text parsing expressions for CSV records, JSON values, ages, words and filename-safe slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodrome.functions.basics import let, string_array

# One RFC 4180 field and its trailing comma, anchored at the end of the previous match. The possessive quantifiers
# keep matching linear and avoid stack overflows on very long lines.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def parse_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into fields, returning null if its quoting is malformed.

    Spark's CSV reader silently repairs malformed quoting, so it cannot identify the lines to quarantine.
    """

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    matches = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return let(
        matches,
        lambda fields: F.when(
            F.array_join(fields, ",") == line, F.transform(fields, unquote)
        ),
    )


def parse_age(text: Column) -> Column:
    """Parse an age of one to three ASCII digits, returning null for any other text."""
    return F.when(text.rlike(r"\A[0-9]{1,3}\z"), text.try_cast("int"))


def slug(name: Column) -> Column:
    """Build a filename-safe slug: keep ASCII letters, digits, newlines and dots; replace spaces with underscores."""
    return F.replace(
        F.regexp_replace(name, r"[^a-zA-Z0-9 \n.]", ""), F.lit(" "), F.lit("_")
    )


def words(text: Column) -> Column:
    """Split ``text`` on whitespace."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a ``map<string, string>``, preserving key order. Returns null if malformed."""
    # Parsing the value as a single-element array also rejects trailing text after the object.
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    objects = F.from_json(
        wrapped, "array<map<string, string>>", {"allowSingleQuotes": "false"}
    )
    return F.when(F.size(objects) == 1, F.get(objects, 0))


def json_keys(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object in order, or an empty array if it is null or malformed."""
    return F.coalesce(
        F.array_distinct(F.map_keys(parse_json_object(text))), string_array([])
    )


def parse_json_levels(text: Column) -> Column:
    """Parse a JSON array of distinct strings or distinct integers into ``struct<values, numeric>``; null if invalid.

    ``values`` holds the elements as strings in their original order, with numbers formatted without decimals.
    """

    def parse_levels(items: Column) -> Column:
        item_types = F.transform(items, lambda item: F.schema_of_variant(item))
        numbers = items.try_cast("array<decimal(38, 18)>")
        all_strings = F.forall(item_types, lambda item_type: item_type == "STRING")
        all_numeric = F.forall(
            item_types, lambda item_type: item_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        )
        all_integers = F.forall(numbers, lambda x: x == F.floor(x))
        values = F.when(all_strings, items.try_cast("array<string>")).when(
            all_numeric & all_integers,
            numbers.try_cast("array<decimal(20, 0)>").cast("array<string>"),
        )
        is_valid = (F.size(items) > 0) & (
            F.size(F.array_distinct(values)) == F.size(items)
        )
        return F.when(
            is_valid, F.struct(values.alias("values"), all_numeric.alias("numeric"))
        )

    arrays = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast(
        "array<array<variant>>"
    )
    return let(F.when(F.size(arrays) == 1, F.get(arrays, 0)), parse_levels)
