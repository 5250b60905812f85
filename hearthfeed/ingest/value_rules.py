"""Allowed values, formats and ranges that a listing should satisfy in addition to its schema.

Ingest accepts listings that violate these rules, because rejecting them would drop real offers. The rules are
checked separately so violations can be reported to the sender. Pass custom rules if the sender's rules differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.json_text import plain_decimal_sql
from hearthfeed.functions.sql import array_sql, full_match_sql, text_sql
from hearthfeed.functions.validation import NO_ERRORS_SQL, schema_errors_sql
from hearthfeed.ingest.feeds import EXPORTS
from hearthfeed.ingest.versions import PAYLOAD_TYPES
from hearthfeed.operators.rows import with_column_once
from hearthfeed.schema.fields import Kind, Schema, get_json_paths, to_struct_ddl
from hearthfeed.schema.listing import (
    ENERGY_LABELS,
    EXPORT_SCHEMA,
    LISTING_SCHEMA,
    PROPERTY_TYPES,
    TRANSACTION_TYPES,
)

_KIND_DESCRIPTIONS = {
    Kind.TEXT: "a string",
    Kind.UUID: "a UUID",
    Kind.TIME: "a time with an offset",
    Kind.DATE: "a date",
    Kind.BOOL: "true or false",
    Kind.INT: "a whole number",
    Kind.REAL: "a number",
    Kind.NUMBER: "a number",
    Kind.OBJECT: "an object",
    Kind.ARRAY: "an array",
}
_MAX_INT = 2**31 - 1
_MAX_AREA = 100_000_000


@dataclass(frozen=True)
class ValueRule:
    """A constraint on the non-null values at `path`, where `[]` matches every element of an array.

    `test` and `shown` are SQL expressions over a value named `sent`: `test` is true if the value is valid,
    and `shown` formats it for the violation report.
    """

    path: str
    code: str
    expected: str
    test: str
    shown: str = "sent"


def one_of(path: str, values: Sequence[str]) -> ValueRule:
    """Require the string at `path` to be exactly one of `values`."""
    condition = f"sent IN ({', '.join(map(text_sql, values))})"
    return ValueRule(path, "unknown_value", f"one of {', '.join(values)}", condition)


def formatted(path: str, expected: str, pattern: str) -> ValueRule:
    """Require the string at `path` to fully match `pattern`. `expected` describes the format in the report."""
    return ValueRule(path, "bad_format", expected, full_match_sql("sent", pattern))


def between(path: str, low: int, high: int) -> ValueRule:
    """Require the number at `path` to be between `low` and `high`, inclusive."""
    condition = f"sent BETWEEN {low} AND {high}"
    return ValueRule(
        path, "out_of_range", f"{low} to {high}", condition, plain_decimal_sql("sent")
    )


_URL_FORMAT = ("an http or https URL", r"https?://[^\s/]+\S*")
_EMAIL_FORMAT = ("an email address", r"[^\s@]+@[^\s@.]+(?:\.[^\s@.]+)++")
_PHONE_FORMAT = ("a number in international form", r"\+[1-9]\d{6,14}")
_AREA_FIELDS = ("balconyArea", "terraceArea", "landArea", "livingRoomArea")
_COUNT_FIELDS = (
    "room",
    "bedroom",
    "bathroom",
    "showerRoom",
    "toilet",
    "floor",
    "balcony",
    "terrace",
)
_HASH_FIELDS = ("averageHash", "differenceHash", "perceptualHash")

DEFAULT_RULES = (
    one_of("property.type", PROPERTY_TYPES),
    one_of("transaction.type", TRANSACTION_TYPES),
    one_of("status.current", ("available", "reserved", "removed")),
    one_of("energy.dpe.label", ENERGY_LABELS),
    one_of("energy.ges.label", ENERGY_LABELS),
    formatted("source.url", *_URL_FORMAT),
    formatted("publisher.feesUrl", *_URL_FORMAT),
    formatted("publisher.email", *_EMAIL_FORMAT),
    formatted("publisher.phone", *_PHONE_FORMAT),
    formatted("publisher.siren", "9 digits", r"\d{9}"),
    formatted("publisher.siret", "14 digits", r"\d{14}"),
    formatted("contact.email", *_EMAIL_FORMAT),
    formatted("contact.phone", *_PHONE_FORMAT),
    formatted("location.department", "a department code", r"\d{2,3}|2[AB]"),
    formatted("location.postcode", "5 digits", r"\d{5}"),
    formatted("location.city.inseeCode", "a town code", r"(?:\d\d|2[AB])\d{3}"),
    formatted("media.images[].url", *_URL_FORMAT),
    *(
        formatted(f"media.images[].{name}", "16 hex digits", r"\p{XDigit}{16}")
        for name in _HASH_FIELDS
    ),
    between("location.latitude", -90, 90),
    between("location.longitude", -180, 180),
    between("property.area", 1, _MAX_AREA),
    *(between(f"property.{name}", 0, _MAX_AREA) for name in _AREA_FIELDS),
    *(between(f"property.{name}Count", 0, 1000) for name in _COUNT_FIELDS),
    between("property.constructionYear", 1000, 2100),
    between("property.renovationYear", 1000, 2100),
    between("transaction.price.current", 1, _MAX_INT),
    between("transaction.price.initial", 1, _MAX_INT),
    between("transaction.price.history[].value", 1, _MAX_INT),
    between("media.images[].position", 0, _MAX_INT),
)


def find_rule_violations(
    events: DataFrame, rules: Sequence[ValueRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per malformed JSON body, missing or invalid field, and rule violation.

    Listings are validated independently, so the rules also apply to the schema-valid items of an invalid export.
    Paths are relative to the listing at `item_pos`, or to the body when `item_pos` is null.
    """
    is_export = f"event_type = {text_sql(EXPORTS.name)}"
    items = "coalesce(try_variant_get(document, '$.items', 'array<variant>'), array())"
    listings = f"CASE WHEN document IS NULL THEN array() WHEN {is_export} THEN {items} ELSE array(document) END"
    # Position 0 holds the body itself, to report errors outside its listings.
    exploded_df = events.selectExpr(
        "delivery_id",
        "event_type",
        "error",
        f"posexplode(concat(array(document), {listings})) AS (place, part)",
    )
    envelope_errors = f"filter({schema_errors_sql(EXPORT_SCHEMA, 'part')}, fault -> NOT startswith(fault.path, '$.items['))"
    schema_errors = f"""CASE WHEN error IS NULL OR startswith(error, 'invalid_json') THEN {NO_ERRORS_SQL}
                      WHEN place > 0 THEN {schema_errors_sql(LISTING_SCHEMA, "part", every_entry=True)}
                      WHEN {is_export} THEN {envelope_errors} ELSE {NO_ERRORS_SQL} END"""
    listing = f"if(place > 0 AND size(faults) = 0, try_cast(part AS {to_struct_ddl(LISTING_SCHEMA, PAYLOAD_TYPES)}), NULL)"
    validated_df = with_column_once(
        with_column_once(exploded_df, "faults", F.expr(schema_errors)),
        "listing",
        F.expr(listing),
    )

    json_error = "named_struct('path', '$', 'code', 'invalid_json', 'expected', 'one JSON value', 'received', error)"
    checks = [
        f"array(if(startswith(error, 'invalid_json'), {json_error}, NULL))",
        f"if(place > 0, {_schema_error_details_sql(LISTING_SCHEMA)}, {_schema_error_details_sql(EXPORT_SCHEMA)})",
        *map(_rule_violations_sql, rules),
    ]
    return validated_df.selectExpr(
        "delivery_id",
        "nullif(place - 1, -1) AS item_pos",
        "if(place > 0, lower(try_variant_get(part, '$.id', 'string')), NULL) AS listing_id",
        f"inline(filter(concat({', '.join(checks)}), violation -> violation IS NOT NULL))",
    )


def _schema_error_details_sql(shape: Schema) -> str:
    """Build SQL that adds the expected type and the JSON received in `part` to each schema error in `faults`."""
    type_entries = ", ".join(
        f"{text_sql(path)}, '{_KIND_DESCRIPTIONS[kind]}'"
        for path, kind in get_json_paths(shape).items()
    )
    expected = f"map({type_entries})[regexp_replace(fault.path, {text_sql(r'\[[0-9]+]')}, '[]')]"
    return (
        f"transform(faults, fault -> named_struct('path', fault.path, 'code', fault.problem, "
        f"'expected', {expected}, 'received', to_json(try_variant_get(part, fault.path))))"
    )


def _rule_violations_sql(rule: ValueRule) -> str:
    """Build SQL for an array with one element per value at the rule's path: a violation struct, or null."""
    array_path, is_array, element_path = rule.path.partition("[]")
    if is_array:
        values = f"coalesce(listing.{array_path}{element_path}, array())"
        path = f"concat('$.{array_path}[', cast(i AS string), ']{element_path}')"
    else:
        values = array_sql([f"listing.{rule.path}"])
        path = f"'$.{rule.path}'"
    violation = (
        f"named_struct('path', {path}, 'code', {text_sql(rule.code)}, "
        f"'expected', {text_sql(rule.expected)}, 'received', {rule.shown})"
    )
    return f"transform({values}, (sent, i) -> if(NOT ({rule.test}), {violation}, NULL))"
