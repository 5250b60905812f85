"""Strict JSON parsing into VARIANT, and canonical serialization of stored payloads."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hearthfeed.functions.extreme_json import (
    MAX_SAFE_LENGTH,
    parse_json,
    serialize_json,
)
from hearthfeed.functions.sql import let_sql, full_match_sql, text_sql

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Compact JSON has at most one string between two separators.
_UP_TO_SEPARATOR = rf'\G[^",:]*+(?:{_STRING}[^,:]*+)?+[,:]'
# Spark serializes numbers sent in exponent notation as 500.0 or 1.0E21, and keeps decimal digits beyond
# double precision. Only those numbers need to be normalized.
_NONCANONICAL_FRACTION = r"\.(?:\d++E-?\d++|0(?!\d)|\d{16,}+)"
_NONCANONICAL_NUMBER = rf"-?\d++{_NONCANONICAL_FRACTION}"
_OTHER_TOKENS = rf'(?:{_STRING}|[^"\d-]++|(?!{_NONCANONICAL_NUMBER})[\d.-]++)++'
# The closing quote is optional because a malformed body may contain an unterminated string.
_STRING_OR_KEY = rf"{_STRING}?\s*+:?"
_NON_BRACKET_TOKENS = rf'{_STRING_OR_KEY}|[^"\[\]{{}}]++'
_TYPICAL_MAX_DEPTH = 12
_LONG_KEY_THRESHOLD = 40_000
_LONG_NUMBER = rf"(?<![-+.0-9eE])[-+.0-9eE]{{{MAX_SAFE_LENGTH}}}"
# A number that overflows a double has either an exponent of at least three digits or a mantissa of over 200 digits.
_HUGE_NUMBER = r"\d(?:[eE]\+?\d{3,}+\s*+(?:[,\]}]|\z)|\d{200})"
# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session-level setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(body: str, body_hash: str) -> Column:
    """The column `body` as a VARIANT if it is exactly one JSON value, else null.

    Spark stops reading after the first value, so `{} junk` would pass. The body is therefore parsed
    as the first entry of an array whose second entry must be the body's own hash, which is the one
    text that a sender cannot put there.
    """
    wrapped = f"""try_parse_json(concat('[', {body}, ',"', {body_hash}, '"]'))"""
    unwrapped = f"if(try_variant_get(wrapped, '$[1]', 'string') = {body_hash}, variant_get(wrapped, '$[0]'), NULL)"
    return F.expr(let_sql("wrapped", wrapped, unwrapped))


def is_extreme(body: str, document: str) -> Column:
    """Check whether `body` may exceed the limits of Spark's JSON parser, given its parse result `document`.

    The parser rejects about 1,000 nesting levels or consecutive digits, as well as very long keys. It accepts
    numbers that overflow a double, but serializes them as strings. A large body that is only malformed, such as
    a truncated export, is not flagged.
    """
    strings = f"regexp_extract_all({body}, {text_sql(_STRING_OR_KEY)}, 0)"
    has_long_key = f"exists({strings}, text -> endswith(text, ':') AND octet_length(text) > {_LONG_KEY_THRESHOLD})"
    brackets = f"translate(regexp_replace({body}, {text_sql(_NON_BRACKET_TOKENS)}, ''), '{{}}', '[]')"
    for _ in range(_TYPICAL_MAX_DEPTH):
        brackets = f"replace({brackets}, '[]', '')"
    over_limit = f"{has_long_key} OR length({brackets}) > {MAX_SAFE_LENGTH} OR {body} RLIKE {text_sql(_LONG_NUMBER)}"
    # Run the regex first: it takes less than half as long as serializing the document.
    overflows = f"{body} RLIKE {text_sql(_HUGE_NUMBER)} AND contains(to_json({document}), 'Infinity')"
    return F.expr(f"if({document} IS NULL, {over_limit}, {overflows})")


def reparse_extreme(body: str) -> Column:
    """Parse `body` in Python, returning its `stored` JSON and a `pruned` version for Spark, or null if invalid."""

    def reserialize(text: str) -> dict[str, str] | None:
        try:
            value = parse_json(text)
        except ValueError:
            return None
        return {
            "stored": serialize_json(value),
            "pruned": serialize_json(value, pruned=True),
        }

    @F.arrow_udf("stored string, pruned string")
    def reparse(texts: pa.Array) -> pa.Array:
        results = [reserialize(text) for text in texts.to_pylist()]
        return pa.array(
            results, pa.struct({"stored": pa.string(), "pruned": pa.string()})
        )

    return reparse(F.make_valid_utf8(body))


def to_canonical_json(document: str) -> Column:
    """Serialize the VARIANT column `document` in the event log's canonical format. JSON null becomes SQL NULL.

    Keys are unique, each separator is followed by one space, numbers are plain decimals and escaping is
    minimal, so payload size does not depend on the original formatting.
    """
    tokens = f"regexp_extract_all(compact, {text_sql(_NONCANONICAL_NUMBER + '|' + _OTHER_TOKENS)}, 0)"
    needs_rewrite = full_match_sql("token", _NONCANONICAL_NUMBER)
    rewritten = f"array_join(transform({tokens}, token -> if({needs_rewrite}, {plain_decimal_sql('token')}, token)), '')"
    # Cheap pre-check. False positives inside strings are harmless because the tokenizer leaves strings unchanged.
    may_need_rewrite = f"compact RLIKE {text_sql(_NONCANONICAL_FRACTION)}"
    normalized = let_sql(
        "compact",
        f"to_json({document})",
        f"if({may_need_rewrite}, {rewritten}, compact)",
    )
    formatted = f"regexp_replace({normalized}, {text_sql(_UP_TO_SEPARATOR)}, '$0 ')"
    return F.expr(f"if({is_null_or_missing_sql(document)}, NULL, {formatted})")


def plain_decimal_sql(number: str) -> str:
    """Format a number's double value as the shortest decimal string, without an exponent or trailing `.0`."""
    return f"format_number(cast({number} AS double) + 0D, '{_PLAIN_DECIMAL_FORMAT}')"


def is_null_or_missing_sql(value: str) -> str:
    """Check whether a VARIANT is missing (SQL NULL) or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_string_sql(value: str) -> str:
    """Check whether a VARIANT is a JSON string."""
    return f"(schema_of_variant({value}) = 'STRING')"


def is_number_sql(value: str) -> str:
    """Check whether a VARIANT is a JSON number in any notation."""
    return f"(substring_index(schema_of_variant({value}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE'))"
