"""Unicode-aware whitespace handling that matches JSON producers and covers more characters than SQL's `trim`."""

from __future__ import annotations

from hearthfeed.functions.sql import full_match_sql, text_sql

# Tab through carriage return, line and paragraph separators, the byte-order mark and Unicode space separators.
_WHITESPACE = r"[\x09-\x0D\x{2028}\x{2029}\x{FEFF}\p{Zs}]"


def is_blank_sql(text: str) -> str:
    """Check whether `text` is empty or contains only whitespace."""
    return full_match_sql(text, f"{_WHITESPACE}*+")


def trim_sql(text: str) -> str:
    """Strip leading and trailing whitespace from `text`."""
    pattern = rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"
    return f"regexp_replace({text}, {text_sql(pattern)}, '')"
