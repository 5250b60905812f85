"""Helpers for generating SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def text_sql(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def any_sql(conditions: Iterable[str]) -> str:
    return "(" + (" OR ".join(conditions) or "false") + ")"


def let_sql(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def full_match_sql(text: str, pattern: str) -> str:
    """Check whether all of `text` matches `pattern`. Unlike a `$` anchor, this rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {text_sql(anchored)})"
