"""Strict JSON parsing and serialization without Spark's limits on nesting depth, numbers and key length.

Deeply nested input is processed iteratively, so any depth is supported.
"""

from __future__ import annotations

import json
import math
import re
import sys
from decimal import Decimal

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's parser rejects about 1,000 nesting levels or digits, and keys of 50,000 characters. Stay well below that.
MAX_SAFE_DEPTH = 100
MAX_SAFE_LENGTH = 900

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {list: "]", dict: "}"}
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_ESCAPES = str.maketrans({".": r"\.", "[": r"\[", "\\": r"\\"})


def parse_json(text: str) -> object:
    """Parse `text` as exactly one JSON value, with all numbers as doubles; raise ValueError otherwise."""
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_iteratively(text, decoder)


def serialize_json(value: object, pruned: bool = False) -> str:
    """Serialize `value` in the event log's canonical format. Numbers that overflow a double become null.

    With `pruned`, the output is safe for Spark to parse: overflowing numbers are kept, containers beyond the
    depth limit are emptied and oversized keys are omitted. No feed schema declares a field in the pruned parts.
    """
    parts, stack = [], [("", value)]
    depth = 0
    while stack:
        if isinstance(item := stack.pop(), str):
            parts.append(item)
            depth -= 1
            continue
        prefix, value = item
        if not isinstance(value, list | dict):
            parts.append(prefix + _serialize_scalar(value, pruned))
            continue
        if pruned and depth >= MAX_SAFE_DEPTH:
            members = []
        elif isinstance(value, list):
            members = [("", entry) for entry in value]
        else:
            keys = sorted(
                key for key in value if not pruned or len(key) <= MAX_SAFE_LENGTH
            )
            members = [
                (f"{_serialize_scalar(key, pruned)}: ", value[key]) for key in keys
            ]
        parts.append(prefix + ("[" if isinstance(value, list) else "{"))
        prefixed_members = [
            (", " * bool(i) + key_prefix, member)
            for i, (key_prefix, member) in enumerate(members)
        ]
        stack += [_CLOSING_BRACKETS[type(value)], *reversed(prefixed_members)]
        depth += 1
    return "".join(parts).encode(errors="replace").decode()


def places_in(text: str) -> list[str]:
    """List the type and JSON path of every value, e.g. 'string $.items[].id'. Empty if `text` is not valid JSON."""
    try:
        typed_paths, stack = [], [("$", parse_json(text))]
    except ValueError:
        return []
    while stack:
        path, value = stack.pop()
        typed_paths.append(
            f"{_TYPE_NAMES[type(value)]} {path}".encode(errors="replace").decode()
        )
        if isinstance(value, dict):
            stack += [
                (f"{path}.{key.translate(_PATH_ESCAPES)}", member)
                for key, member in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", entry) for entry in value]
    return typed_paths


def _serialize_scalar(value: object, pruned: bool) -> str:
    if not isinstance(value, float):
        return json.dumps(value, ensure_ascii=False)
    if math.isinf(value):
        return f"{math.copysign(1, value)}e999" if pruned else "null"
    return format(Decimal(repr(value + 0.0)).normalize(), "f")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_iteratively(text: str, decoder: json.JSONDecoder) -> object:
    """Parse JSON using an explicit stack of open containers, delegating scalars to `decoder`."""
    pos = 0

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        matched = text.startswith(token, pos)
        pos += matched
        return matched

    def parse_scalar() -> object:
        nonlocal pos
        if consume("[") or consume("{"):
            raise ValueError(f"expected a key at {pos}")
        value, pos = decoder.raw_decode(text, pos)
        return value

    stack = [root := []]
    while not root or len(stack) > 1:
        parent = stack[-1]
        if isinstance(parent, dict) and not (
            isinstance(key := parse_scalar(), str) and consume(":")
        ):
            raise ValueError(f"expected a key and a colon at {pos}")
        value = [] if consume("[") else {} if consume("{") else parse_scalar()
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        if type(value) in _CLOSING_BRACKETS and not consume(
            _CLOSING_BRACKETS[type(value)]
        ):
            stack.append(value)
            continue
        while len(stack) > 1 and not consume(","):
            if not consume(_CLOSING_BRACKETS[type(stack.pop())]):
                raise ValueError(f"expected a comma or a closing bracket at {pos}")
    if _WHITESPACE.match(text, pos).end() < len(text):
        raise ValueError(f"trailing text at {pos}")
    return root[0]
