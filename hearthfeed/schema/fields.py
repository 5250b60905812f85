"""A small DSL for declaring the schema of a JSON document.

One declaration drives validation, flattening and the table schemas, so they cannot drift apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto


class Kind(Enum):
    """The expected type of a JSON value. REAL is stored in 32 bits and NUMBER in 64; arrays contain objects."""

    TEXT = auto()
    UUID = auto()
    TIME = auto()
    DATE = auto()
    BOOL = auto()
    INT = auto()
    REAL = auto()
    NUMBER = auto()
    OBJECT = auto()
    ARRAY = auto()


@dataclass(frozen=True)
class Field:
    """A field of a JSON object. `pattern` is a regular expression that a string value must fully match."""

    name: str
    kind: Kind
    required: bool
    members: Schema = ()
    pattern: str | None = None

    @property
    def is_scalar(self) -> bool:
        return self.kind not in (Kind.OBJECT, Kind.ARRAY)


Schema = tuple[Field, ...]


def required(
    name: str, kind: Kind = Kind.TEXT, *members: Field, pattern: str | None = None
) -> Field:
    """Declare a field that must be present and not null."""
    return Field(name, kind, True, members, pattern)


def optional(
    name: str, kind: Kind = Kind.TEXT, *members: Field, pattern: str | None = None
) -> Field:
    """Declare a field that may be absent or null."""
    return Field(name, kind, False, members, pattern)


@dataclass(frozen=True)
class FieldPath:
    """A field and its path from the document root."""

    path: tuple[str, ...]
    field: Field

    @property
    def column(self) -> str:
        """The flat column name: `location.city.inseeCode` becomes `location_city_insee_code`."""
        return re.sub(r"(?=[A-Z])", "_", "_".join(self.path)).lower()

    def sql(self, root: str) -> str:
        """Return the SQL expression that accesses this field in the struct `root`."""
        return _field_access_sql(root, self.path)

    def parent_sql(self, root: str) -> str:
        """Return the SQL expression that accesses this field's parent struct."""
        return _field_access_sql(root, self.path[:-1])


def _field_access_sql(root: str, path: tuple[str, ...]) -> str:
    return ".".join([root, *(f"`{name}`" for name in path)])


def places(shape: Schema, parent_path: tuple[str, ...] = ()) -> Iterator[FieldPath]:
    """Yield every field path in declaration order, recursing into objects but not into arrays."""
    for field in shape:
        path = (*parent_path, field.name)
        yield FieldPath(path, field)
        if field.kind is Kind.OBJECT:
            yield from places(field.members, path)


def get_scalar_paths(shape: Schema) -> list[FieldPath]:
    """Return the paths of the scalar fields, which become columns when a document is flattened."""
    return [field_path for field_path in places(shape) if field_path.field.is_scalar]


def get_json_paths(shape: Schema, root: str = "$") -> dict[str, Kind]:
    """Map every JSON path, including the root, to its field type. `[]` in a path denotes any array element."""
    types_by_path = {root: Kind.OBJECT}
    for field_path in places(shape):
        json_path = ".".join([root, *field_path.path])
        types_by_path[json_path] = field_path.field.kind
        if field_path.field.kind is Kind.ARRAY:
            types_by_path |= get_json_paths(field_path.field.members, f"{json_path}[]")
    return types_by_path


def prune_schema(
    shape: Schema,
    predicate: Callable[[FieldPath], bool],
    parent_path: tuple[str, ...] = (),
) -> Schema:
    """Prune the schema to the scalars and arrays that match `predicate`, plus their ancestor objects."""
    selected_fields = []
    for field in shape:
        path = (*parent_path, field.name)
        if field.kind is Kind.OBJECT:
            if members := prune_schema(field.members, predicate, path):
                selected_fields.append(replace(field, members=members))
        elif predicate(FieldPath(path, field)):
            selected_fields.append(field)
    return tuple(selected_fields)


def to_struct_ddl(shape: Schema, scalar_types: Mapping[Kind, str]) -> str:
    """Convert the schema to a nested Spark struct DDL string, mapping scalar fields with `scalar_types`."""

    def to_type_ddl(field: Field) -> str:
        if field.is_scalar:
            return scalar_types[field.kind]
        struct_ddl = to_struct_ddl(field.members, scalar_types)
        return f"array<{struct_ddl}>" if field.kind is Kind.ARRAY else struct_ddl

    return (
        "struct<"
        + ", ".join(f"`{field.name}`: {to_type_ddl(field)}" for field in shape)
        + ">"
    )
