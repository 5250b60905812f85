"""Columns added to the listing tables by schema migrations, and their mappings from JSON fields."""

from __future__ import annotations

import re
from dataclasses import dataclass

from hearthfeed.functions.sql import let_sql
from hearthfeed.functions.times import truncate_to_millis_sql, parse_time_sql
from hearthfeed.functions.validation import is_valid_scalar_sql
from hearthfeed.schema.fields import Kind, optional
from hearthfeed.schema.tables import IMAGES, LISTINGS, PRICE_POINTS, STORED_TYPES, Table
from hearthfeed.sources.store import Snapshot

# The store's metadata records each migration's columns under this prefix followed by the migration name.
MIGRATION_PREFIX = "migration:"

_TABLES_BY_NAME = {table.name: table for table in (LISTINGS, IMAGES, PRICE_POINTS)}
_KINDS_BY_DDL = {
    ddl: field_type
    for field_type, ddl in STORED_TYPES.items()
    if field_type is not Kind.UUID
} | {"bigint": Kind.INT}


@dataclass(frozen=True)
class NewColumn:
    """A column to add to a listing table, and the source `field` that populates it.

    A path such as `location.district` is relative to the row's own JSON object: the listing, image or
    price history entry. A path such as `$.exportId` is relative to the root of the enclosing export.
    """

    table: Table
    name: str
    type: str
    field: str

    def __post_init__(self) -> None:
        if self.table not in _TABLES_BY_NAME.values():
            raise ValueError(f"{self.table.name} is not filled from listing documents")
        if self.name in self.table.columns or not re.fullmatch(
            "(?!bucket$|write$)[a-z][a-z0-9_]*", self.name
        ):
            raise ValueError(
                f"{self.name!r} cannot name a new column of {self.table.name}"
            )
        if self.type not in _KINDS_BY_DDL:
            raise ValueError(
                f"the type must be one of {', '.join(_KINDS_BY_DDL)}, not {self.type!r}"
            )
        if not re.fullmatch(r"(\$\.)?\w+(\.\w+)*", self.field):
            raise ValueError(f"{self.field!r} is not a path of field names")

    @property
    def definition(self) -> list[str]:
        """The column definition as serialized in the store's metadata."""
        return [self.table.name, self.name, self.type, self.field]

    @property
    def of_export(self) -> str | None:
        """The alias used to propagate an export-level field to each item, or None for other fields."""
        return f"_{self.table.name}_{self.name}" if self.field.startswith("$") else None

    def value_sql(self, variant_expr: str) -> str:
        """Return SQL that extracts the field from a VARIANT. A wrong type or format yields null, without coercion."""
        field_type = _KINDS_BY_DDL[self.type]
        cast_expr = f"try_cast(sent AS {self.type})"
        if field_type is Kind.TIME:
            cast_expr = truncate_to_millis_sql(
                parse_time_sql("try_cast(sent AS string)")
            )
        raw_expr = (
            f"try_variant_get({variant_expr}, '$.{self.field.removeprefix('$.')}')"
        )
        return let_sql(
            "sent",
            raw_expr,
            f"if({is_valid_scalar_sql(optional(self.name, field_type), 'sent')}, {cast_expr}, NULL)",
        )


def get_added_columns(snapshot: Snapshot) -> list[NewColumn]:
    """Return the columns added by all migrations applied to the store."""
    migrations = (
        columns
        for key, columns in snapshot.marks.items()
        if key.startswith(MIGRATION_PREFIX)
    )
    return [
        NewColumn(_TABLES_BY_NAME[table_name], *column_args)
        for columns in migrations
        for table_name, *column_args in columns
    ]
