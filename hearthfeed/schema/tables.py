"""Explicit schemas for the landed inputs and stored tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from hearthfeed.schema.fields import (
    Kind,
    Schema,
    prune_schema,
    get_scalar_paths,
    to_struct_ddl,
)
from hearthfeed.schema.listing import IMAGE_SCHEMA, LISTING_SCHEMA, PRICE_POINT_SCHEMA

STORED_TYPES = {
    Kind.TEXT: "string",
    Kind.UUID: "string",
    Kind.TIME: "timestamp",
    Kind.DATE: "date",
    Kind.BOOL: "boolean",
    Kind.INT: "int",
    Kind.REAL: "float",
    Kind.NUMBER: "double",
}
# Snapshots use 64-bit numeric types, so they can hold values that are out of range for the store.
SNAPSHOT_TYPES = {**STORED_TYPES, Kind.INT: "bigint", Kind.REAL: "double"}

# Partition column for all data partitioned by UTC day.
DAY_COLUMN = "received_day"

# Sort key that determines the order in which a listing's versions are applied.
ARRIVAL_TYPE = (
    "struct<received_at: timestamp, seq: bigint, delivery_id: string, item_pos: int>"
)


class Attribute(NamedTuple):
    """A column definition."""

    name: str
    type: str
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table's schema and physical layout.

    A table with a `merge_key` is bucketed by that key, and an upsert replaces all rows with a matching key.
    Its files are `sorted_by` the columns that readers filter on. Otherwise `day_of` may name a timestamp
    column, which partitions the table by UTC day, and also by hour if `hourly` is set.
    """

    name: str
    attributes: tuple[Attribute, ...]
    primary_key: tuple[str, ...] = ()
    merge_key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    day_of: str | None = None
    hourly: bool = False

    @property
    def columns(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def member_key(self) -> list[str]:
        """The primary key columns that distinguish rows with the same merge key."""
        return [column for column in self.primary_key if column not in self.merge_key]

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type, in schema order."""
        return [
            f"cast(`{name}` AS {ddl}) AS `{name}`" for name, ddl, _ in self.attributes
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{attribute.name}` {attribute.type}" for attribute in self.attributes
        )


def attributes(**column_types: str) -> tuple[Attribute, ...]:
    """Build column definitions from `name="type"` pairs; a " not null" suffix marks a required column."""
    return tuple(
        Attribute(name, ddl.removesuffix(" not null"), ddl.endswith(" not null"))
        for name, ddl in column_types.items()
    )


def _flatten_schema(shape: Schema) -> tuple[Attribute, ...]:
    return tuple(
        Attribute(path.column, STORED_TYPES[path.field.kind], path.field.required)
        for path in get_scalar_paths(shape)
    )


_LISTING_SCHEMA_WITHOUT_ID = prune_schema(
    LISTING_SCHEMA, lambda path: path.column != "id"
)

DELIVERIES = Table(
    "deliveries",
    attributes(
        delivery_id="string not null",
        seq="bigint not null",
        event_type="string not null",
        received_at="timestamp not null",
        request_ip="string",
        remote_ip="string",
        body="string not null",
    ),
)

SPOOL_FILES = Table(
    "spool_files",
    attributes(
        file_name="string not null",
        feed="string not null",
        modified_at="timestamp not null",
        content="binary not null",
    ),
)

SNAPSHOTS = Table(
    "listing_snapshots",
    attributes(
        snapshot_id="bigint not null",
        event_id="string not null",
        received_at="timestamp not null",
        notification_type="string",
        listing_id="string not null",
        listing=f"{to_struct_ddl(_LISTING_SCHEMA_WITHOUT_ID, SNAPSHOT_TYPES)} not null",
    ),
)

EVENTS = Table(
    "webhook_events",
    attributes(
        id="string not null",
        event_type="string",
        received_at="timestamp not null",
        request_ip="string",
        payload="string",
        body_sha256="string not null",
        error="string",
    ),
    primary_key=("id",),
    day_of="received_at",
    hourly=True,
)

LISTINGS = Table(
    "classifieds",
    attributes(
        id="string not null",
        provider="string not null",
        notification_type="string",
        last_webhook_event_id="string not null",
        last_received_at="timestamp not null",
    )
    + _flatten_schema(_LISTING_SCHEMA_WITHOUT_ID),
    primary_key=("id",),
    merge_key=("id",),
    sorted_by=("transaction_type", "property_type", "location_department"),
)

IMAGES = Table(
    "classified_images",
    attributes(classified_id="string not null") + _flatten_schema(IMAGE_SCHEMA),
    primary_key=("classified_id", "id"),
    merge_key=("classified_id",),
)

PRICE_POINTS = Table(
    "classified_price_history",
    attributes(classified_id="string not null") + _flatten_schema(PRICE_POINT_SCHEMA),
    primary_key=("classified_id", "timestamp"),
    merge_key=("classified_id",),
)

STORED_TABLES = (EVENTS, LISTINGS, IMAGES, PRICE_POINTS)

# Arrival key of the last version applied to each listing, so a late batch cannot overwrite a newer version.
ARRIVALS = Table(
    "listing_arrivals", attributes(id="string", arrival=ARRIVAL_TYPE), merge_key=("id",)
)

# Item count of each valid export, stored separately because it cannot be derived once the payload is evicted.
EXPORT_SIZES = Table(
    "export_sizes",
    attributes(delivery_id="string", items="bigint"),
    merge_key=("delivery_id",),
)

# Versions that pass validation but cannot be stored in the listing tables.
REJECTS = Table(
    "rejected_versions",
    attributes(
        received_at="timestamp",
        seq="bigint",
        delivery_id="string",
        item_pos="int",
        classified_id="string",
        reason="string",
    ),
    merge_key=("delivery_id", "seq", "item_pos"),
)
