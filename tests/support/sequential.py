"""Reference implementation of ingestion that processes deliveries sequentially into dicts, without Spark."""

from __future__ import annotations

import hashlib
import ipaddress
import json
import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import groupby

import numpy as np

from hearthfeed.schema.fields import (
    Field,
    Kind,
    Schema,
    optional,
    required,
    get_scalar_paths,
)
from hearthfeed.schema.listing import EXPORT_SCHEMA as EXPORT_SHAPE
from hearthfeed.schema.listing import IMAGE_SCHEMA, LISTING_SCHEMA
from tests.support.builders import EXPORT, NOTIFICATION

INVALID_JSON = object()
FEED_SCHEMAS = {
    NOTIFICATION: LISTING_SCHEMA,
    EXPORT: EXPORT_SHAPE,
    "publisher-update": (
        required("siren", pattern="[0-9]{9}"),
        required("name"),
        required("updatedAt", Kind.TIME),
        optional("listingCount", Kind.INT),
    ),
}
_WHITE_SPACE = (
    "\t\n\v\f\r\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{BYTE ORDER MARK}"
    + "".join(
        chr(code) for code in range(0x3001) if unicodedata.category(chr(code)) == "Zs"
    )
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def is_blank(text: str) -> bool:
    return not text.strip(_WHITE_SPACE)


def to_millis(moment: datetime | str) -> datetime:
    moment = (
        datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    ).astimezone(UTC)
    return moment.replace(microsecond=moment.microsecond // 1000 * 1000)


def address_matches(text: str | None, rule: str) -> bool:
    try:
        address = ipaddress.ip_address((text or "").strip(_WHITE_SPACE))
    except ValueError:
        return False
    return "%" not in text and (
        getattr(address, "ipv4_mapped", None) or address
    ) in ipaddress.ip_network(rule)


def refusal(
    row: dict, feeds: Iterable[str] = (NOTIFICATION, EXPORT), rule: str | None = None
) -> str | None:
    if rule and not (
        address_matches(row["request_ip"], rule)
        or address_matches(row["remote_ip"], rule)
    ):
        return "forbidden_ip"
    if len(row["body"].encode()) > 10_485_760:
        return "too_large"
    return None if row["event_type"] in feeds else "unknown_feed"


def sort_by_arrival(deliveries: Iterable[dict]) -> list[dict]:
    deduplicated = {row["delivery_id"]: row for row in deliveries}.values()
    return sorted(
        deduplicated,
        key=lambda row: (row["received_at"], row["seq"], row["delivery_id"]),
    )


def admitted(
    deliveries: Iterable[dict], feeds=(NOTIFICATION, EXPORT), rule: str | None = None
) -> list[dict]:
    return [row for row in sort_by_arrival(deliveries) if not refusal(row, feeds, rule)]


def parse(body: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return INVALID_JSON


def format_decimal(number: float) -> str:
    return format(Decimal(repr(number + 0.0)).normalize(), "f")


def printed(value) -> str:
    """Serialize a parsed value to the canonical JSON stored in the event log."""
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{printed(key)}: {printed(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(printed, value)) + "]"
    if isinstance(value, float):
        return format_decimal(value)
    # JSON allows either case for the hex digits of an escape; the event log uses uppercase.
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\u....|\\.", lambda escape: escape[0][:2] + escape[0][2:].upper(), text
    )


def faults(
    value, shape: Schema, path: str = "$", check_scalars: bool = True
) -> Iterator[tuple[str, str]]:
    if not isinstance(value, dict):
        yield path, "invalid"
        return
    for field_spec in shape:
        field_value = value.get(field_spec.name)
        field_path = f"{path}.{field_spec.name}"
        if field_value is None:
            if field_spec.required:
                yield field_path, "missing"
        elif field_spec.kind is Kind.OBJECT:
            yield from faults(
                field_value, field_spec.members, field_path, check_scalars
            )
        elif field_spec.kind is Kind.ARRAY and isinstance(field_value, list):
            for index, element in enumerate(field_value):
                yield from faults(
                    element, field_spec.members, f"{field_path}[{index}]", check_scalars
                )
        elif check_scalars and not _matches_field_schema(field_value, field_spec):
            yield field_path, "invalid"


def _matches_field_schema(value, field_spec: Field) -> bool:
    if field_spec.kind in (Kind.INT, Kind.REAL, Kind.NUMBER):
        return isinstance(value, float) and (
            field_spec.kind is not Kind.INT or value.is_integer()
        )
    if field_spec.kind is Kind.BOOL or not isinstance(value, str):
        return field_spec.kind is Kind.BOOL and isinstance(value, bool)
    pattern = {
        Kind.TEXT: field_spec.pattern or ".*",
        Kind.UUID: "-".join(f"[0-9a-fA-F]{{{size}}}" for size in (8, 4, 4, 4, 12)),
        Kind.DATE: r"\d{4}-\d\d-\d\d",
        Kind.TIME: r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)",
    }.get(field_spec.kind)
    if not pattern or not re.fullmatch(pattern, value, re.ASCII | re.DOTALL):
        return False
    try:
        return field_spec.kind not in (Kind.DATE, Kind.TIME) or bool(
            datetime.fromisoformat(value)
        )
    except ValueError:
        return False


def outcome(row: dict) -> str:
    value = parse(row["body"])
    if value is INVALID_JSON:
        return "invalid_json"
    return (
        "schema_invalid"
        if any(faults(value, FEED_SCHEMAS[row["event_type"]]))
        else "valid"
    )


def notification_type(value) -> str | None:
    raw_type = value.get("type") if isinstance(value, dict) else None
    if isinstance(raw_type, float):
        return format_decimal(raw_type)
    return raw_type if isinstance(raw_type, str) and not is_blank(raw_type) else None


def lookup(value, *path: str):
    for name in path:
        value = (value or {}).get(name)
    return value


def kept_images(listing: dict) -> dict[int, dict]:
    unique = {}
    for index, image in enumerate(lookup(listing, "media", "images") or []):
        keys = (lookup(image, "id"), lookup(image, "position"))
        if None not in keys and all(
            keys[0] != seen["id"] and keys[1] != seen["position"]
            for seen in unique.values()
        ):
            unique[index] = image
    return unique


def flatten_to_columns(value: dict, shape: Schema) -> dict:
    converters = {
        Kind.UUID: str.lower,
        Kind.TIME: to_millis,
        Kind.DATE: lambda day: date.fromisoformat(str(day)),
        Kind.INT: int,
        Kind.REAL: _as_float32,
    }
    raw_values = {leaf: lookup(value, *leaf.path) for leaf in get_scalar_paths(shape)}
    return {
        leaf.column: (
            converters[leaf.field.kind](raw)
            if raw is not None and leaf.field.kind in converters
            else raw
        )
        for leaf, raw in raw_values.items()
    }


def _as_float32(number: float) -> float:
    with np.errstate(over="ignore"):
        return float(np.float32(number))


@dataclass
class ListingVersion:
    """An incoming listing document and its delivery metadata."""

    listing: dict
    delivery_id: str
    received_at: datetime
    item_pos: int = 0
    notification_type: str | None = None
    export_id: str | None = None

    @property
    def id(self) -> str:
        return self.listing["id"].lower()

    @property
    def row(self) -> dict:
        return flatten_to_columns(self.listing, LISTING_SCHEMA) | {
            "provider": "feed",
            "notification_type": self.notification_type,
            "last_webhook_event_id": self.delivery_id,
            "last_received_at": to_millis(self.received_at),
        }

    @property
    def images(self) -> list[dict]:
        return [
            flatten_to_columns(image, IMAGE_SCHEMA) | {"classified_id": self.id}
            for image in kept_images(self.listing).values()
        ]

    @property
    def price_points(self) -> list[dict]:
        first_prices = {}
        for point in self.listing["transaction"]["price"]["history"]:
            first_prices.setdefault(to_millis(point["timestamp"]), int(point["value"]))
        return [
            {"classified_id": self.id, "timestamp": ts, "value": value}
            for ts, value in first_prices.items()
        ]

    @property
    def reason(self) -> str | None:
        if any(faults(self.listing, LISTING_SCHEMA, check_scalars=False)):
            return "missing_field"
        row, images = self.row, self.images
        values = [
            value
            for record in (row, *images, *self.price_points)
            for value in record.values()
        ]
        if any(
            isinstance(value, int) and not -(2**31) <= value < 2**31 for value in values
        ):
            return "integer_range"
        if not all(
            math.isfinite(value or 0)
            for column, value in row.items()
            if column.endswith("_area")
        ):
            return "float_range"
        return (
            "duplicate_image_id"
            if len({image["id"] for image in images}) < len(images)
            else None
        )


def extract_versions(deliveries: Iterable[dict]) -> Iterator[ListingVersion]:
    for row in deliveries:
        if outcome(row) != "valid":
            continue
        payload = parse(row["body"])
        metadata = (row["delivery_id"], row["received_at"])
        if row["event_type"] == NOTIFICATION:
            yield ListingVersion(
                payload, *metadata, notification_type=notification_type(payload)
            )
        elif row["event_type"] == EXPORT:
            for index, item in enumerate(payload["items"]):
                yield ListingVersion(
                    item, *metadata, item_pos=index, export_id=payload["exportId"]
                )


def deduplicate_snapshots(snapshots: Iterable[dict]) -> list[dict]:
    deduplicated = {row["snapshot_id"]: row for row in snapshots}.values()
    return sorted(
        deduplicated, key=lambda row: (row["received_at"], row["snapshot_id"])
    )


def extract_snapshot_versions(snapshots: Iterable[dict]) -> Iterator[ListingVersion]:
    for row in deduplicate_snapshots(snapshots):
        listing = row["listing"] | {"id": row["listing_id"]}
        yield ListingVersion(
            listing,
            row["event_id"],
            row["received_at"],
            notification_type=row["notification_type"],
        )


def get_latest_valid_versions(
    ordered_versions: Iterable[ListingVersion],
) -> dict[str, ListingVersion]:
    return {version.id: version for version in ordered_versions if not version.reason}


@dataclass
class Tables:
    """In-memory model of the four stored tables, with child rows grouped by listing ID."""

    events: dict[str, dict] = field(default_factory=dict)
    listings: dict[str, dict] = field(default_factory=dict)
    images: dict[str, list[dict]] = field(default_factory=lambda: defaultdict(list))
    price_points: dict[str, list[dict]] = field(
        default_factory=lambda: defaultdict(list)
    )

    def log(self, deliveries: Iterable[dict]) -> Tables:
        for row in deliveries:
            payload, status = parse(row["body"]), outcome(row)
            event = row | {
                "id": row["delivery_id"],
                "payload": (
                    None
                    if payload is None or payload is INVALID_JSON
                    else printed(payload)
                ),
                "body_sha256": sha256(row["body"]),
                "error": None if status == "valid" else status,
            }
            self.events.setdefault(row["delivery_id"], event)
        return self

    def apply(self, ordered_versions: Iterable[ListingVersion]) -> Tables:
        for key, latest in get_latest_valid_versions(ordered_versions).items():
            self.listings[key] = latest.row
            self.images[key], self.price_points[key] = (
                latest.images,
                latest.price_points,
            )
        return self

    def ingest(self, deliveries: list[dict]) -> Tables:
        return self.log(deliveries).apply(extract_versions(deliveries))

    def expire(self, listing_cutoff: datetime, event_cutoff: datetime) -> Tables:
        self.listings = {
            key: row
            for key, row in self.listings.items()
            if row["meta_last_seen_at"] >= listing_cutoff
        }
        for child_table in (self.images, self.price_points):
            for key in set(child_table) - set(self.listings):
                del child_table[key]
        referenced_ids = {
            row["last_webhook_event_id"] for row in self.listings.values()
        }
        self.events = {
            key: row
            for key, row in self.events.items()
            if row["received_at"] >= event_cutoff or key in referenced_ids
        }
        return self

    def serve(self, deliveries: list[dict]) -> Tables:
        """Ingest hourly batches from the first delivery to the last, running retention at the start of every hour."""
        hourly_groups = groupby(
            deliveries,
            lambda row: row["received_at"].replace(minute=0, second=0, microsecond=0),
        )
        by_hour = {hour: list(rows) for hour, rows in hourly_groups}
        hour = min(by_hour)
        while hour <= max(by_hour):
            self.expire(hour - timedelta(days=7), hour - timedelta(days=1)).ingest(
                by_hour.get(hour, [])
            )
            hour += timedelta(hours=1)
        return self

    def rows(self) -> dict[str, list[dict]]:
        return {
            "webhook_events": list(self.events.values()),
            "classifieds": list(self.listings.values()),
            "classified_images": [row for rows in self.images.values() for row in rows],
            "classified_price_history": [
                row for rows in self.price_points.values() for row in rows
            ],
        }
