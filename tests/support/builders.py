"""Builders for test rows and documents. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hearthfeed.schema.fields import Field, Kind
from hearthfeed.schema.listing import LISTING_SCHEMA
from hearthfeed.schema.tables import SNAPSHOT_TYPES, Table

NOW = datetime(2024, 6, 10, tzinfo=UTC)
NOTIFICATION = "classified-notification"
EXPORT = "classifieds-export"
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_uuid(number: int) -> str:
    """Return a UUID that contains hex letters and sorts in the same order as `number`."""
    return str(uuid.UUID(int=(0xABCDEF << 104) + number))


def at(**offset: float) -> datetime:
    return NOW + timedelta(**offset)


def image(number: int, position: float, **overrides) -> dict:
    return {
        "id": make_uuid(number),
        "position": position,
        "url": f"https://photos.example/{number}.jpg",
        **overrides,
    }


def document(
    number: int = 1, changes: Mapping[str, object] | None = None, price: float = 200_000
) -> dict:
    """Build a valid listing document. `changes` overrides fields by dotted path; `ABSENT` removes a field."""
    seen_at = "2024-06-09T12:00:00Z"
    listing = {
        "id": make_uuid(number),
        "propertyId": make_uuid(1000 + number),
        "currency": "euro",
        "squareUnit": "squareMeter",
        "status": {"current": "available"},
        "meta": {
            "firstSeenAt": "2024-05-01T08:00:00Z",
            "lastModifiedAt": seen_at,
            "lastSeenAt": seen_at,
        },
        "source": {"domain": "homes.example", "url": f"https://homes.example/{number}"},
        "publisher": {"isProfessional": False},
        "location": {
            "city": {"name": "Testville", "inseeCode": "44001"},
            "country": "france",
            "department": "44",
            "postcode": "44000",
        },
        "property": {"type": "house", "area": 80.5},
        "transaction": {
            "type": "sale",
            "price": {
                "current": price,
                "initial": 210_000,
                "history": [{"value": 210_000, "timestamp": seen_at}],
            },
        },
        "media": {"images": [image(2000 + number, 1)]},
    }
    for path, value in (changes or {}).items():
        *parents, name = path.split(".")
        node = listing
        for parent in parents:
            if not isinstance(node.get(parent), dict):
                node[parent] = {}
            node = node[parent]
        if value is ABSENT:
            node.pop(name, None)
        else:
            node[name] = json.loads(json.dumps(value))
    return listing


def make_delivery(
    number: int, body: object, feed: str = NOTIFICATION, **columns
) -> dict:
    """Build a delivery received `number` seconds after NOW. A non-string body is serialized as JSON."""
    return {
        "delivery_id": make_uuid(5000 + number),
        "seq": number,
        "event_type": feed,
        "received_at": at(seconds=number),
        "request_ip": "10.1.2.3",
        "remote_ip": None,
        "body": body if isinstance(body, str) else json.dumps(body),
        **columns,
    }


def export(number: int, items: list, **columns) -> dict:
    return make_delivery(
        number, {"exportId": f"export-{number}", "items": items}, EXPORT, **columns
    )


def make_event(number: int, received_at: datetime = NOW, **columns) -> dict:
    row = {
        "id": make_uuid(9000 + number),
        "event_type": NOTIFICATION,
        "received_at": received_at,
    }
    return {**row, "body_sha256": f"{number:064x}", **columns}


def listing(number: int, **columns) -> dict:
    """Build a stored listing row with defaults for the required columns only."""
    return {
        "id": make_uuid(number),
        "provider": "feed",
        "last_webhook_event_id": make_uuid(9000 + number),
        "last_received_at": at(hours=-1),
        "property_id": make_uuid(1000 + number),
        "currency": "euro",
        "square_unit": "squareMeter",
        "status_current": "available",
        "meta_first_seen_at": at(days=-40),
        "meta_last_modified_at": at(days=-1),
        "meta_last_seen_at": at(days=-1),
        "source_domain": "homes.example",
        "source_url": f"https://homes.example/{number}",
        "publisher_is_professional": False,
        "location_city_name": "Testville",
        "location_city_insee_code": "44001",
        "location_country": "france",
        "location_department": "44",
        "location_postcode": "44000",
        "property_type": "house",
        "transaction_type": "sale",
        "transaction_price_current": 200_000,
        "transaction_price_initial": 210_000,
        **columns,
    }


def snapshot(number: int, received_at: datetime, listing_document: dict) -> dict:
    """Build a snapshot row from a listing document, parsing its timestamps and dates."""
    return {
        "snapshot_id": number,
        "event_id": make_uuid(7000 + number),
        "received_at": received_at,
        "notification_type": "updated",
        "listing_id": listing_document["id"],
        "listing": _parse_value(listing_document, _SNAPSHOT_LISTING),
    }


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    types = {
        name: _ARROW_TYPES.get(ddl) or _to_arrow_type(_SNAPSHOT_LISTING)
        for name, ddl, _ in table.attributes
    }
    return pa.Table.from_pylist(list(rows), pa.schema(types))


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of `table`. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def land(output_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write each table as a Parquet file in `output_dir` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


_SNAPSHOT_LISTING = Field("listing", Kind.OBJECT, True, LISTING_SCHEMA[1:])


def _to_arrow_type(field: Field) -> pa.DataType:
    if field.is_scalar:
        return _ARROW_TYPES[SNAPSHOT_TYPES[field.kind]]
    struct_type = pa.struct(
        {member.name: _to_arrow_type(member) for member in field.members}
    )
    return pa.list_(struct_type) if field.kind is Kind.ARRAY else struct_type


def _parse_value(value, field: Field):
    if isinstance(value, list):
        return [_parse_value(element, field) for element in value]
    if isinstance(value, dict):
        return {
            member.name: _parse_value(value.get(member.name), member)
            for member in field.members
        }
    if value is not None and field.kind in (Kind.TIME, Kind.DATE):
        timestamp = datetime.fromisoformat(value)
        return timestamp if field.kind is Kind.TIME else timestamp.date()
    return value
