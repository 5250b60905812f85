"""Brute-force reference implementations for queries with no SQL equivalent, registered by query name."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import timedelta
from itertools import combinations

from hearthfeed.schema.fields import Kind, optional, get_scalar_paths
from hearthfeed.schema.listing import IMAGE_SCHEMA, LISTING_SCHEMA
from hearthfeed.schema.tables import (
    DELIVERIES,
    EVENTS,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    SNAPSHOTS,
    SPOOL_FILES,
    STORED_TABLES,
)
from tests.support import sequential as by_hand
from tests.support.builders import EXPORT, NOTIFICATION, at
from tests.support.compare import read_landed_rows
from tests.support.sequential import (
    INVALID_JSON,
    Tables,
    lookup,
    parse,
    extract_versions,
    get_latest_valid_versions,
)

EXPECTED_RESULTS: dict[str, Callable[[str], Iterable[dict]]] = {}
PRICE_COLUMN = "transaction_price_current"


def answer(function):
    EXPECTED_RESULTS[function.__name__] = function
    return function


def stored(data_dir: str) -> Tables:
    tables = Tables(
        *(
            {row["id"]: row for row in read_landed_rows(data_dir, table)}
            for table in (EVENTS, LISTINGS)
        )
    )
    for rows_by_listing, table in (
        (tables.images, IMAGES),
        (tables.price_points, PRICE_POINTS),
    ):
        for row in read_landed_rows(data_dir, table):
            rows_by_listing[row["classified_id"]].append(row)
    return tables


def admitted(data_dir: str, *feeds: str, rule: str | None = None) -> list[dict]:
    return by_hand.admitted(
        read_landed_rows(data_dir, DELIVERIES), feeds or (NOTIFICATION, EXPORT), rule
    )


def get_listings_with_child_counts(tables: Tables):
    for key, row in tables.listings.items():
        yield row | {
            "images": len(tables.images[key]),
            "price_points": len(tables.price_points[key]),
        }


def get_enriched_events(tables: Tables):
    for row in tables.events.values():
        error_kind = row["error"] and row["error"].split(":")[0]
        yield row | {
            "has_payload": row["payload"] is not None,
            "error_kind": error_kind,
            "outcome": error_kind or "valid",
        }


def grouped(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def find_connected_components(
    nodes: Iterable, groups: Iterable[Iterable]
) -> dict[object, set]:
    """Map each node to its connected component, treating nodes in the same group as connected."""
    components = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*(components[node] for node in group))
        components.update(dict.fromkeys(merged, merged))
    return components


def haversine_metres(point_a: tuple[float, float], point_b: tuple[float, float]) -> int:
    (lat1, lon1), (lat2, lon2) = map(math.radians, point_a), map(math.radians, point_b)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1))) + 0.5)


@answer
def ingest_notifications(data_dir):
    return get_listings_with_child_counts(
        Tables().ingest(admitted(data_dir, NOTIFICATION))
    )


@answer
def raw_to_avg_price(data_dir):
    listings = Tables().ingest(admitted(data_dir)).listings.values()
    sale_listings = [row for row in listings if row["transaction_type"] == "sale"]
    avg_prices = [
        {
            "department": department,
            "classifieds": len(rows),
            "avg_price": sum(row[PRICE_COLUMN] for row in rows) / len(rows),
        }
        for (department,), rows in grouped(sale_listings, "location_department").items()
    ]
    return sorted(avg_prices, key=lambda row: (-row["avg_price"], row["department"]))[
        :20
    ]


@answer
def stream_listing_state(data_dir):
    return get_listings_with_child_counts(stored(data_dir).ingest(admitted(data_dir)))


@answer
def ingest_exports(data_dir):
    exports = admitted(data_dir, EXPORT)
    current_counts = Counter(
        latest.delivery_id
        for latest in get_latest_valid_versions(extract_versions(exports)).values()
    )
    for row in exports:
        items = list(extract_versions([row]))
        yield row | {
            "outcome": by_hand.outcome(row),
            "items": len(items),
            "failed_items": sum(bool(item.reason) for item in items),
            "current_listings": current_counts[row["delivery_id"]],
        }


@answer
def stream_event_log(data_dir):
    return get_enriched_events(Tables().log(admitted(data_dir, rule="10.0.0.0/8")))


@answer
def custom_feed(data_dir):
    return get_enriched_events(
        Tables().log(admitted(data_dir, NOTIFICATION, EXPORT, "publisher-update"))
    )


@answer
def source_body_files(data_dir):
    for file in read_landed_rows(data_dir, SPOOL_FILES):
        content = file["content"]
        if (
            file["file_name"].endswith(".json")
            and file["feed"]
            in (
                NOTIFICATION,
                EXPORT,
            )
            and len(content) <= 10 * 2**20
        ):
            row = {
                "event_type": file["feed"],
                "received_at": file["modified_at"],
                "body": content.decode(errors="replace"),
            }
            checks = {
                "repaired": row["body"].encode() != content,
                "outcome": by_hand.outcome(row),
            }
            yield file | row | checks | {"body_sha256": by_hand.sha256(row["body"])}


@answer
def service_cycle(data_dir):
    tables = stored(data_dir)
    stages = {"rows_before": tables.rows()}
    stages["rows_after_ingest"] = tables.ingest(admitted(data_dir)).rows()
    stages["rows_after_retention"] = tables.expire(
        at(days=3 - 7), at(days=3 - 1)
    ).rows()
    for table in STORED_TABLES:
        yield {"table_name": table.name} | {
            stage: len(rows[table.name]) for stage, rows in stages.items()
        }


def get_served_table_sizes(data_dir):
    tables = stored(data_dir).serve(admitted(data_dir))
    return [{name: len(rows) for name, rows in tables.rows().items()}]


@answer
def payload_bytes_total(data_dir):
    totals = {}
    for source, tables in {
        "stored": stored(data_dir),
        "incoming": Tables().log(admitted(data_dir)),
    }.items():
        sizes = [
            len(row["payload"].encode())
            for row in tables.events.values()
            if row["payload"] is not None
        ]
        totals |= {f"{source}_payloads": len(sizes), f"{source}_bytes": sum(sizes)}
    return [totals]


def profile_published_columns(data_dir):
    for table in STORED_TABLES:
        rows = read_landed_rows(data_dir, table)
        for name, ddl, _ in table.attributes:
            values = [row[name] for row in rows if row[name] is not None]
            text_bytes = (
                sum(len(value.encode()) for value in values)
                if ddl == "string"
                else None
            )
            counts = {
                "row_count": len(rows),
                "null_count": len(rows) - len(values),
                "text_bytes": text_bytes,
            }
            yield {"table_name": table.name, "column_name": name} | counts


@answer
def ip_allowlist_filter(data_dir):
    rows = by_hand.sort_by_arrival(read_landed_rows(data_dir, DELIVERIES))
    yield {"rule": "(unset)", "admitted": len(rows), "refused": 0, "socket_only": 0}
    for rule in (
        "10.20.0.7",
        "10.0.0.0/8",
        "10.20.0.0/15",
        "2001:db8:a0::1",
        "2001:db8:a0::/44",
    ):
        match_counts = Counter(
            tuple(
                by_hand.address_matches(row[column], rule)
                for column in ("request_ip", "remote_ip")
            )
            for row in rows
        )
        refused = match_counts[False, False]
        yield {
            "rule": rule,
            "admitted": len(rows) - refused,
            "refused": refused,
            "socket_only": match_counts[False, True],
        }


@answer
def delivery_admission(data_dir):
    for row in by_hand.sort_by_arrival(read_landed_rows(data_dir, DELIVERIES)):
        if reason := by_hand.refusal(row, rule="10.0.0.0/8"):
            yield row | {"body_bytes": len(row["body"].encode()), "reason": reason}


@answer
def json_parse_classify(data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        float: "number",
        type(None): "null",
    }
    for row in admitted(data_dir):
        yield row | {
            "kind": (
                "blank"
                if by_hand.is_blank(row["body"])
                else json_types.get(type(parse(row["body"])), "broken")
            )
        }


@answer
def notification_type(data_dir):
    for row in admitted(data_dir, NOTIFICATION):
        yield row | {"notification_type": by_hand.notification_type(parse(row["body"]))}


@answer
def validate_notification(data_dir):
    for row in admitted(data_dir, NOTIFICATION):
        if (payload := parse(row["body"])) is not INVALID_JSON:
            yield from (
                row | {"path": path, "problem": problem}
                for path, problem in by_hand.faults(payload, LISTING_SCHEMA)
            )


@answer
def validate_export(data_dir):
    for row in admitted(data_dir, EXPORT):
        payload = parse(row["body"])
        export_valid = by_hand.outcome(row) == "valid"
        if isinstance(payload, dict) and isinstance(payload.get("items"), list):
            for index, item in enumerate(payload["items"]):
                item_valid = not any(by_hand.faults(item, LISTING_SCHEMA))
                flags = {"item_valid": item_valid, "export_valid": export_valid}
                yield row | flags | {
                    "item_pos": index,
                    "listing_id": item["id"].lower() if item_valid else None,
                }


@answer
def export_explode(data_dir):
    for version in extract_versions(admitted(data_dir, EXPORT)):
        yield vars(version) | version.row | {"storable": not version.reason}


@answer
def listing_flatten(data_dir):
    return (
        vars(version) | version.row
        for version in extract_versions(admitted(data_dir))
        if not version.reason
    )


@answer
def images_dedup(data_dir):
    for row in by_hand.deduplicate_snapshots(read_landed_rows(data_dir, SNAPSHOTS)):
        for index, image in by_hand.kept_images(row["listing"]).items():
            columns = {
                field_path.column: image[field_path.field.name]
                for field_path in get_scalar_paths(IMAGE_SCHEMA)
            }
            yield row | columns | {
                "entry_index": index,
                "classified_id": row["listing_id"].lower(),
            }


@answer
def listing_upsert(data_dir):
    existing = stored(data_dir).listings
    upserts = {
        key: version.row
        for key, version in get_latest_valid_versions(
            by_hand.extract_snapshot_versions(read_landed_rows(data_dir, SNAPSHOTS))
        ).items()
    }
    for key, row in (existing | upserts).items():
        yield row | {
            "origin": (
                "untouched"
                if key not in upserts
                else "updated" if key in existing else "inserted"
            )
        }


@answer
def images_replace(data_dir):
    return (
        stored(data_dir).apply(extract_versions(admitted(data_dir))).rows()[IMAGES.name]
    )


@answer
def price_history_replace(data_dir):
    return (
        stored(data_dir)
        .apply(extract_versions(admitted(data_dir)))
        .rows()[PRICE_POINTS.name]
    )


@answer
def upsert_failures(data_dir):
    versions = list(extract_versions(admitted(data_dir)))
    latest_delivery_ids = {
        key: latest.delivery_id
        for key, latest in get_latest_valid_versions(versions).items()
    }
    for version in versions:
        if reason := version.reason:
            yield vars(version) | {
                "classified_id": version.id,
                "reason": reason,
                "winning_delivery_id": latest_delivery_ids.get(version.id),
            }


@answer
def integrity_check(data_dir):
    rows = {table: read_landed_rows(data_dir, table) for table in STORED_TABLES}

    def count_duplicate_keys(table, *key_columns):
        return sum(
            len(group) > 1 for group in grouped(rows[table], *key_columns).values()
        )

    def count_orphans(table, foreign_key, parent_table):
        valid_keys = {row["id"] for row in rows[parent_table]} | {None}
        return sum(row[foreign_key] not in valid_keys for row in rows[table])

    violations = {
        (EVENTS, "primary_key"): count_duplicate_keys(EVENTS, "id"),
        (LISTINGS, "primary_key"): count_duplicate_keys(LISTINGS, "id"),
        (IMAGES, "primary_key"): count_duplicate_keys(IMAGES, "classified_id", "id"),
        (PRICE_POINTS, "primary_key"): count_duplicate_keys(
            PRICE_POINTS, "classified_id", "timestamp"
        ),
        (IMAGES, "unique_position"): count_duplicate_keys(
            IMAGES, "classified_id", "position"
        ),
        (LISTINGS, "foreign_key"): count_orphans(
            LISTINGS, "last_webhook_event_id", EVENTS
        ),
        (IMAGES, "foreign_key"): count_orphans(IMAGES, "classified_id", LISTINGS),
        (PRICE_POINTS, "foreign_key"): count_orphans(
            PRICE_POINTS, "classified_id", LISTINGS
        ),
    }
    for table in STORED_TABLES:
        required_columns = [
            column.name for column in table.attributes if column.required
        ]
        violations[table, "not_null"] = sum(
            any(row[name] is None for name in required_columns) for row in rows[table]
        )
    return [
        {"table_name": table.name, "rule": rule, "violations": count}
        for (table, rule), count in violations.items()
    ]


@answer
def listing_change_feed(data_dir):
    ignored_columns = (
        "provider",
        "notification_type",
        "last_webhook_event_id",
        "last_received_at",
        "meta_last_seen_at",
    )
    existing = stored(data_dir).listings
    for key, latest in get_latest_valid_versions(
        extract_versions(admitted(data_dir))
    ).items():
        old, new = existing.get(key, {}), latest.row
        changed_columns = sorted(
            column
            for column in old
            if column not in ignored_columns and old[column] != new[column]
        )
        yield {
            "id": key,
            "delivery_id": latest.delivery_id,
            "change": (
                "insert" if not old else "update" if changed_columns else "unchanged"
            ),
            "changed_columns": ",".join(changed_columns),
            "old_price": old.get(PRICE_COLUMN),
            "new_price": new[PRICE_COLUMN],
        }


def get_logged_versions(tables: Tables):
    deliveries = [
        row | {"delivery_id": event_id, "seq": 0, "body": row["payload"]}
        for event_id, row in tables.events.items()
        if row["error"] is None
        and row["payload"] is not None
        and row["event_type"] in (NOTIFICATION, EXPORT)
    ]
    return extract_versions(by_hand.sort_by_arrival(deliveries))


def get_latest_logged_versions(tables: Tables):
    return get_latest_valid_versions(get_logged_versions(tables))


@answer
def schema_backfill(data_dir):
    tables = stored(data_dir)
    sources = {
        (version.delivery_id, version.id): version
        for version in get_logged_versions(tables)
        if not version.reason
    }
    for key in {*tables.listings, *tables.price_points}:
        event_id = lookup(tables.listings, key, "last_webhook_event_id")
        source = sources.get((event_id, key))
        failure_conditions = {
            "no_listing": key not in tables.listings,
            "no_event": event_id not in tables.events,
            "no_payload": lookup(tables.events, event_id, "payload") is None,
            "no_source": source is None,
        }
        row = {
            "listing_id": key,
            "status": next(
                (reason for reason, applies in failure_conditions.items() if applies),
                "sourced",
            ),
        }
        if key in tables.listings:
            columns = {
                "timestamp": None,
                "price": tables.listings[key][PRICE_COLUMN],
                "new_value": source and source.export_id,
            }
            yield row | {"table_name": LISTINGS.name, **columns}
        history = source.listing["transaction"]["price"]["history"] if source else []
        ids_by_timestamp = {
            by_hand.to_millis(entry["timestamp"]): entry.get("id")
            for entry in reversed(history)
        }
        for point in tables.price_points.get(key, ()):
            entry_id = ids_by_timestamp.get(point["timestamp"])
            columns = {
                "price": point["value"],
                "new_value": entry_id if isinstance(entry_id, str) else None,
            }
            yield row | {
                "table_name": PRICE_POINTS.name,
                "timestamp": point["timestamp"],
                **columns,
            }


@answer
def store_repair(data_dir):
    tables, replayed_ids = stored(data_dir), []
    quarantined_counts = dict.fromkeys(
        [*tables.listings, *tables.images, *tables.price_points], 0
    )
    for key in quarantined_counts:
        images = sorted(
            tables.images.pop(key, []), key=lambda image: image["id"], reverse=True
        )
        if tables.listings.get(key, {}).get("last_webhook_event_id") in tables.events:
            tables.images[key] = list(
                {image["position"]: image for image in images}.values()
            )
            quarantined_counts[key] = len(images) - len(tables.images[key])
        else:
            points = tables.price_points.pop(key, [])
            quarantined_counts[key] = (
                bool(tables.listings.pop(key, None)) + len(images) + len(points)
            )
    for key, latest in get_latest_logged_versions(tables).items():
        if (
            key not in tables.listings
            or tables.listings[key]["last_received_at"] < latest.row["last_received_at"]
        ):
            tables.apply([latest])
            replayed_ids.append(key)
    for key in {*quarantined_counts, *replayed_ids}:
        yield {
            column: tables.listings.get(key, {}).get(column)
            for column in ("last_webhook_event_id", PRICE_COLUMN)
        } | {
            "id": key,
            "quarantined": quarantined_counts.get(key, 0),
            "replayed": key in replayed_ids,
            "images": len(tables.images[key]),
            "price_points": len(tables.price_points[key]),
        }


@answer
def payload_schema_drift(data_dir):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }

    def visit(value, path, field):
        yield path, json_types[type(value)], field is not None
        if isinstance(value, list):
            element_field = (
                replace(field, kind=Kind.OBJECT)
                if field and field.kind is Kind.ARRAY
                else None
            )
            for element in value:
                yield from visit(element, f"{path}[]", element_field)
        elif isinstance(value, dict):
            members = (
                {member.name: member for member in field.members}
                if field and field.kind is Kind.OBJECT
                else {}
            )
            for key, member in value.items():
                yield from visit(
                    member,
                    path + "." + re.sub(r"[.\[\\]", r"\\\g<0>", key),
                    members.get(key),
                )

    occurrences = defaultdict(list)
    for row in admitted(data_dir):
        schema = (
            (*LISTING_SCHEMA, optional("type"))
            if row["event_type"] == NOTIFICATION
            else by_hand.FEED_SCHEMAS[EXPORT]
        )
        if (payload := parse(row["body"])) is not INVALID_JSON:
            for path_info in visit(payload, "$", optional("", Kind.OBJECT, *schema)):
                occurrences[row["event_type"], *path_info].append(
                    (row["received_at"], row["delivery_id"])
                )
    for key, rows in occurrences.items():
        aggregates = len(rows), len(set(rows)), min(rows)[0], max(rows)[0]
        columns = (
            "event_type",
            "path",
            "json_type",
            "known",
            "occurrences",
            "deliveries",
            "first_at",
            "last_at",
        )
        yield dict(zip(columns, key + aggregates, strict=True))


@answer
def log_replay_audit(data_dir):
    tables = stored(data_dir)
    for key, latest in get_latest_logged_versions(tables).items():
        old = tables.listings.get(key, {})
        new = latest.row
        if not old or old["last_received_at"] < new["last_received_at"]:
            yield {
                "listing_id": key,
                "finding": "behind" if old else "missing",
                "event_id": latest.delivery_id,
                "logged_price": new[PRICE_COLUMN],
                "stored_event_id": old.get("last_webhook_event_id"),
                "stored_price": old.get(PRICE_COLUMN),
            }


@answer
def export_reconciliation(data_dir):
    existing = stored(data_dir).listings
    exported = get_latest_valid_versions(extract_versions(admitted(data_dir, EXPORT)))
    for key in existing | exported:
        old, new = existing.get(key, {}), (
            vars(exported[key]) | exported[key].row if key in exported else {}
        )
        is_match = all(
            old.get(column) == new.get(column)
            for column in (PRICE_COLUMN, "status_current")
        )
        yield {
            "id": key,
            "finding": (
                "only_export"
                if not old
                else "only_store" if not new else "same" if is_match else "differs"
            ),
            "export_id": new.get("export_id"),
            "export_price": new.get(PRICE_COLUMN),
            "export_status": new.get("status_current"),
            "stored_price": old.get(PRICE_COLUMN),
            "stored_status": old.get("status_current"),
        }


@answer
def field_completeness(data_dir):
    for (domain,), rows in grouped(
        read_landed_rows(data_dir, LISTINGS), "source_domain"
    ).items():
        for name in (
            column.name for column in LISTINGS.attributes if not column.required
        ):
            non_null_count = sum(row[name] is not None for row in rows)
            counts = {
                "listings": len(rows),
                "filled": non_null_count,
                "share": non_null_count / len(rows),
            }
            yield {"source_domain": domain, "column_name": name} | counts


@answer
def stream_state_with_retention(data_dir):
    pending = by_hand.deduplicate_snapshots(read_landed_rows(data_dir, SNAPSHOTS))[::-1]
    states, last_seen = {}, {}
    window_end = pending and pending[-1]["received_at"].replace(
        minute=0, second=0, microsecond=0
    )
    while pending:
        window_end += timedelta(hours=1)
        while pending and pending[-1]["received_at"] < window_end:
            row = pending.pop()
            key = row["listing_id"].lower()
            state = states.setdefault(
                key, {"listing_id": key, "expiries": 0, "last_expired_at": None}
            )
            state.update(last_snapshot_id=row["snapshot_id"], live=True)
            last_seen[key] = lookup(row["listing"], "meta", "lastSeenAt")
        for key in [
            key
            for key, seen_at in last_seen.items()
            if seen_at and seen_at < window_end - timedelta(days=7)
        ]:
            del last_seen[key]
            states[key].update(
                live=False,
                expiries=states[key]["expiries"] + 1,
                last_expired_at=window_end,
            )
    return states.values()


@answer
def nearby_comparables(data_dir):
    properties = {}
    for row in sorted(
        read_landed_rows(data_dir, LISTINGS),
        key=lambda row: (row["last_received_at"], row["id"]),
    ):
        coords = (row["location_latitude"], row["location_longitude"])
        if (
            None not in coords
            and coords != (0, 0)
            and abs(coords[0]) <= 90
            and abs(coords[1]) <= 180
        ):
            properties[row["property_id"]] = row | {"place": coords}
    for group in grouped(
        properties.values(), "property_type", "transaction_type"
    ).values():
        for subject in group:
            neighbours = sorted(
                (
                    haversine_metres(subject["place"], candidate["place"]),
                    candidate["property_id"],
                    candidate[PRICE_COLUMN],
                )
                for candidate in group
                if candidate is not subject
            )
            for rank, (distance_m, key, price) in enumerate(neighbours[:5], 1):
                if distance_m <= 1000:
                    yield subject | {
                        "rank": rank,
                        "comparable_id": key,
                        "distance_m": distance_m,
                        "comparable_price": price,
                    }


def get_listings_by_photo(data_dir: str) -> dict[str, set[str]]:
    listing_ids_by_hash = defaultdict(set)
    for row in read_landed_rows(data_dir, IMAGES):
        if re.fullmatch("[0-9a-fA-F]{16}", row["perceptual_hash"] or ""):
            listing_ids_by_hash[row["perceptual_hash"].lower()].add(
                row["classified_id"]
            )
    return listing_ids_by_hash


@answer
def similar_images(data_dir):
    hashes = sorted(
        (hex_hash, int(hex_hash, 16), len(listing_ids))
        for hex_hash, listing_ids in get_listings_by_photo(data_dir).items()
    )
    for (hash_a, bits_a, count_a), (hash_b, bits_b, count_b) in combinations(hashes, 2):
        if (distance := (bits_a ^ bits_b).bit_count()) <= 3:
            yield {
                "hash_a": hash_a,
                "hash_b": hash_b,
                "distance": distance,
                "listings_a": count_a,
                "listings_b": count_b,
            }


@answer
def property_clusters(data_dir):
    property_by_listing = {
        row["id"]: row["property_id"] for row in read_landed_rows(data_dir, LISTINGS)
    }
    photo_groups = (
        {property_by_listing[key] for key in keys if key in property_by_listing}
        for keys in get_listings_by_photo(data_dir).values()
    )
    for key, cluster in find_connected_components(
        property_by_listing.values(),
        (group for group in photo_groups if len(group) <= 5),
    ).items():
        yield {
            "property_id": key,
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
        }


@answer
def publisher_networks(data_dir):
    listing_counts = Counter()
    firms_by_contact = defaultdict(set)
    for row in read_landed_rows(data_dir, LISTINGS):
        if siren := row["publisher_siren"]:
            listing_counts[siren] += 1
            firms_by_contact[
                "email", (row["publisher_email"] or "").strip(" ").encode().lower()
            ].add(siren)
            firms_by_contact[
                "phone", re.sub("[^0-9]", "", row["publisher_phone"] or "")
            ].add(siren)
    for siren, firms in find_connected_components(
        listing_counts,
        (firms for (_, value), firms in firms_by_contact.items() if value),
    ).items():
        totals = {
            "network_firms": len(firms),
            "network_listings": sum(listing_counts[firm] for firm in firms),
        }
        yield {"siren": siren, "network_id": min(firms)} | totals


@answer
def relisting_chains(data_dir):
    for group in grouped(
        read_landed_rows(data_dir, LISTINGS), "property_id", "source_domain"
    ).values():
        chain_by_listing = {}
        for row in sorted(group, key=lambda row: row["meta_first_seen_at"]):
            first_seen_at = row["meta_first_seen_at"]
            candidates = sorted(
                (first_seen_at - candidate["meta_removed_at"], candidate["id"])
                for candidate in group
                if candidate["meta_first_seen_at"] < first_seen_at
                and candidate["meta_removed_at"]
            )
            chain = {
                "predecessor_id": None,
                "root_id": row["id"],
                "depth": 0,
                "original_first_seen_at": first_seen_at,
            }
            if predecessor_id := next(
                (
                    key
                    for gap, key in candidates
                    if timedelta(0) <= gap <= timedelta(days=30)
                ),
                None,
            ):
                chain = chain_by_listing[predecessor_id] | {
                    "predecessor_id": predecessor_id,
                    "depth": chain_by_listing[predecessor_id]["depth"] + 1,
                }
            chain_by_listing[row["id"]] = chain | {"id": row["id"]}
        yield from chain_by_listing.values()
