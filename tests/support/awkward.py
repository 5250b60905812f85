"""Generate small synthetic tables with many ties, boundary values, nulls, duplicates and malformed bodies.

Values are sampled from short lists, so collisions that are rare in real data are frequent. The data
is also skewed: about a third of each table shares a single key.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from hearthfeed.schema.fields import places
from hearthfeed.schema.listing import LISTING_SCHEMA
from hearthfeed.schema.tables import (
    DELIVERIES,
    EVENTS,
    IMAGES,
    LISTINGS,
    PRICE_POINTS,
    SNAPSHOTS,
    SPOOL_FILES,
)
from tests.support import builders as make
from tests.support.builders import ABSENT, EXPORT, NOTIFICATION, at, make_uuid

_LISTING_COUNT = 150
_PRICES = (0, 1, -5, 900, 1200, 150_000, 200_000, 200_000, 310_000, 2**31 - 1, -(2**31))
_TIMESTAMPS = (
    "2024-06-09T09:00:00Z",
    "2024-06-09T11:00:00+02:00",
    "2024-06-09T09:00:00.000900Z",
    "2024-06-09T09:00:00.001Z",
    "2024-06-06T00:00:00Z",
    "2024-06-05T23:59:59.999999999Z",
    "2024-06-03T04:00:00-00:00",
    "2024-02-29T23:30:00-23:59",
    "1969-12-31T23:59:59.9995Z",
)
_ARBITRARY_VALUES = (
    *(
        ABSENT,
        None,
        True,
        False,
        0,
        7,
        5.0,
        1.5,
        -2.5e-7,
        2**31,
        -(2**31),
        1e25,
        1e39,
        10**30,
    ),
    *(
        "",
        " ",
        "7",
        "true",
        "null",
        'é\n"1.0", 2.0E5:\\',
        make_uuid(3).upper(),
        make_uuid(3) + "\n",
        "2024-02-29",
        "2023-02-29",
    ),
    *(
        "2024-06-09T24:00:00Z",
        "2024-06-09T09:00:00",
        "2024-06-31T09:00:00Z",
        *_TIMESTAMPS[:3],
    ),
    *([], [None], [1], [{}], {}, {"Current": "x"}),
)
_NON_LISTING_BODIES = (
    *(
        "",
        " \t\r\n",
        "\N{NO-BREAK SPACE}\N{BYTE ORDER MARK}",
        "\x1f",
        "null",
        " null ",
        "42",
        '"ping"',
        "[]",
        "true",
    ),
    *(
        "{} x",
        "{}{}",
        "1,2",
        "{'a': 1}",
        '{"a": 01}',
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "1] [2",
        '{"id":',
    ),
    *(
        '{"a": 1, "a": 2.50}',
        '{"a": "\\u0000\\u001f\\/\\ud83d\\ude00"}',
        "[5e2, -0, 1E-3, 0.0, 1.25e+21]",
    ),
)
_IP_ADDRESSES = (
    *(
        None,
        "",
        "unknown",
        "10.20.0.7",
        " 10.20.0.7\t",
        "10.21.255.255",
        "10.22.0.0",
        "11.0.0.0",
        "010.20.0.7",
    ),
    *(
        "10.20.0.7:80",
        "::ffff:10.20.0.7",
        "::FFFF:a14:7",
        "::10.20.0.7",
        "2001:DB8:A0:0:0:0:0:1",
        "2001:db8:a0::1%eth0",
    ),
    *("2001:db8:af:ffff::", "2001:db8:b0::", "10.9.9.9", "10.9.9.9", "10.9.9.9"),
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    random = Random(seed)
    generators = {
        DELIVERIES: _generate_deliveries,
        SPOOL_FILES: _generate_spool_files,
        SNAPSHOTS: _generate_snapshots,
        EVENTS: _generate_events,
        LISTINGS: _generate_listings,
        IMAGES: _generate_images,
        PRICE_POINTS: _generate_price_points,
    }
    return make.land(
        output_dir,
        {table: generate_rows(random) for table, generate_rows in generators.items()},
    )


def _random_skewed_index(random: Random, size: int) -> int:
    return 0 if random.random() < 1 / 3 else random.randrange(size)


def _shuffle_with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 8)
    random.shuffle(rows)
    return rows


def _generate_document(random: Random, overrides: dict | None = None) -> dict:
    """Generate a schema-valid listing that often cannot be stored or has duplicates. `overrides` may invalidate it."""
    choose = random.choice
    number = _random_skewed_index(random, _LISTING_COUNT + 30)
    images = [
        make.image(choose(range(4)), choose([0, 1, 2, 3] * 6 + [2**31]))
        for _ in range(random.randrange(5))
    ]
    for image in random.sample(images, len(images) // 4):
        image["id"] = image["id"].upper()
    changes = {
        "id": choose([str.lower, str.upper])(make_uuid(number)),
        "type": choose(
            [
                ABSENT,
                "created",
                " removed ",
                "\N{EM SPACE}",
                7,
                3.0,
                -0.25,
                1e21,
                True,
                {"a": 1},
            ]
        ),
        "title": choose([ABSENT, None, "", "Vue dégagée, 3 pièces: 61.0 m²"]),
        "propertyId": choose(
            [make_uuid(1000), make_uuid(1000).upper(), make_uuid(1001)]
        ),
        "status.current": choose(["available", "available", "removed", "Available"]),
        "meta.lastModifiedAt": choose(_TIMESTAMPS),
        "meta.lastSeenAt": choose(_TIMESTAMPS),
        "location.department": choose(["06", "6", "2A"]),
        "property.area": choose([ABSENT, 0, 33.3, 80.5, 80.5, 80.5, 3.4e38, 3.5e38]),
        "energy.dpe": choose([ABSENT, None, {"label": "D", "date": "2020-02-29"}]),
        "transaction.type": choose(["sale", "sale", "rent"]),
        "transaction.price.current": choose([*_PRICES, 2**31]),
        "transaction.price.history": [
            {"value": choose([*_PRICES * 2, 2**40]), "timestamp": choose(_TIMESTAMPS)}
            for _ in range(random.randrange(4))
        ],
        "media": choose([{"images": images}] * 4 + [ABSENT, None, {}]),
    }
    return make.document(number, changes | (overrides or {}))


def _generate_body(random: Random, feed: str) -> str:
    def generate_listing(corruption_rate: float) -> dict:
        paths = [".".join(field_path.path) for field_path in places(LISTING_SCHEMA)]
        corrupted_paths = (
            random.sample(paths, random.choice([1, 1, 3]))
            if random.random() < corruption_rate
            else []
        )
        return _generate_document(
            random, {path: random.choice(_ARBITRARY_VALUES) for path in corrupted_paths}
        )

    if random.random() < 0.15:
        return random.choice(_NON_LISTING_BODIES)
    if feed == EXPORT:
        items = [
            generate_listing(0.1) for _ in range(random.randrange(5))
        ] + random.choice([[]] * 12 + [[None], [7, {}]])
        payload = {
            "exportId": random.choice(["", "weekly"] * 6 + [None, 7]),
            "items": random.choice([items] * 15 + [{}]),
        }
    elif feed == "publisher-update":
        payload = {
            "siren": random.choice(
                ["123456789"] * 4 + [123456789, "123456789\n", "12345678"]
            ),
            "name": random.choice(["", "Test & Co"] * 3 + [None]),
            "updatedAt": random.choice([*_TIMESTAMPS, "2024-06-09"]),
            "listingCount": random.choice([None, 3, 3.0, 2**40, 1.5, "3"]),
        }
    else:
        payload = generate_listing(0.5)
    body = json.dumps(
        payload, indent=random.choice([None, 2]), ensure_ascii=random.random() < 0.5
    )
    return random.choice(
        [body] * 20
        + [body[:-1], body + "}", "\N{BYTE ORDER MARK}" + body, '{"id": 0,' + body[1:]]
    )


def _random_feed(random: Random) -> str:
    return random.choice(
        [NOTIFICATION] * 7
        + [EXPORT] * 3
        + ["publisher-update", "Classified-Notification"]
    )


def _generate_deliveries(random: Random) -> list[dict]:
    rows = []
    for number in range(600):
        feed = _random_feed(random)
        redelivered = (
            rows
            and random.random() < 0.25
            and rows[_random_skewed_index(random, len(rows))]
        )
        row = make.make_delivery(
            number,
            redelivered["body"] if redelivered else _generate_body(random, feed),
            redelivered["event_type"] if redelivered else feed,
            seq=random.randrange(3),
            received_at=at(
                minutes=30 * random.randrange(110),
                microseconds=random.choice([0, 0, 1, 999, 1500]),
            ),
            request_ip=random.choice(_IP_ADDRESSES),
            remote_ip=random.choice(_IP_ADDRESSES),
        )
        # A few delivery IDs already exist in the event log, with a different received_at.
        rows.append(
            row | {"delivery_id": make_uuid(9000 + number)} if number % 50 == 7 else row
        )
    return _shuffle_with_duplicates(random, rows)


def _generate_spool_files(random: Random) -> list[dict]:
    rows = []
    for number in range(80):
        feed = _random_feed(random)
        content = _generate_body(random, feed).encode(
            random.choice(["utf-8"] * 4 + ["latin-1", "utf-16"]), "replace"
        )
        rows.append(
            {
                "file_name": f"body {number}"
                + random.choice([".json"] * 6 + [".JSON", ".json.tmp"]),
                "feed": feed,
                "modified_at": at(days=3, seconds=number // 2),
                "content": random.choice(
                    [content] * 8 + [b"", b'"\xed\xa0\x80 \xf0\x9f\x98 \xc0\xaf"']
                ),
            }
        )
    return rows


def _generate_snapshots(random: Random) -> list[dict]:
    null_paths = [
        "propertyId",
        "status",
        "meta.lastSeenAt",
        "meta.lastModifiedAt",
        "source.domain",
        "location",
        "transaction",
    ]
    changes = [
        {path: None}
        for path in (
            *null_paths,
            "transaction.price.current",
            "transaction.price.history",
        )
    ]
    changes += [
        {
            "media.images": [
                None,
                make.image(1, 1),
                {"id": make_uuid(2)},
                {"position": 2},
                {"id": make_uuid(3), "position": 3},
            ]
        },
        {
            "transaction.price.history": [
                None,
                {"timestamp": _TIMESTAMPS[0]},
                {"timestamp": _TIMESTAMPS[1], "value": 4},
            ]
        },
    ]
    rows = []
    for number in range(500):
        received_at = at(
            minutes=30 * random.randrange(150) * random.choice([1, 3]),
            microseconds=random.choice([0, 700]),
        )
        last_seen_at = received_at + (
            at(hours=random.choice([1, 0, -0.5, -100, -167, -167.5, -168, -169]))
            - make.NOW
        )
        overrides = {"meta.lastSeenAt": last_seen_at.isoformat()} | (
            random.choice(changes) if random.random() < 0.25 else {}
        )
        rows.append(
            make.snapshot(number, received_at, _generate_document(random, overrides))
        )
    return _shuffle_with_duplicates(random, rows)


def _generate_events(random: Random) -> list[dict]:
    rows = []
    for number in range(500):
        feed = random.choice([NOTIFICATION] * 4 + [EXPORT, None, "(none)", ""])
        minutes = random.choice(
            [
                -120,
                -24 * 60,
                -6 * 60,
                5 - 5 * random.randrange(60),
                -10 * random.randrange(500),
            ]
        )
        rows.append(
            make.make_event(
                number,
                at(minutes=minutes, microseconds=random.choice([0, 0, 1, -1])),
                event_type=feed,
                request_ip=random.choice(
                    [None, "", "10.0.0.1", "10.0.0.1", " 10.0.0.1"]
                ),
                payload=random.choice([None, _generate_body(random, feed)]),
                body_sha256=f"{_random_skewed_index(random, 300):064x}",
                error=random.choice(
                    [None] * 5
                    + ["", "invalid_json: x", "Invalid_JSON: x", "schema_invalid: y: z"]
                ),
            )
        )
    return rows


def _generate_listings(random: Random) -> list[dict]:
    choose, rows = random.choice, []
    for number in range(_LISTING_COUNT):
        first_seen_day = choose([-9, -40, -40, -15 * random.randrange(28)])
        latitude, longitude = choose(
            [(47.2, -1.55)] * 4 + [(90.0, 0.0), (0.0, 180.0), (0.0, 0.0)]
        )
        offset = choose([0, 0, 0, 1e-7, 0.001, 0.004, 0.009])
        rows.append(
            make.listing(
                number,
                last_webhook_event_id=make_uuid(
                    9000 + _random_skewed_index(random, 530)
                ),
                last_received_at=at(hours=-2 * random.randrange(4)),
                property_id=make_uuid(1000 + _random_skewed_index(random, 90)),
                title=choose([None, "", "Maison"]),
                status_current=choose(
                    ["available", "available", "removed", "Removed", " "]
                ),
                meta_first_seen_at=at(days=first_seen_day),
                meta_last_seen_at=at(
                    days=choose([1, 0, -1, -3, -7, -9]), microseconds=choose([0, 0, -1])
                ),
                meta_removed_at=choose(
                    [None, at(days=first_seen_day + choose([-15, 0, 15, 15, 30, 31]))]
                ),
                source_domain=choose(
                    ["a.example"] * 4
                    + ["A.example", "é.example", *(f"{n}.example" for n in range(5))]
                ),
                publisher_is_professional=random.random() < 0.8,
                publisher_siren=choose([None, "", *(f"{n:09d}" for n in range(40))]),
                publisher_email=choose(
                    [None] * 9
                    + [
                        "",
                        " ",
                        "a@x.example",
                        " A@X.example ",
                        "É@x.example",
                        "é@x.example",
                    ]
                ),
                publisher_phone=choose(
                    [None] * 9
                    + ["n/a", "+999 12", "99912", f"999{random.randrange(9)}"]
                ),
                location_city_insee_code=choose(["44001", "44002"]),
                location_department=choose(
                    ["06"] * 20 + ["6", "2A", *map(str, range(10, 40))]
                ),
                location_latitude=choose([latitude - offset] * 8 + [None, 468.2]),
                location_longitude=(
                    choose([1, -1]) * (longitude - offset)
                    if longitude
                    else choose([0.0, 0.0, 120.0])
                ),
                property_type=choose(["house", "house", "apartment", "House", "(all)"]),
                property_area=choose(
                    [
                        None,
                        0.0,
                        -3.0,
                        float("inf"),
                        float("nan"),
                        25.0,
                        50.0,
                        50.0,
                        100.0,
                        33.3,
                    ]
                ),
                property_garden_exists=choose([None, True, False]),
                transaction_type=choose(
                    ["sale", "sale", "sale", "rent", "rent", "Sale"]
                ),
                transaction_price_current=choose(_PRICES),
                energy_dpe_label=choose([None, "", "ns", "C", "b", "f"]),
            )
        )
    return rows


def _generate_images(random: Random) -> list[dict]:
    base_hashes = [0, 2**63, 2**64 - 1, *(random.getrandbits(64) for _ in range(40))]
    rows = []
    for number in range(500):
        bits = base_hashes[_random_skewed_index(random, len(base_hashes))]
        for _ in range(random.choice([0, 0, 1, 2, 4])):
            bits ^= 1 << random.randrange(64)
        hex_hash = f"{bits:016x}"
        rows.append(
            make.image(number, random.randrange(4))
            | {
                "classified_id": random.choice([str.lower] * 20 + [str.upper])(
                    make_uuid(_random_skewed_index(random, _LISTING_COUNT + 30))
                ),
                "perceptual_hash": random.choice(
                    [hex_hash] * 8
                    + [hex_hash.upper(), hex_hash[1:], hex_hash + "\n", "", None]
                ),
            }
        )
    return rows


def _generate_price_points(random: Random) -> list[dict]:
    keys = {
        (
            _random_skewed_index(random, _LISTING_COUNT + 30),
            random.choice([-9, -40, -random.randrange(400)]),
            random.choice([0, 0, 1, 400]),
        )
        for _ in range(700)
    }
    return [
        {
            "classified_id": make_uuid(number),
            "timestamp": at(days=days, microseconds=micros),
            "value": random.choice(_PRICES),
        }
        for number, days, micros in sorted(keys)
    ]
