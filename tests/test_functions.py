"""Tests for row-level expressions. Request bodies and IP addresses are synthetic, many deliberately malformed."""

import ipaddress
import json
from random import Random

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthfeed.functions.addresses import AddressRule, address_key
from hearthfeed.functions.arrays import (
    deduplicate_images_sql,
    deduplicate_price_points_sql,
)
from hearthfeed.functions.extreme_json import parse_json, serialize_json
from hearthfeed.functions.json_text import to_canonical_json
from hearthfeed.functions.times import (
    HOUR,
    floor_to_interval,
    parse_time_sql,
    shift,
    utc_day,
    week_start,
)
from hearthfeed.functions.validation import shape_faults
from hearthfeed.ingest.bodies import map_reduce_parsed_bodies
from hearthfeed.schema.fields import Kind, optional, required
from hearthfeed.schema.listing import LISTING_SCHEMA
from hearthfeed.schema.tables import DELIVERIES
from tests.support import sequential
from tests.support.builders import ABSENT, make_delivery, document, make_df, image
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.drawing import draw


def evaluate_per_body(spark, bodies, column):
    deliveries_df = make_df(
        spark, DELIVERIES, [make_delivery(seq, body) for seq, body in enumerate(bodies)]
    )
    result_df = map_reduce_parsed_bodies(
        deliveries_df, lambda df: df.select("seq", column.alias("result"))
    )
    return [row["result"] for row in collect_dicts(result_df.orderBy("seq"))]


def test_parsing_requires_exactly_one_json_value(spark):
    forged = '1,"' + sequential.sha256("1") + '"] junk'
    fuzzed = draw(
        st.lists(st.sampled_from([*'{}[],:" \n\\1-.e0', '"a"', "null", "true"])).map(
            "".join
        ),
        500,
    )
    bodies = [
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "{'a': 1}",
        "[1,]",
        "NaN",
        "01",
        "/**/1",
        '"\n"',
        forged,
        *fuzzed,
    ]
    is_parsed = evaluate_per_body(spark, bodies, F.isnotnull("document"))
    assert dict(zip(bodies, is_parsed)) == {
        body: sequential.parse(body) is not sequential.INVALID_JSON for body in bodies
    }


def test_deeply_nested_json_parser_matches_reference_parser():
    tokens = [*'{}[],:" \n\\1-.e0', '"a"', '"a":', "null", "NaN", "[]", "{}"]
    texts = [
        '{"b": [1, {"a": 2, "a": "é"}], "a": 5e2}',
        "{[]: 1}",
        '{"a" 1}',
        '{"a": 1,}',
        "[1,]",
        "[1}",
        "1 1",
        "1][",
    ]
    prefix, suffix = '{"k": ' * 12_000, "}" * 12_000
    for text in [
        *texts,
        *draw(st.lists(st.sampled_from(tokens), max_size=5).map("".join), 60),
    ]:
        if (value := sequential.parse(text)) is sequential.INVALID_JSON:
            with pytest.raises(ValueError):
                parse_json(prefix + text + suffix)
        else:
            assert (
                serialize_json(parse_json(prefix + text + suffix))
                == prefix + sequential.printed(value) + suffix
            )


def test_payloads_are_stored_in_canonical_form(spark):
    numbers = st.integers(-(10**15), 10**15) | st.builds(
        lambda m, e: float(f"{m}e{e}"), st.integers(-999, 999), st.integers(-30, 15)
    )
    texts = st.text(st.characters(codec="utf-8") | st.sampled_from('",:\\1.0E'))
    values = st.recursive(
        st.booleans() | numbers | texts,
        lambda children: st.lists(children | st.none())
        | st.dictionaries(st.text('ab",:'), children),
        max_leaves=8,
    )
    bodies = [json.dumps(value, indent=1) for value in draw(values, 300)]
    bodies.append(
        '{"a": 1, "a": [5e2, 5.0, -0, 1e39, 0.10000000000000000555, 0.30000000000000004]}'
    )
    assert evaluate_per_body(spark, bodies, to_canonical_json("document")) == [
        sequential.printed(sequential.parse(body)) for body in bodies
    ]


def test_long_escaped_string_does_not_overflow_stack(spark):
    body = json.dumps([1e21, '\\"1.0,' * 200_000])
    assert evaluate_per_body(spark, [body], to_canonical_json("document")) == [
        sequential.printed(sequential.parse(body))
    ]


def test_validation_reports_each_error_path_without_descendants(spark):
    cases = [
        ({}, set()),
        (
            {
                "extra": [1],
                "type": {},
                "contact": None,
                "property.floor": 5.0,
                "property.roomCount": 2**40,
            },
            set(),
        ),
        (
            {
                "property.area": 0.001,
                "property.landArea": 650000.0,
                "property.floor": 10**37,
            },
            set(),
        ),
        (
            {"location": ABSENT, "currency": None},
            {("$.location", "missing"), ("$.currency", "missing")},
        ),
        (
            {"location.city": "x", "energy": []},
            {("$.location.city", "invalid"), ("$.energy", "invalid")},
        ),
        (
            {"property.floor": 1.5, "property.area": "3"},
            {("$.property.floor", "invalid"), ("$.property.area", "invalid")},
        ),
        (
            {"title": 7, "property.isNew": "true"},
            {("$.title", "invalid"), ("$.property.isNew", "invalid")},
        ),
        ({"publishedAt": "2023-02-29T00:00:00Z"}, {("$.publishedAt", "invalid")}),
        ({"status": {"Current": "available"}}, {("$.status.current", "missing")}),
        (
            {
                "media.images": [
                    image(1, 1),
                    None,
                    image(2, 2) | {"id": "x", "url": None},
                ]
            },
            {
                ("$.media.images[1]", "invalid"),
                ("$.media.images[2].id", "invalid"),
                ("$.media.images[2].url", "missing"),
            },
        ),
    ]
    actual = evaluate_per_body(
        spark,
        [document(1, overrides) for overrides, _ in cases],
        shape_faults(LISTING_SCHEMA, "document", True),
    )
    assert [{tuple(error.values()) for error in errors} for errors in actual] == [
        errors for _, errors in cases
    ]


def test_array_validation_stops_at_first_invalid_element(spark):
    schema = (
        optional(
            "rooms",
            Kind.ARRAY,
            required("size", Kind.OBJECT, optional("width", Kind.NUMBER)),
        ),
    )
    actual = evaluate_per_body(
        spark,
        [{"rooms": [{"size": {}}, {"size": 3}, {}]}, {}],
        shape_faults(schema, "document"),
    )
    assert actual == [[{"path": "$.rooms[1].size", "problem": "invalid"}], []]


def test_address_keys_match_stdlib_ipaddress(spark):
    def get_expected_key(text):
        try:
            address = ipaddress.ip_address(text.strip())
        except ValueError:
            return None
        address = getattr(address, "ipv4_mapped", None) or address
        return f"{address.version}{address.packed.hex()}"

    groups = st.sampled_from(
        [
            "",
            "0",
            "1",
            "00a",
            "FFFF",
            "ffff",
            "12345",
            "g",
            "1.2.3.4",
            "01.2.3.4",
            "256.1.1.1",
        ]
    )
    ips = draw(st.lists(groups, max_size=10).map(":".join), 1000)
    ips += [
        ip
        for address in draw(st.ip_addresses(), 200)
        for ip in (str(address), address.exploded)
    ]
    ips += [
        "::",
        "1:2:3:4:5:6:7::",
        "1:2:3:4::5:6:7:8",
        "0:0:0:0:0:ffff:1.2.3.4",
        " 1.2.3.4\t",
        "1.2.3",
        "[::1]",
    ]
    ips_df = spark.range(1).select(
        F.explode(F.split(F.lit("|".join(ips)), "[|]")).alias("ip")
    )
    assert dict(collect_sorted_tuples(ips_df.withColumn("key", address_key("ip")))) == {
        ip: get_expected_key(ip) for ip in ips
    }


def test_address_rules_are_normalized_when_parsed():
    assert AddressRule.parse(" 10.1.2.3/8 ") == AddressRule("40a000000", "40affffff")
    assert AddressRule.parse("::ffff:10.0.0.0/104") == AddressRule.parse("10.0.0.0/8")
    assert AddressRule.parse("2001:DB8::1") == AddressRule.parse(
        "2001:db8:0:0:0:0:0:1/128"
    )


@pytest.mark.parametrize(
    "text", ["", "10.0.0", "10.0.0.0/33", "fe80::1%eth0", "anyone"]
)
def test_rejects_invalid_address_rule(text):
    with pytest.raises(ValueError):
        AddressRule.parse(text)


def test_image_deduplication_ignores_id_and_position_of_dropped_images(spark):
    image_keys = st.tuples(
        st.sampled_from(["A", "a", "B", "C", None]), st.sampled_from([1, 2, 3, None])
    )
    galleries = [
        [("A", 1), ("A", 2), ("B", 2), ("C", 1)],
        *draw(st.lists(image_keys, max_size=7), 200),
    ]
    rng = Random(1)
    galleries.append(
        [(str(rng.randrange(900)), rng.randrange(900)) for _ in range(1600)]
    )
    df = spark.createDataFrame(
        list(enumerate(galleries)),
        "n int, images array<struct<id string, position int>>",
    )
    retained_indices = [
        row[1]
        for row in collect_sorted_tuples(
            df.selectExpr("n", f"{deduplicate_images_sql('images')}.entry_index")
        )
    ]
    documents = (
        {"media": {"images": [{"id": i, "position": p} for i, p in gallery]}}
        for gallery in galleries
    )
    assert retained_indices[0] == [0, 2]
    assert retained_indices == [
        list(sequential.kept_images(listing)) for listing in documents
    ]


def test_price_deduplication_keeps_first_point_per_millisecond_across_utc_offsets(
    spark,
):
    timestamps = [
        "2024-01-01T11:00:00.0009+02:00",
        "2024-01-01T09:00:00Z",
        "2024-01-02T08:59:00+23:59",
        "2023-01-01T00:00:00Z",
    ]
    df = spark.createDataFrame(
        [(list(enumerate(timestamps)),)],
        "history array<struct<value int, timestamp string>>",
    )
    dedup_sql = deduplicate_price_points_sql(
        "history", parse_time_sql("point.timestamp")
    )
    assert df.selectExpr(f"{dedup_sql}.value").first()[0] == [3, 0]


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    # Daylight saving time starts in the test session's time zone during the night after this timestamp.
    df = spark.sql("SELECT TIMESTAMP '2024-03-10 01:45:00Z' AS t")
    columns = [
        utc_day("t"),
        week_start(utc_day("t")),
        floor_to_interval("t", HOUR),
        shift("t", 24 * HOUR),
    ]
    (actual,) = collect_sorted_tuples(df.select(columns))
    assert list(map(str, actual)) == [
        "2024-03-10",
        "2024-03-04",
        "2024-03-10 01:00:00+00:00",
        "2024-03-11 01:45:00+00:00",
    ]
