"""Tests that compare each deterministic catalog query with an independent reference implementation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthfeed.catalog import load_reference_sql, discover_queries
from hearthfeed.schema.tables import (
    DELIVERIES,
    EVENTS,
    SNAPSHOTS,
    SPOOL_FILES,
    STORED_TABLES,
)
from tests.support import expected, sequential
from tests.support.builders import land
from tests.support.compare import (
    assert_same_rows,
    read_landed_rows,
    collect_dicts,
    run_duckdb,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]
DASHBOARD_CARD_QUERIES = {
    name
    for name, query in QUERIES.items()
    if "dashboard" in query.__module__ and "dashboard" not in name
}
# Expected row counts for queries that return rows even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "dashboard_refresh": 22,
    "duplicated_properties_by_domain": 1,
    "integrity_check": 12,
    "ip_allowlist_filter": 6,
    "payload_bytes_total": 1,
    "retention_report": 1,
    "retention_what_if": 16,
    "service_cycle": 4,
    "stream_full_service": 1,
}


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Run the selected queries concurrently and cache their results, since serial planning leaves cores idle."""
    test_items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    futures = {}

    def get_result(name: str, data_dir: str, test: pytest.Function):
        if (name, data_dir) not in futures:
            query_names = {
                item.callspec.params["name"]
                for item in test_items
                if item.function is test.function
            }
            with ThreadPoolExecutor(6) as pool:
                for query_name in query_names:
                    futures[query_name, data_dir] = pool.submit(
                        lambda query: query(spark, data_dir).toArrow(),
                        QUERIES[query_name],
                    )
        return futures[name, data_dir].result()

    return get_result


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return land(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys((DELIVERIES, SPOOL_FILES, SNAPSHOTS, *STORED_TABLES), ()),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, data_dir, name, request):
    result = result_of(name, data_dir, request.node)
    reference = run_duckdb(load_reference_sql(QUERIES[name]), data_dir)
    assert (result.column_names, result.schema.types) == (
        reference.column_names,
        reference.schema.types,
    )
    assert reference.num_rows > 0
    assert_same_rows(
        result, reference.to_pylist(), in_order=name in DASHBOARD_CARD_QUERIES
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(result_of, empty_dir, name, request):
    result = result_of(name, empty_dir, request.node)
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(
        result[column].null_count == 0
        for column in result.column_names
        if column != "text_bytes"
    )


def test_event_log_append_matches_sequential_reference_ignoring_error_details(
    spark, data_dir
):
    deliveries = expected.admitted(data_dir)
    events_df = QUERIES["event_log_append"](spark, data_dir)
    assert_same_rows(
        events_df.drop("error"),
        expected.get_enriched_events(expected.stored(data_dir).log(deliveries)),
    )

    expected_errors = {
        row["delivery_id"]: "invalid_json: empty body"
        for row in deliveries
        if sequential.is_blank(row["body"])
    }
    expected_errors |= {
        row["id"]: row["error"] for row in read_landed_rows(data_dir, EVENTS)
    }
    for row in collect_dicts(events_df):
        if row["id"] in expected_errors:
            assert row["error"] == expected_errors[row["id"]]
        elif row["error"]:
            assert (
                row["error"].startswith(row["error_kind"] + ": ")
                and "empty body" not in row["error"]
            )
