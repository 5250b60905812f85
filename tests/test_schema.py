import pytest

from hearthfeed.schema.fields import (
    Kind,
    optional,
    required,
    prune_schema,
    get_scalar_paths,
)
from hearthfeed.schema.tables import (
    DELIVERIES,
    LISTINGS,
    SNAPSHOTS,
    SPOOL_FILES,
    STORED_TABLES,
)
from hearthfeed.sources.landed import read_table, table_path


@pytest.mark.parametrize(
    "table", [DELIVERIES, SPOOL_FILES, *STORED_TABLES], ids=lambda table: table.name
)
def test_declared_schema_matches_parquet_schema(spark, sample_dir, table):
    assert (
        read_table(spark, sample_dir, table).dtypes
        == spark.read.parquet(table_path(sample_dir, table)).dtypes
    )


def test_declared_snapshot_fields_match_parquet_schema(spark, sample_dir):
    def get_leaf_fields(data_type, path=""):
        data_type = getattr(data_type, "elementType", data_type)
        if not hasattr(data_type, "fields"):
            return {(path, data_type.simpleString())}
        return set().union(
            *(
                get_leaf_fields(field.dataType, f"{path}.{field.name}")
                for field in data_type
            )
        )

    declared_fields = get_leaf_fields(read_table(spark, sample_dir, SNAPSHOTS).schema)
    unused_fields = {(".listing.transaction.price.history.id", "string")}
    assert declared_fields | unused_fields == get_leaf_fields(
        spark.read.parquet(table_path(sample_dir, SNAPSHOTS)).schema
    )


def test_required_listing_columns():
    assert {column.name for column in LISTINGS.attributes if column.required} == set(
        """id provider last_webhook_event_id last_received_at property_id currency square_unit status_current
        meta_first_seen_at meta_last_modified_at meta_last_seen_at source_domain source_url
        publisher_is_professional location_city_name location_city_insee_code location_country location_department
        location_postcode property_type transaction_type transaction_price_current transaction_price_initial""".split()
    )


def test_prune_schema_drops_objects_with_no_remaining_fields():
    schema = (
        required("id"),
        optional("homeTown", Kind.OBJECT, optional("zipCode")),
        optional("x", Kind.OBJECT, optional("y")),
    )
    pruned_schema = prune_schema(schema, lambda field_path: field_path.column != "x_y")
    assert pruned_schema == schema[:2]
    assert [field_path.column for field_path in get_scalar_paths(pruned_schema)] == [
        "id",
        "home_town_zip_code",
    ]
