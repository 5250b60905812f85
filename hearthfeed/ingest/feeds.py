"""Feed definitions for incoming deliveries. Adding a feed requires only a name and a validator."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthfeed.functions.validation import shape_faults
from hearthfeed.schema.fields import Kind, Schema, optional, required
from hearthfeed.schema.listing import EXPORT_SCHEMA, LISTING_SCHEMA


@dataclass(frozen=True)
class Feed:
    """An `event_type` value and the validator for its bodies.

    `validator` takes the name of a VARIANT column and returns that document's validation errors as
    `array<struct<path: string, problem: string>>`; an empty array means valid.
    """

    name: str
    validator: Callable[[str], Column]

    @classmethod
    def of_shape(cls, name: str, shape: Schema) -> Feed:
        """Create a feed whose bodies must be JSON objects matching the schema `shape`."""
        return cls(name, partial(shape_faults, shape))


NOTIFICATIONS = Feed.of_shape("classified-notification", LISTING_SCHEMA)
EXPORTS = Feed.of_shape("classifieds-export", EXPORT_SCHEMA)
LISTING_FEEDS = (NOTIFICATIONS, EXPORTS)

# Updates about a publishing company. They are logged if this feed is registered and never modify listings.
PUBLISHER_UPDATES = Feed.of_shape(
    "publisher-update",
    (
        required("siren", pattern="[0-9]{9}"),
        required("name"),
        required("updatedAt", Kind.TIME),
        optional("listingCount", Kind.INT),
    ),
)


def feed_name() -> Column:
    """Return an event's feed name, or '(none)' if `event_type` is null."""
    return F.coalesce("event_type", F.lit("(none)")).alias("event_type")
