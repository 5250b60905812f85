"""Schemas of the JSON documents posted by the sender."""

from __future__ import annotations

from hearthfeed.schema.fields import Kind, Schema, optional, required

# The sender's enum values, used by filters and audits. Ingestion also accepts other values.
PROPERTY_TYPES = (
    "apartment",
    "building",
    "house",
    "land",
    "office",
    "other",
    "parking",
    "premises",
    "program",
    "shop",
)
TRANSACTION_TYPES = ("rent", "sale")
ENERGY_LABELS = ("a", "b", "c", "d", "e", "f", "g")

# JSON field names of a property's boolean features.
AMENITIES = (
    "airConditioningExists",
    "alarmExists",
    "atticExists",
    "balconyExists",
    "caretakerExists",
    "cellarExists",
    "doorCodeExists",
    "elevatorExists",
    "fireplaceExists",
    "garageExists",
    "gardenExists",
    "intercomExists",
    "isCondominium",
    "isDisabledFriendly",
    "isDualAspect",
    "isNew",
    "isOccupied",
    "parkingExists",
    "renovationIsNeeded",
    "swimmingPoolExists",
    "terraceExists",
    "toiletSeparateExists",
)

IMAGE_SCHEMA: Schema = (
    required("id", Kind.UUID),
    required("position", Kind.INT),
    required("url"),
    optional("averageHash"),
    optional("differenceHash"),
    optional("perceptualHash"),
)

PRICE_POINT_SCHEMA: Schema = (
    required("timestamp", Kind.TIME),
    required("value", Kind.INT),
)

_META_SCHEMA: Schema = (
    required("firstSeenAt", Kind.TIME),
    required("lastModifiedAt", Kind.TIME),
    required("lastSeenAt", Kind.TIME),
    optional("removedAt", Kind.TIME),
)

_PUBLISHER_SCHEMA: Schema = (
    required("isProfessional", Kind.BOOL),
    optional("type"),
    optional("email"),
    optional("phone"),
    optional("feesUrl"),
    optional("siren"),
    optional("siret"),
)

_LOCATION_SCHEMA: Schema = (
    required("city", Kind.OBJECT, required("name"), required("inseeCode")),
    required("country"),
    required("department"),
    required("postcode"),
    optional("latitude", Kind.NUMBER),
    optional("longitude", Kind.NUMBER),
)

_PROPERTY_SCHEMA: Schema = (
    required("type"),
    optional("area", Kind.REAL),
    optional("roomCount", Kind.INT),
    optional("bedroomCount", Kind.INT),
    optional("bathroomCount", Kind.INT),
    optional("showerRoomCount", Kind.INT),
    optional("toiletCount", Kind.INT),
    optional("floor", Kind.INT),
    optional("floorCount", Kind.INT),
    optional("constructionYear", Kind.INT),
    optional("renovationYear", Kind.INT),
    optional("balconyArea", Kind.REAL),
    optional("balconyCount", Kind.INT),
    optional("terraceArea", Kind.REAL),
    optional("terraceCount", Kind.INT),
    optional("landArea", Kind.REAL),
    optional("livingRoomArea", Kind.REAL),
    optional("orientation"),
    *(optional(amenity, Kind.BOOL) for amenity in AMENITIES),
)

_PRICE_SCHEMA: Schema = (
    required("current", Kind.INT),
    required("initial", Kind.INT),
    optional("perSquareUnit", Kind.INT),
    required("history", Kind.ARRAY, *PRICE_POINT_SCHEMA),
)

_RATING_SCHEMA: Schema = (
    optional("date", Kind.DATE),
    optional("label"),
    optional("value", Kind.INT),
)

_ENERGY_SCHEMA: Schema = (
    optional("dpe", Kind.OBJECT, *_RATING_SCHEMA),
    optional("ges", Kind.OBJECT, *_RATING_SCHEMA),
    optional(
        "heating", Kind.OBJECT, optional("source"), optional("system"), optional("type")
    ),
)

LISTING_SCHEMA: Schema = (
    required("id", Kind.UUID),
    required("propertyId", Kind.UUID),
    required("currency"),
    required("squareUnit"),
    optional("publishedAt", Kind.TIME),
    optional("title"),
    optional("description"),
    required("status", Kind.OBJECT, required("current")),
    required("meta", Kind.OBJECT, *_META_SCHEMA),
    required("source", Kind.OBJECT, required("domain"), required("url")),
    required("publisher", Kind.OBJECT, *_PUBLISHER_SCHEMA),
    optional(
        "contact", Kind.OBJECT, optional("name"), optional("email"), optional("phone")
    ),
    required("location", Kind.OBJECT, *_LOCATION_SCHEMA),
    required("property", Kind.OBJECT, *_PROPERTY_SCHEMA),
    required(
        "transaction",
        Kind.OBJECT,
        required("type"),
        required("price", Kind.OBJECT, *_PRICE_SCHEMA),
    ),
    optional("energy", Kind.OBJECT, *_ENERGY_SCHEMA),
    optional("media", Kind.OBJECT, optional("images", Kind.ARRAY, *IMAGE_SCHEMA)),
)

EXPORT_SCHEMA: Schema = (
    required("exportId"),
    required("items", Kind.ARRAY, *LISTING_SCHEMA),
)
