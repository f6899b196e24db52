"""Flatten the JSON station feed published by a bike-share operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    posexplode_outer,
    rint,
    transform,
    when,
)

from spokewise.functions.text import valid_json_or_null

DOCUMENT_SCHEMA = "struct<last_updated: double, data: struct<stations: array<{item}>>>"
ENTRY_SCHEMA = """struct<
    station_id: string, short_name: string, name: string, lat: double, lon: double, capacity: double,
    rental_methods: array<string>, rental_uris: struct<android: string, ios: string>
>"""
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def flatten_feed(fetches: DataFrame) -> DataFrame:
    """Explode ``data.stations`` into one row per entry, with a 1-based ``entry_no`` within each fetch.

    A fetch without entries yields one row with a null ``entry_no``, as does a non-object array element.
    ``readable`` is false if the body is not entirely valid JSON or the array is missing.
    ``last_updated`` is in epoch seconds. Non-numeric values in numeric fields become null.
    """
    parsed = _parse_documents(fetches).withColumn(
        "readable", col("entries").isNotNull()
    )
    capacity = col("entry.capacity")
    return parsed.select(
        "*", posexplode_outer("entries").alias("place", "entry")
    ).select(
        "fetch_id",
        "fetched_at",
        "readable",
        when(col("entry").isNotNull(), col("place") + 1).alias("entry_no"),
        "last_updated",
        "entry.station_id",
        "entry.short_name",
        col("entry.name").alias("station_name"),
        "entry.lat",
        "entry.lon",
        when(capacity == rint(capacity), capacity.try_cast("int")).alias("capacity"),
        "entry.rental_methods",
        col("entry.rental_uris.android").alias("android_uri"),
        col("entry.rental_uris.ios").alias("ios_uri"),
    )


def is_placeholder() -> Column:
    """Return whether an entry is a placeholder, marked by longitude 0. A null longitude yields false."""
    return col("lon").eqNullSafe(0)


def filter_valid_entries(flattened_feed: DataFrame) -> DataFrame:
    """Return the station entries of a flattened feed, excluding placeholders."""
    return flattened_feed.filter(col("entry_no").isNotNull() & ~is_placeholder())


def filter_malformed_fetches(flattened_feed: DataFrame) -> DataFrame:
    """Return the fetches of a flattened feed whose body is malformed."""
    return flattened_feed.filter(~col("readable")).select("fetch_id", "fetched_at")


def _parse_documents(fetches: DataFrame) -> DataFrame:
    """Parse each fetch's body into ``last_updated`` and an ``entries`` array.

    A single non-object element makes the typed array null. Only those documents are reparsed, element by element.
    """

    def parse_body(item_type: str) -> Column:
        return from_json("body", DOCUMENT_SCHEMA.format(item=item_type), STRICT_JSON)

    def parse_item(item: Column) -> Column:
        return from_json(when(item.startswith("{"), item), ENTRY_SCHEMA, STRICT_JSON)

    parsed = (
        fetches.withColumn("body", valid_json_or_null("body"))
        .withColumn("typed", parse_body(ENTRY_SCHEMA))
        .withColumn(
            "again", when(col("typed.data.stations").isNull(), parse_body("string"))
        )
    )
    return parsed.select(
        "fetch_id",
        "fetched_at",
        coalesce("again.last_updated", "typed.last_updated").alias("last_updated"),
        coalesce(
            "typed.data.stations", transform("again.data.stations", parse_item)
        ).alias("entries"),
    )
