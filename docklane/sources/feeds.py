"""Parse station status feeds into messages and station information feeds into a station list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.functions import json_text
from docklane.functions.parsing import parse_integer, parse_number
from docklane.operators.rows import first_per_key, with_columns_no_pushdown

STATION_DETAILS = ("name", "lat", "lon", "capacity", "region_id")

_ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Parse each response into ``stations`` (one string per item) and ``last_updated`` (JSON).

    ``stations`` is null if the payload is invalid JSON or has no ``data.stations`` array. Only
    items that are JSON objects start with a brace. Items retain the markers from ``mark_numbers``.
    """
    payload = F.col("payload")
    envelope_schema = "last_updated string, data struct<stations array<string>>"
    marked = with_columns_no_pushdown(
        responses, {"payload": json_text.mark_numbers(payload)}
    )
    parsed = with_columns_no_pushdown(
        marked, {"parsed": json_text.parse_object(payload, envelope_schema)}
    )

    # Parsed as text, the string "{}" is indistinguishable from an object. Reparse as variant to
    # disambiguate, but only if the payload has a string starting with a literal or escaped brace.
    items = F.col("parsed.data.stations")
    variant_items = F.from_json(payload, "data struct<stations array<variant>>")[
        "data"
    ]["stations"]
    non_string_items = F.zip_with(
        items,
        F.coalesce(variant_items, F.array()),
        lambda text, value: F.when(~json_text.is_string(value), text),
    )
    has_object_like_string = payload.contains('"{') | payload.contains('"\\u007')
    last_updated_variant = F.from_json(payload, "last_updated variant")["last_updated"]
    last_updated_json = json_text.as_json(
        F.col("parsed.last_updated"), last_updated_variant
    )
    return parsed.select(
        "fetch_id",
        "feed",
        "fetched_at",
        F.when(has_object_like_string, non_string_items)
        .otherwise(items)
        .alias("stations"),
        last_updated_json.alias("last_updated"),
    )


def _explode_stations(envelopes: DataFrame, keys: list[str]) -> DataFrame:
    """Explode ``stations`` objects into rows of ``item_no``, ``item`` text and parsed ``fields``."""
    other_cols = [name for name in envelopes.columns if name != "stations"]
    items = envelopes.select(
        *other_cols, F.posexplode_outer("stations").alias("item_no", "item")
    )
    fields = F.from_json(
        json_text.strip_number_markers(F.col("item")), json_text.string_fields_ddl(keys)
    )
    return with_columns_no_pushdown(
        items.filter(F.col("item").startswith("{")), {"fields": fields}
    )


def _item_text(key: str) -> Column:
    return json_text.scalar_text(F.col("item"), F.col("fields"), key)


def status_messages(envelopes: DataFrame) -> DataFrame:
    """Build one JSON message per station in ``envelopes``, adding fetch and feed timestamps."""
    with_timestamps = envelopes.withColumns(
        {
            "fetch_time": json_text.to_json_string(
                F.date_format("fetched_at", _ISO_UTC)
            ),
            "feed_last_updated": parse_integer(F.col("last_updated")),
        }
    )
    timestamp_fields = {
        "ingest_ts": F.col("fetch_time"),
        "feed_last_updated": F.col("last_updated"),
    }
    messages = with_columns_no_pushdown(
        _explode_stations(with_timestamps, ["station_id"]),
        {"data": json_text.set_json_fields(F.col("item"), timestamp_fields)},
    )
    return messages.select(
        "fetch_id",
        "item_no",
        _item_text("station_id").alias("station_id"),
        "feed_last_updated",
        json_text.restore_marked_numbers(F.col("data")).alias("data"),
        F.col("fetched_at").alias("publish_time"),
    )


def split_status_feeds(responses: DataFrame) -> DataFrame:
    """Parse responses into status messages. Stateless and shuffle-free, so safe for streaming."""
    return status_messages(parse_envelopes(responses))


def fetch_report(envelopes: DataFrame) -> DataFrame:
    """Return each parsed response's ``usable`` flag, message count and feed timestamp."""
    station_objects = F.filter("stations", lambda item: item.startswith("{"))
    return envelopes.select(
        "fetch_id",
        "feed",
        "fetched_at",
        F.isnotnull("stations").alias("usable"),
        F.coalesce(F.array_size(station_objects), F.lit(0)).alias("messages"),
        parse_integer(F.col("last_updated")).alias("feed_last_updated"),
    )


def parse_station_info(envelopes: DataFrame) -> DataFrame:
    """Return one typed row per station object in the parsed station information responses."""
    fields = F.col("fields")
    return (
        _explode_stations(envelopes, ["station_id", *STATION_DETAILS])
        .withColumns(
            {
                "station_id": _item_text("station_id"),
                "name": _item_text("name"),
                "lat": parse_number(fields["lat"]),
                "lon": parse_number(fields["lon"]),
                "capacity": parse_integer(fields["capacity"]),
                "region_id": _item_text("region_id"),
            }
        )
        .drop("item", "fields")
    )


def usable_envelopes(responses: DataFrame) -> DataFrame:
    """Parse responses and keep those with a ``stations`` array, even an empty one."""
    return (
        parse_envelopes(responses).drop("last_updated").filter(F.isnotnull("stations"))
    )


def _get_latest_per_feed(df: DataFrame) -> DataFrame:
    return first_per_key(df, ["feed"], [F.desc("fetched_at"), F.desc("fetch_id")])


def current_station_info(responses: DataFrame) -> DataFrame:
    """Return the stations in each feed's latest usable response, keeping duplicate and null IDs.

    Older responses are parsed only for feeds whose latest response is unusable.
    """
    latest = parse_envelopes(_get_latest_per_feed(responses)).drop("last_updated")
    unusable_feeds = (
        latest.filter(F.isnull("stations")).agg(F.collect_set("feed")).scalar()
    )
    fallback = _get_latest_per_feed(
        usable_envelopes(
            responses.filter(F.array_contains(unusable_feeds, F.col("feed")))
        )
    )
    return parse_station_info(latest.union(fallback)).select(
        "feed",
        "item_no",
        "station_id",
        *STATION_DETAILS,
        F.col("fetched_at").alias("ingest_ts"),
    )
