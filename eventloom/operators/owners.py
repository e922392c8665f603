"""Which app user a billing or device id belongs to.

Billing rows and analytics records carry a second id beside ``user_id``: the billing profile and the
pseudonymous device id. A second id has an owner when all rows that hold it together with a user name
the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions import records as R
from eventloom.operators import normalize as N

RESOLVED_COLUMNS = ["source", "source_file", "member", "record_index", "event_name", "event_ts", "user_id", "found_by"]


def billing_ids(rows: DataFrame) -> DataFrame:
    """Billing rows, valid or not, with ``own_id`` and ``second_id``."""
    return rows.withColumns({"own_id": F.col("user_id"), "second_id": F.col("profile_id")})


def analytics_ids(records: DataFrame) -> DataFrame:
    """Checked analytics records with ``own_id`` and ``second_id``, null unless they are JSON strings."""
    return N.check_analytics_records(records).withColumns({
        "own_id": R.json_string_field(F.col("parsed"), "$.user_id"),
        "second_id": R.json_string_field(F.col("parsed"), "$.user_pseudo_id")})


def owners(ids: DataFrame) -> DataFrame:
    """``second_id, owner`` for every second id that only one user is seen with."""
    return (ids.where("own_id is not null and second_id is not null")
            .groupBy("second_id").agg(F.min("own_id").alias("owner"), F.max("own_id").alias("latest"))
            .where("owner = latest").drop("latest"))


def with_person(ids: DataFrame) -> DataFrame:
    """Add ``owner``: that of the row's second id, or null.

    The join carries rows whose second id is null or very frequent; adaptive execution splits those.
    """
    return ids.join(owners(ids), "second_id", "left")


def resolve_users(rows: DataFrame, records: DataFrame) -> DataFrame:
    """All valid events of both exports with the user they belong to, and how that user was found.

    ``found_by`` is ``user_id`` for an event that names its user, else the kind of id that led to
    one; both are null where none did. Rows with an invalid time or amount are no events, but count
    as evidence of who owns an id. Empty text is an id.
    """
    def found(events: DataFrame, kind: str) -> list:
        by = F.when(events.own_id.isNotNull(), "user_id").when(events.owner.isNotNull(), kind)
        return [F.coalesce("own_id", "owner").alias("user_id"), by.alias("found_by")]

    billing = with_person(N.check_subscription_rows(billing_ids(rows)).select(
        "source_file", "record_index", F.col("Event_Name").alias("event_name"), F.col("_ts").alias("event_ts"), "error", "own_id", "second_id"))
    analytics = with_person(analytics_ids(records).select(
        "source_file", "member", "record_index", R.json_string_field(F.col("parsed"), "$.event_name").alias("event_name"),
        F.timestamp_micros("micros").alias("event_ts"), "error", "own_id", "second_id"))
    billing = billing.where("error is null").select(
        F.lit(N.SUBSCRIPTION).alias("source"), "source_file", F.lit(None).cast("string").alias("member"), "record_index",
        "event_name", "event_ts", *found(billing, "profile_id"))
    analytics = analytics.where("error is null").select(
        F.lit(N.ANALYTICS).alias("source"), "source_file", "member", "record_index", "event_name", "event_ts",
        *found(analytics, "user_pseudo_id"))
    return billing.unionByName(analytics).select(*RESOLVED_COLUMNS)
