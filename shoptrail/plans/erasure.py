"""Erase long-inactive users from the stored event, profile and cookie tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit

from shoptrail.analytics.facts import not_null, user_cookie_pairs
from shoptrail.functions.events import sum_if, sum_columns
from shoptrail.functions.times import day_start
from shoptrail.model import SCHEMAS, Clickstream, stored_name
from shoptrail.session import run_concurrently
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import Store, Table

logger = logging.getLogger(__name__)

# Delete from the cookie table (`users`) last: a restarted run needs it to determine which cookies to erase.
_DELETE_ORDER = ("events", "profiles", "users")


class IncompleteErasureError(RuntimeError):
    """Raised when a stored table still contains an erased user or cookie."""


def find_inactive_users(shop: Clickstream, cutoff: date) -> DataFrame:
    """Return users with no cookie started or event received on or after `cutoff`, with per-user deletion counts.

    Cookies shared with an active user are retained. A cookie shared by several erased users is counted for each.
    """
    is_recent = bool_or(col("received_at") >= day_start(cutoff)).alias("seen_lately")
    activity = shop.events.groupBy("cookie_id").agg(
        count("*").alias("event_rows"), is_recent
    )
    pairs = shop.users.filter(not_null("user_id")).groupBy("user_id", "cookie_id")
    pairs = pairs.agg(
        count("*").alias("cookie_rows"),
        bool_or(col("start_date") >= cutoff).alias("begun_lately"),
    )
    pairs = materialize(pairs.join(activity, "cookie_id", "left"))

    active_users = (
        pairs.filter(col("seen_lately") | col("begun_lately"))
        .select("user_id")
        .distinct()
    )
    retained_cookies = (
        pairs.join(active_users, "user_id", "left_semi")
        .select("cookie_id", lit(True).alias("spared"))
        .distinct()
    )
    profiles = shop.profiles.filter(not_null("user_id")).select(
        "user_id", lit(1).alias("profile_rows")
    )
    user_records = pairs.join(retained_cookies, "cookie_id", "left").unionByName(
        profiles, allowMissingColumns=True
    )
    is_erased = not_null("cookie_id") & col("spared").isNull()
    return (
        user_records.join(active_users, "user_id", "left_anti")
        .groupBy("user_id")
        .agg(
            *sum_columns("cookie_rows", "profile_rows"),
            count_if(is_erased).alias("erased_cookies"),
            sum_if(is_erased, "event_rows").alias("event_rows"),
        )
    )


def _delete_and_verify(table: Table, ids_to_erase: dict[str, DataFrame]) -> None:
    """Rewrite the table without the rows matching `ids_to_erase`, if it has any, and verify that none remain."""
    join_keys = [key for key in ids_to_erase if key in table.schema.names]

    def has_matching_rows() -> bool:
        return any(
            not table.read().join(ids_to_erase[key], key, "left_semi").isEmpty()
            for key in join_keys
        )

    if has_matching_rows():
        retained = table.read()
        for key in join_keys:
            retained = retained.join(ids_to_erase[key], key, "left_anti")
        table.replace(retained)
        if has_matching_rows():
            raise IncompleteErasureError(
                f"{table.path} still holds an erased user or cookie"
            )


def erase_inactive_users(
    seed_tables: Clickstream, store: Store, cutoff: date
) -> DataFrame:
    """Delete all stored rows for the users from `find_inactive_users` and their cookies, and return the receipt.

    Tables that don't exist yet are initialized from `seed_tables`. The receipt is written before any
    deletion, so a restarted run completes the same erasure. Old table copies written by this run are deleted.
    Copies from earlier runs are no longer part of the table, but only trigger a warning: purge them manually.
    """
    tables = {
        name: store.table(stored_name(name), SCHEMAS[name]) for name in _DELETE_ORDER
    }
    loaders = (
        partial(table.read_or_start, seed_tables.table(name))
        for name, table in tables.items()
    )
    shop = Clickstream.of(**dict(zip(tables, run_concurrently(store.spark, loaders))))
    receipt_table = store.table(f"erasure_receipt_{cutoff:%Y%m%d}")
    receipt = (
        receipt_table.read()
        if receipt_table.exists()
        else receipt_table.replace(find_inactive_users(shop, cutoff))
    )

    users = receipt.select("user_id")
    cookie_owners = user_cookie_pairs(shop).join(
        users.withColumn("goes", lit(True)), "user_id", "left"
    )
    cookies = (
        cookie_owners.groupBy("cookie_id")
        .agg(bool_and(not_null("goes")).alias("goes"))
        .filter("goes")
    )
    ids_to_erase = {"user_id": users, "cookie_id": materialize(cookies.drop("goes"))}
    for table in tables.values():
        _delete_and_verify(table, ids_to_erase)
    if stale_paths := [path for table in tables.values() for path in table.leftovers()]:
        logger.warning(
            "Erased rows remain in copies from earlier runs until you purge %s",
            ", ".join(stale_paths),
        )
    return receipt
