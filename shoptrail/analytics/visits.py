"""Tables with one row per event, visit or session."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from shoptrail.analytics.facts import (
    cookie_owners,
    named_events,
    not_null,
    with_event_name,
)
from shoptrail.functions.events import count_events_by_name, has_event_name, sum_columns
from shoptrail.functions.times import MINUTE
from shoptrail.model import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    EVENT_COLUMNS,
    INTEGER,
    PAGE_VIEW,
    PURCHASE,
    TEXT,
    TIME,
    Clickstream,
    build_schema,
)
from shoptrail.operators import kernels
from shoptrail.operators.intervals import label_with_period
from shoptrail.operators.skew import (
    SLICE_COLUMN,
    SkewSlicePlan,
    deduplicate_with_key_partitioning,
)
from shoptrail.operators.temporal import build_activity_spans, with_session_start
from shoptrail.sources.folders import materialize

VISIT_KEY = ("user_id", "visit_id")
_ACTIONS = {
    "cart_adds": ADD_TO_CART,
    "purchase": PURCHASE,
    "impressions": AD_IMPRESSION,
    "click": AD_CLICK,
}
_COUNTS = ("page_views", *_ACTIONS)
_CART_SEPARATOR = ", "
_SAMPLE_BUCKETS = 1_000_000
LOOKUP_ROWS_SETTING = "spark.shoptrail.smallLookupRows"
DEFAULT_LOOKUP_ROWS = 100_000

VISIT_SUMMARY_SCHEMA = build_schema(
    user_id=INTEGER,
    visit_id=TEXT,
    visit_start_time=TIME,
    **dict.fromkeys(_COUNTS, INTEGER),
    campaign=TEXT,
    cart_products=TEXT,
)


def _users_exceed_lookup_limit(shop: Clickstream) -> bool:
    """Return whether the users table exceeds the lookup row limit and should use a shuffle join."""
    return shop.users.count() > int(
        shop.users.sparkSession.conf.get(LOOKUP_ROWS_SETTING, str(DEFAULT_LOOKUP_ROWS))
    )


def wide_events(shop: Clickstream) -> DataFrame:
    """Enrich batch or streaming events with event type, page, user and campaign columns.

    Campaigns are joined by product, regardless of event date. `start_date` comes from the user and
    `end_date` from the campaign. All events and their columns are kept; multiple matches fan out.
    """
    events = shop.events.alias("event")
    # A shuffle hash join holds only one users partition per task and avoids sorting events, even for hot bot keys.
    users = (
        shop.users.hint("shuffle_hash")
        if _users_exceed_lookup_limit(shop)
        else shop.users
    )
    return (
        events.join(
            users.alias("user"), col("event.cookie_id") == col("user.cookie_id"), "left"
        )
        .join(
            shop.event_types.alias("type"),
            col("event.event_type") == col("type.event_type"),
            "left",
        )
        .join(
            shop.pages.alias("page"),
            col("event.page_id") == col("page.page_id"),
            "left",
        )
        .join(
            shop.campaigns.alias("campaign"),
            col("page.product_id") == col("campaign.products"),
            "left",
        )
        .select(
            "event.*",
            "type.event_name",
            "page.page_name",
            "page.product_category",
            "page.product_id",
            "user.start_date",
            "user.user_id",
            "campaign.campaign_id",
            "campaign.campaign_name",
            "campaign.end_date",
        )
    )


def _known_events(shop: Clickstream) -> DataFrame:
    return named_events(shop).join(shop.pages, "page_id")


def _visit_aggregates(views_only: bool) -> list[Column]:
    views = count_if(has_event_name(PAGE_VIEW)) if views_only else count("*")
    return [
        F.min("event_time").alias("visit_start_time"),
        views.alias("page_views"),
        *count_events_by_name(**_ACTIONS),
    ]


def _merge_visit_aggregates() -> list[Column]:
    return [F.min("visit_start_time").alias("visit_start_time"), *sum_columns(*_COUNTS)]


def _join_user_rows(partial_aggs: DataFrame, shop: Clickstream) -> DataFrame:
    """Join users by cookie. Duplicate user rows are intentionally kept, as the visit table counts every match."""
    return partial_aggs.join(
        shop.users.select("cookie_id", "user_id"), "cookie_id"
    ).drop("cookie_id")


def with_campaign(
    visits: DataFrame, campaigns: DataFrame, *, whole_days: bool = False
) -> DataFrame:
    """Add `campaign`, the name of the campaign active when the visit started, regardless of its products."""
    labels = ("campaign_id", "campaign_name")
    periods = campaigns.filter(not_null(*labels))
    labelled = label_with_period(
        visits, "visit_start_time", periods, labels, whole_days=whole_days
    )
    return labelled.drop("campaign_id").withColumnRenamed("campaign_name", "campaign")


def visit_counts(shop: Clickstream) -> DataFrame:
    """Return `visit_summary` without the campaign and cart columns, for analyses that need only the counts."""
    partial_aggs = (
        _known_events(shop)
        .groupBy("visit_id", "cookie_id")
        .agg(*_visit_aggregates(views_only=False))
    )
    return (
        _join_user_rows(partial_aggs, shop)
        .groupBy(*VISIT_KEY)
        .agg(*_merge_visit_aggregates())
    )


def campaign_visits(shop: Clickstream) -> DataFrame:
    """Return `visit_summary` without the cart column."""
    return with_campaign(visit_counts(shop), shop.campaigns)


def _events_with_cart_adds(shop: Clickstream) -> DataFrame:
    """Return known events, with `added` (product name) and `add_time` set on those included in `cart_products`."""
    is_cart_add = has_event_name(ADD_TO_CART) & not_null("product_id", "page_name")
    cart_columns = {
        "added": when(is_cart_add, col("page_name")),
        "add_time": when(is_cart_add, col("event_time")),
    }
    return _known_events(shop).withColumns(cart_columns)


def _aggregate_within_partitions(
    events: DataFrame, keys: Sequence[str], views_only: bool
) -> DataFrame:
    """Compute partial `_visit_aggregates` over nearby rows without a shuffle. A group may yield multiple rows."""
    is_view = has_event_name(PAGE_VIEW) if views_only else lit(True)
    flags = {
        "page_views": is_view,
        **{column: has_event_name(name) for column, name in _ACTIONS.items()},
    }
    counts = (flag.cast(INTEGER).alias(column) for column, flag in flags.items())
    rows = events.select(*keys, col("event_time").alias("visit_start_time"), *counts)
    merge_functions = {"visit_start_time": "min", **dict.fromkeys(_COUNTS, "sum")}
    return rows.mapInArrow(
        partial(kernels.merge_nearby_rows, merges=merge_functions),
        rows.schema.toNullable(),
    )


def visit_parts(shop: Clickstream, *, views_only: bool = False) -> DataFrame:
    """Return partial aggregates per user and visit, with separate rows for each (`added`, `add_time`) pair.

    Results from different event batches can be unioned.
    """
    events = _events_with_cart_adds(shop)
    keys = ("visit_id", "cookie_id", "add_time", "added")
    if _users_exceed_lookup_limit(shop):
        # The join already shuffles these rows. An extra shuffle would scatter each visit's rows and hurt compression.
        return _join_user_rows(
            _aggregate_within_partitions(events, keys, views_only), shop
        )
    return _join_user_rows(
        events.groupBy(*keys).agg(*_visit_aggregates(views_only)), shop
    )


def plan_large_cart_slices(rows: DataFrame) -> SkewSlicePlan:
    """Plan slices for visits with too many cart adds to sort in one task. Requires `added` and `add_time`."""
    return SkewSlicePlan(rows.filter(not_null("added")), ["visit_id"], "add_time")


def merge_visit_parts(
    partial_aggs: DataFrame, slice_plan: SkewSlicePlan, extra_counts: Sequence[str] = ()
) -> DataFrame:
    """Merge `visit_parts` into one row per user and visit, adding `cart_products` and summing any `extra_counts`.

    Non-skewed visits need a single aggregation. For skewed visits (see `plan_large_cart_slices`), cart
    strings are built per slice in parallel, then concatenated in one task. Null `add_time` values sort last.
    """
    totals = [*_merge_visit_aggregates(), *sum_columns(*extra_counts)]
    cart_entry = struct(col("add_time").isNull(), "add_time", "added", "text")
    cart_text = array_join(
        sort_array(collect_list(when(col("text") != "", cart_entry)))["text"], ""
    ).alias("text")

    product_text = repeat(
        concat(lit(_CART_SEPARATOR), "added"), col("cart_adds").cast("int")
    )
    parts, skewed_parts = slice_plan.split(
        partial_aggs.withColumn("text", product_text)
    )
    if skewed_parts is not None:
        slices = skewed_parts.groupBy(
            *VISIT_KEY, SLICE_COLUMN, col("add_time").isNull().alias("untimed")
        )
        slices = slices.agg(*totals, F.min("add_time").alias("add_time"), cart_text)
        parts = parts.unionByName(slices, allowMissingColumns=True)
    cart_products = when(
        col("text") != "", substr("text", lit(len(_CART_SEPARATOR) + 1))
    )
    return (
        parts.groupBy(*VISIT_KEY)
        .agg(*totals, cart_text)
        .withColumn("cart_products", cart_products)
        .drop("text")
    )


def visit_summary(
    shop: Clickstream, *, views_only: bool = False, whole_days: bool = False
) -> DataFrame:
    """Return one row per user and visit: start time, event counts, campaign and cart products in the order added.

    Events with an unknown type, page or cookie are excluded. `page_views` counts events of every type
    unless `views_only` is set. A campaign's period excludes its exact start time and its last day unless
    `whole_days` is set.
    """
    visits = merge_visit_parts(
        visit_parts(shop, views_only=views_only),
        plan_large_cart_slices(_events_with_cart_adds(shop)),
    )
    return with_campaign(visits, shop.campaigns, whole_days=whole_days).select(
        *VISIT_SUMMARY_SCHEMA.names
    )


def visit_summary_corrected(shop: Clickstream) -> DataFrame:
    """Return exactly one row per visit, using deduplicated events, actual page views and inclusive campaign dates.

    Visits with unknown cookies, pages or event types are kept, and shared cookies don't inflate counts.
    """
    events = shop.events.filter(not_null("visit_id")).select(*EVENT_COLUMNS)
    events = with_event_name(
        deduplicate_with_key_partitioning(events, "visit_id", "event_time"), shop
    )
    partial_aggs = events.groupBy("visit_id", "cookie_id").agg(
        *_visit_aggregates(views_only=True), F.max("event_time").alias("visit_end_time")
    )
    # The rebalance gives this side its own shuffle, which is required to split a skewed cookie in the join.
    owners = cookie_owners(shop).hint("rebalance")
    visits = (
        partial_aggs.join(owners, "cookie_id", "left")
        .groupBy("visit_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.max("visit_end_time").alias("visit_end_time"),
            *_merge_visit_aggregates(),
        )
        .select("visit_id", "user_id", "visit_start_time", "visit_end_time", *_COUNTS)
    )
    return label_with_period(
        visits, "visit_start_time", shop.campaigns, ["campaign_id"], whole_days=True
    )


def sessionize_cookies(shop: Clickstream, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Split each cookie's events into sessions at gaps over `gap_seconds`, counting distinct visit IDs per session."""
    events = shop.events.filter(not_null("cookie_id", "event_time"))
    spans = build_activity_spans(
        events,
        "cookie_id",
        "event_time",
        gap_seconds,
        by=["visit_id"],
        measures=[count("*").alias("event_count")],
    )
    return (
        with_session_start(materialize(spans), "cookie_id", gap_seconds)
        .withColumn("unlabelled", when(col("visit_id").isNull(), col("event_count")))
        .groupBy("cookie_id", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            *sum_columns("event_count", "unlabelled"),
            count_distinct("visit_id").alias("visits"),
        )
    )


def sample_visits(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a deterministic sample of visits, based only on a hash of `visit_id` and `seed`."""
    bucket = pmod(xxhash64("visit_id", lit(seed)), lit(_SAMPLE_BUCKETS))
    return events.filter(not_null("visit_id") & (bucket < fraction * _SAMPLE_BUCKETS))
