"""Purchase propensity, scored at a visit's first cart add so that likely abandoners can be targeted in time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    min_by,
    sqrt,
    struct,
    to_date,
    when,
)

from shoptrail.analytics.facts import (
    cookie_owners,
    named_events,
    not_null,
    with_event_name,
)
from shoptrail.analytics.users import PROFILE_ATTRIBUTES
from shoptrail.functions.events import has_event_name
from shoptrail.functions.times import day_start, seconds_between
from shoptrail.learning.scoring import (
    ProbabilityModel,
    cumulative_prior_totals,
    log_odds,
    store_scores,
    with_profile,
)
from shoptrail.model import (
    AD_CLICK,
    ADD_TO_CART,
    EVENT_COLUMNS,
    PAGE_VIEW,
    PURCHASE,
    Clickstream,
)
from shoptrail.operators.ordering import with_key_minimum
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import Store


def _visits_at_first_add(shop: Clickstream) -> DataFrame:
    """Return one row per visit with a cart add: its features as of the first add, and its first purchase time."""
    events = with_event_name(
        shop.events.filter(not_null("visit_id", "event_time")).select(*EVENT_COLUMNS),
        shop,
    )
    event_time = col("event_time")
    events = with_key_minimum(
        events,
        "visit_id",
        "event_time",
        when(has_event_name(ADD_TO_CART), event_time),
        "first_add_time",
    )
    up_to_first_add = event_time <= col("first_add_time")
    visits = events.filter(not_null("first_add_time")).groupBy(
        "visit_id", "first_add_time"
    )
    return visits.agg(
        F.min(when(up_to_first_add, col("cookie_id"))).alias("cookie_id"),
        F.min(event_time).alias("start_time"),
        min_by("page_id", struct(event_time, "page_id")).alias("page_id"),
        count_if(up_to_first_add & has_event_name(PAGE_VIEW)).alias("views"),
        bool_or(up_to_first_add & has_event_name(AD_CLICK)).alias("clicked_ad"),
        F.min(when(has_event_name(PURCHASE), event_time)).alias("first_purchase"),
    )


def _with_shopper(df: DataFrame, owners: DataFrame) -> DataFrame:
    """Add `user_id` and a `shopper` key built from the first non-null of user ID, cookie ID and visit ID."""
    identities = [
        concat(lit(f"{column} "), column)
        for column in ("user_id", "cookie_id", "visit_id")
    ]
    return df.join(owners, "cookie_id", "left").withColumn(
        "shopper", coalesce(*identities)
    )


def _shopper_history(
    shop: Clickstream, owners: DataFrame, lookup_keys: DataFrame
) -> DataFrame:
    """Return cart and order totals before each (`shopper`, `day`) in `lookup_keys`, even for days with no activity."""
    events = named_events(shop, ADD_TO_CART, PURCHASE).filter(
        not_null("visit_id", "event_time")
    )
    visit_days = events.groupBy(
        "cookie_id", "visit_id", to_date("event_time").alias("day")
    ).agg(
        F.max(has_event_name(ADD_TO_CART).cast("long")).alias("carts"),
        F.max(has_event_name(PURCHASE).cast("long")).alias("orders"),
    )
    shopper_days = _with_shopper(visit_days, owners).unionByName(
        lookup_keys.select("shopper", "day"), allowMissingColumns=True
    )
    return cumulative_prior_totals(shopper_days, "shopper", ["carts", "orders"])


def purchase_propensity(shop: Clickstream, store: Store, cutoff: date) -> DataFrame:
    """Score each visit whose first cart add is on or after `cutoff`, using a model trained only on earlier data.

    Features cover the visit's activity up to that add, the shopper's carts and orders on earlier days,
    and their profile. Stores the model, the scores and the evaluation metrics.
    """
    owners = materialize(cookie_owners(shop))
    visits = materialize(_with_shopper(_visits_at_first_add(shop), owners))
    visits = visits.withColumn("day", to_date("first_add_time"))
    visits = visits.join(
        _shopper_history(shop, owners, visits), ["shopper", "day"]
    ).join(shop.pages, "page_id", "left")
    seconds_per_view = seconds_between("start_time", "first_add_time") / greatest(
        "views", lit(1)
    )
    derived_features = {
        "landing": when(not_null("product_id"), "product page").otherwise(
            col("page_name")
        ),
        "log_views": log1p("views"),
        "log_pace": log1p(seconds_per_view),
        # Also bucket the time per view, as its effect is nonlinear: very fast visits are bots, very slow ones idle.
        "pace_band": floor(log1p(seconds_per_view)).cast("string"),
        "order_odds": log_odds("earlier_orders", "earlier_carts", 2, 3),
    }
    features = [*derived_features, "clicked_ad", *PROFILE_ATTRIBUTES]
    visits = with_profile(visits, shop.profiles).withColumns(derived_features)
    visits = materialize(
        visits.select(
            "visit_id", "first_add_time", "first_purchase", "earlier_carts", *features
        )
    )

    before_cutoff = col("first_add_time") < day_start(cutoff)
    purchased_before_cutoff = not_null("first_purchase") & (
        col("first_purchase") < day_start(cutoff)
    )
    # Downweight a shopper's later carts so that a few highly active shoppers don't dominate their segment.
    weight = 1 / sqrt(1 + col("earlier_carts"))
    model = ProbabilityModel.fit(
        visits.filter(before_cutoff),
        features,
        purchased_before_cutoff,
        weight,
        store.path("purchase_propensity_models"),
    )
    scored = model.score(visits.filter(~before_cutoff)).withColumn(
        "purchased", not_null("first_purchase")
    )
    scored = scored.select("visit_id", "first_add_time", "purchased", "score")
    return store_scores(scored, "purchased", model, store, "purchase_propensity")
