"""User journey and navigation path analysis.

A view is a deduplicated page view with a non-null visit ID, page ID and timestamp. Views within a visit
are ordered by timestamp, then by page ID.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    desc_nulls_first,
    get,
    row_number,
    size,
    when,
)

from shoptrail.analytics.facts import (
    VIEW_ORDER,
    named_events,
    not_null,
    get_page_transitions,
    page_sections,
    get_page_views,
    views_and_purchases,
    first_and_last_views,
)
from shoptrail.functions.events import sum_columns
from shoptrail.functions.ratios import percent
from shoptrail.functions.times import micros_between
from shoptrail.model import Clickstream
from shoptrail.operators.mining import frequent_subsequences
from shoptrail.operators.ordering import with_lag_lead
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.relational import rank_top_k
from shoptrail.operators.skew import split_heavy_keys
from shoptrail.operators.spreading import repartition_by_keys, estimate_partitions

_PATH_SEPARATOR = " > "
_ORDINALS = ("first", "second", "third", "fourth", "fifth", "sixth")


def event_sequences(shop: Clickstream, length: int = 3, k: int = 20) -> DataFrame:
    """Return the `k` most frequent sequences of `length` consecutive event types within a visit."""
    if not 2 <= length <= len(_ORDINALS):
        raise ValueError(f"length must be from 2 to {len(_ORDINALS)}")
    type_cols = [f"{ordinal}_type" for ordinal in _ORDINALS[:length]]
    order_cols = ("event_time", "event_type", "page_id")
    events = (
        named_events(shop)
        .filter(not_null("visit_id", "event_time"))
        .select("visit_id", *order_cols)
    )
    lead_specs = {
        name: ("event_type", offset) for offset, name in enumerate(type_cols) if offset
    }
    ngrams = with_lag_lead(
        events, "visit_id", order_cols, lead_specs
    ).withColumnRenamed("event_type", type_cols[0])
    per_visit = (
        ngrams.filter(not_null(type_cols[-1]))
        .groupBy("visit_id", *type_cols)
        .agg(count("*").alias("occurrences"))
    )
    counts = per_visit.groupBy(*type_cols).agg(
        *sum_columns("occurrences"), count("*").alias("visits")
    )
    return rank_top_k(counts, [desc("occurrences"), *type_cols], k)


def navigation_paths(shop: Clickstream, depth: int = 4, k: int = 50) -> DataFrame:
    """Return the top `k` entry paths (a visit's first `depth` page names) with total and purchasing visit counts."""
    regular_df, skewed_df = split_heavy_keys(
        views_and_purchases(shop, known_pages_only=True), ["visit_id"], "event_time"
    )
    # Spark also applies the rank limit before the shuffle, but it keeps all ties, so deduplicate skewed visits first.
    events = (
        regular_df
        if skewed_df is None
        else regular_df.unionByName(skewed_df.select(*regular_df.columns).distinct())
    )
    position = dense_rank().over(Window.partitionBy("visit_id").orderBy(*VIEW_ORDER))
    first_events = events.withColumn("position", position).filter(
        col("position") <= depth + 1
    )
    # A visit's purchases all rank first (nulls sort first), which shifts its view positions by one.
    purchased = bool_or(col("page_id").isNull())
    page_at = {
        n: F.max(when(col("position") == n, col("page_id")))
        for n in range(1, depth + 2)
    }
    steps = [
        when(purchased, page_at[n + 1]).otherwise(page_at[n]).alias(f"page_{n}")
        for n in range(1, depth + 1)
    ]
    visits = (
        first_events.groupBy("visit_id")
        .agg(purchased.alias("purchased"), *steps)
        .filter(not_null("page_1"))
    )

    for n in range(1, depth + 1):
        page_names = shop.pages.select("page_id", "page_name").toDF(
            f"page_{n}", f"name_{n}"
        )
        visits = visits.join(page_names, f"page_{n}", "left")
    path = concat_ws(_PATH_SEPARATOR, *(f"name_{n}" for n in range(1, depth + 1)))
    path_counts = visits.groupBy(path.alias("page_path")).agg(
        count("*").alias("visits"), count_if("purchased").alias("purchasing_visits")
    )
    return rank_top_k(path_counts, [desc("visits"), "page_path"], k)


def _visit_page_stats(events: DataFrame) -> DataFrame:
    """Aggregate `views_and_purchases` by visit and page: count distinct `views` and flag drop-offs as `is_lost`."""
    visit_pages = events.groupBy("visit_id", "page_id").agg(
        count_distinct("event_time").alias("views"),
        F.max("event_time").alias("event_time"),
    )
    # A purchase ranks as more recent than any view, so a purchasing visit has no drop-off page.
    recency_rank = row_number().over(
        Window.partitionBy("visit_id").orderBy(*map(desc_nulls_first, VIEW_ORDER))
    )
    return visit_pages.withColumn("is_lost", recency_rank == 1)


def drop_off_points(shop: Clickstream) -> DataFrame:
    """Count views and drop-offs per known page. A drop-off is the last view of a non-purchasing visit."""
    regular_df, skewed_df = split_heavy_keys(
        views_and_purchases(shop, known_pages_only=True), ["visit_id"], "event_time"
    )
    # Regular visits need a single shuffle. Skewed visits are first aggregated by page across many tasks.
    visit_pages = _visit_page_stats(
        repartition_by_keys(regular_df, estimate_partitions(shop.events), "visit_id")
    )
    if skewed_df is not None:
        visit_pages = visit_pages.unionByName(_visit_page_stats(skewed_df))
    page_stats = visit_pages.groupBy("page_id").agg(
        *sum_columns("views"), count_if("is_lost").alias("drop_offs")
    )
    page_stats = page_stats.join(shop.pages, "page_id")
    return page_stats.select(
        "page_id",
        "page_name",
        "views",
        "drop_offs",
        percent("drop_offs", "views").alias("drop_off_pct"),
    )


def landing_page_conversion(shop: Clickstream) -> DataFrame:
    """Compute visit counts, bounce rate and purchase rate per landing page, including unknown pages."""
    visits = first_and_last_views(shop, known_pages_only=False)
    page_stats = visits.groupBy(col("first_view.page_id").alias("page_id")).agg(
        count("*").alias("visits"),
        count_if(col("first_view") == col("last_view")).alias("bounces"),
        count_if("purchased").alias("purchasing_visits"),
    )
    return page_stats.join(shop.pages, "page_id", "left").select(
        "page_id",
        "page_name",
        "visits",
        "bounces",
        "purchasing_visits",
        (col("bounces") / col("visits")).alias("bounce_rate"),
        (col("purchasing_visits") / col("visits")).alias("purchase_rate"),
    )


def section_flow(shop: Clickstream) -> DataFrame:
    """Count section transitions between consecutive views, with each one's share of the source section's total."""
    transitions = (
        get_page_transitions(shop, known_pages_only=True)
        .groupBy("page_id", "next_page")
        .agg(count("*").alias("moves"))
    )
    sections = page_sections(shop)
    flows = (
        transitions.join(sections.toDF("page_id", "from_section"), "page_id")
        .join(sections.toDF("next_page", "to_section"), "next_page")
        .groupBy("from_section", "to_section")
        .agg(*sum_columns("moves"))
    )
    return flows.withColumn(
        "move_share",
        col("moves") / F.sum("moves").over(Window.partitionBy("from_section")),
    )


def page_dwell_time(shop: Clickstream) -> DataFrame:
    """Compute the mean, exact median and exact p90 time until the next view per page, including unknown pages."""
    transitions = get_page_transitions(shop, known_pages_only=False).filter(
        not_null("next_time")
    )
    dwell_times = transitions.select(
        "page_id", micros_between("event_time", "next_time").alias("dwell")
    )
    dwell_stats = exact_quantiles(
        dwell_times, "page_id", "dwell", {"median": 0.5, "p90": 0.9}
    )
    return dwell_stats.select(
        "page_id",
        col("size").alias("timed_views"),
        *(
            (col(stat) / 1_000_000).alias(f"{stat}_seconds")
            for stat in ("mean", "median", "p90")
        ),
    )


def frequent_journey_patterns(
    shop: Clickstream, min_share: Fraction = Fraction(1, 50), max_length: int = 4
) -> DataFrame:
    """Mine sequential patterns of two or more sections found in at least `min_share` of visits, allowing gaps."""
    views = get_page_views(shop, known_pages_only=False).join(
        page_sections(shop), "page_id"
    )
    patterns = frequent_subsequences(
        views,
        "visit_id",
        VIEW_ORDER,
        "section",
        min_share=min_share,
        max_length=max_length,
    )
    return patterns.filter(size("pattern") >= 2).select(
        *(get("pattern", i).alias(f"section_{i + 1}") for i in range(max_length)),
        col("keys").alias("visits"),
        "support",
    )
